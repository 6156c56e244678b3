"""How the sources of a language differ in their use of words, and by which words.

A group is one source's documents in one language. Its distance to another group adds up a term
``(p - q)^2 / (p + q)`` over all words that the language keeps, where ``p`` and ``q`` are the groups'
smoothed shares of a word. Most words are missing in most groups, where the share is a baseline that
depends on the group alone. So the sum over all words falls into

* what each group's own words give against the other group's baseline, from how many words the
  group has at each count, and
* corrections for the words that both have. Each task holds rows of a term-major index: a word with
  the groups that use it. It takes one group after the other, goes through the rows of the group's
  words, and adds the corrections for all other groups into one dense array (Gustavson's row-wise
  product of sparse matrices). A task returns sums for pairs of groups, never the pairs of a word.

Shares are counted in parts of 10^9 and every quotient is rounded down, so that results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.tables import store

WHOLE = 1_000_000_000
#: Every byte that isn't a letter or part of a non-ASCII character becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Words that a task counts before it hands them on.
MOST_HELD = 300_000
#: Entries of the index that a task goes through at once.
STRETCH = 1 << 20


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each group uses each word, and in how many documents; a row without a word names the group."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(lang, source, word, n, holders[word]) for (lang, source), (every, holders) in held.items() for word, n in every.items()]
        rows += [(lang, source, None, 0, 0) for lang, source in held]
        held.clear()
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.string()), *columns[3:]], ["lang", "source", "term", "n", "holders"])

    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
            every, holders = held.setdefault((lang, source), (Counter(), Counter()))
            words = text.as_py().encode("utf-8", "replace").translate(LETTERS).split()
            every.update(words)
            holders.update(set(words))
        if sum(len(every) for every, _ in held.values()) > MOST_HELD:
            yield counted()
    if held:
        yield counted()


def shares(counts: np.ndarray, total: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 (count + 2) / (total + 2 kept))`` without leaving 64 bits."""
    whole = np.maximum(total + 2 * kept, 1)
    out, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + more
    return out + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def share(count: Column, total: Column, kept: Column) -> Column:
    """The same as ``shares``, as a column."""
    parts = (count + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", parts, F.greatest(total + 2 * kept, F.lit(1)).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


class _Groups:
    """The groups by number, and what their missing words count as; those of a language stand together."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        langs = [r[0] for r in rows]
        self.total, self.kept = (np.array([r[k] for r in rows], np.int64) for k in (1, 2))
        self.base = shares(np.zeros(len(rows), np.int64), self.total, self.kept)
        self.spans = {lang: (langs.index(lang), langs.index(lang) + langs.count(lang)) for lang in set(langs)}

    def share(self, group, counts: np.ndarray) -> np.ndarray:
        return shares(counts, self.total[group], self.kept[group])


PAIR_SUMS = "a int, b int, value long"


def _sums(group: int, first: int, values: np.ndarray) -> pa.RecordBatch:
    """The values that a group has with the groups from ``first`` on, without those that are 0."""
    held = np.flatnonzero(values)
    columns = np.full(len(held), group, np.int32), (held + first).astype(np.int32), values[held]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "value"])


def _against_baselines(shared):
    """A group's words against the other groups' baselines, from ``(group, lang, n, words)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = shared.value
        for batch in batches:
            of, counts, words = (batch[c].to_numpy() for c in ("group", "n", "words"))
            for group in np.unique(of).tolist():
                first, end = next(s for s in groups.spans.values() if s[0] <= group < s[1])
                added, base = np.zeros(end - first, np.int64), groups.base[first:end]
                at = of == group
                for p, many in zip(groups.share(group, counts[at]).tolist(), words[at].tolist()):
                    added += many * (gaps(p, base) - gaps(groups.base[group], base))
                yield _sums(group, first, added)

    return run


def _shared_words(shared):
    """Corrections for the words that two groups have in common, from ``(lang, groups, counts)``."""

    def correct(groups: _Groups, first: int, end: int, rows: np.ndarray, of: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts, ends = np.searchsorted(rows, rows), np.searchsorted(rows, rows, "right")
        p, base = groups.share(of, counts), groups.base
        by_group = np.argsort(of, kind="stable")
        for own in np.split(by_group, np.flatnonzero(np.diff(of[by_group])) + 1):
            group = int(of[own[0]])
            added = np.zeros(end - first, np.int64)
            lengths = ends[own] - starts[own]
            for part in np.split(own, np.flatnonzero(np.diff(np.cumsum(lengths) // STRETCH)) + 1):
                lengths = ends[part] - starts[part]
                # The places in the index of all groups that use one of these words.
                at = np.arange(lengths.sum()) + np.repeat(starts[part] - (np.cumsum(lengths) - lengths), lengths)
                ours, theirs, other = np.repeat(p[part], lengths), p[at], of[at]
                change = gaps(ours, theirs) - gaps(ours, base[other]) - gaps(base[group], theirs) + gaps(base[group], base[other])
                np.add.at(added, other - first, change)
            yield _sums(group, first, added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = shared.value
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            users, counts = batch["groups"], batch["counts"]
            rows = np.repeat(np.arange(len(batch)), users.value_lengths().to_numpy())
            of, counts = users.flatten().to_numpy(), counts.flatten().to_numpy()
            for lang in set(langs):
                at = (langs == lang)[rows]
                yield from correct(groups, *groups.spans[lang], rows[at], of[at], counts[at])

    return run


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source in each language.

    Part ``pair`` has every other source of the language and its distance, the farthest first. Part
    ``term`` has the ``top`` words that the source uses more than its language does, and how much each
    adds to the distance to the language. Words are runs of letters and non-ASCII characters with A-Z
    lower-cased; a language keeps those in at least ``least_documents`` of its documents. Null in
    ``documents(text, lang, source)`` counts as an empty text or name. A source without words is
    compared all the same; without kept words, all distances are 0. Repeated rows count each, ties
    go by name, other columns are ignored, and an empty table gives no rows.

    One row for each group reaches the driver and the tasks. The result has a row for each pair of
    groups in a language, so groups are few beside it.
    """
    spark = documents.sparkSession
    named = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    words = named.mapInArrow(_count_words, "lang string, source string, term string, n long, holders long")
    words = store(words.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("holders").alias("holders")), "words")

    kept = words.where("term is not null").groupBy("lang", "term").agg(F.sum("holders").alias("holders"), F.sum("n").alias("lang_n"))
    kept = store(kept.where(F.col("holders") >= least_documents).drop("holders"), "kept-words")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    used = store(words.join(kept, ["lang", "term"]).drop("holders"), "used-words")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("present"))
    groups = words.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0).orderBy("lang", "source").collect()
    shared = spark.sparkContext.broadcast(_Groups([(g["lang"], g["total"], g["kept"]) for g in groups]))
    numbered = [(k, *g) for k, g in enumerate(groups)]
    table = "group int, lang string, source string, total long, present long, kept long, lang_total long"
    groups = store(spark.createDataFrame(numbered, table), "groups")

    placed = used.join(F.broadcast(groups), ["lang", "source"])
    index = placed.groupBy("lang", "term").agg(F.collect_list(F.struct("group", "n")).alias("users"))
    index = index.select("lang", F.col("users.group").alias("groups"), F.col("users.n").alias("counts"))
    at_count = placed.groupBy("group", "n").agg(F.count("*").alias("words"))
    baselines = at_count.mapInArrow(_against_baselines(shared), PAIR_SUMS)
    mirrored = baselines.select(F.col("b").alias("a"), F.col("a").alias("b"), "value")

    base = share(F.lit(0).cast("long"), F.col("total"), F.col("kept"))
    one = groups.select("lang", "source", "kept", F.col("group").alias("a"), base.alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("b"), base.alias("q"))
    every = one.join(F.broadcast(other), "lang").where("a <> b")
    sums = baselines.union(mirrored).union(index.mapInArrow(_shared_words(shared), PAIR_SUMS))
    sums = sums.union(every.select("a", "b", F.when(F.col("kept") > 0, F.col("kept") * gap(F.col("p"), F.col("q"))).otherwise(0)))
    sums = sums.where("a <> b").groupBy("a", "b").agg(F.sum("value").alias("value"))
    names = lambda number, name: F.broadcast(groups.select(F.col("group").alias(number), "lang", F.col("source").alias(name)))
    pairs = sums.join(names("a", "source"), "a").join(names("b", "item").drop("lang"), "b")

    p = share(F.col("n"), F.col("total"), F.col("kept"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    terms = placed.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.withColumn("value", gap(F.col("p"), F.col("q")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= top))
