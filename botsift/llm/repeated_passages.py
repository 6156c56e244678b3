"""Passages that repeat across documents, exactly or nearly, by compact windows.

1. A text is a row of five-word shingles. Two similar stretches always have a run of shingles in
   common, so one hash is chosen from each run: the least one. Neighbouring runs mostly share it and
   form a compact window, so there are few windows, and similar stretches have one with the same hash.
2. Each document is compared with the first one of every hash, on their full texts.
3. Documents with a whole run in common are then compared with each other, unless they are tied already
   and the later one's run lies in a passage. Of documents that are the same all around the run, only the
   first is compared. So no tie between different texts is lost. Exact copies are tied to the first one at once.

A text is sent once to each block of comparisons, not once for each of them. The comparisons in a group
of texts that share a run but differ around it still grow with the square of the group.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.components import connected_components
from botsift.llm.tables import store
from botsift.llm.words import scramble, shingles, word_list

SHINGLE = 5
THRESHOLD = 0.8
#: So many comparisons are made in one block, on average.
BLOCK = 1024
FACTORS = scramble(np.arange(1, 3, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def common_run(least: int, threshold: float) -> int:
    """How many shingles in a row two similar stretches have in common, at least.

    Each changed, added or missing word between two common runs costs both stretches ``SHINGLE - 1``
    shingles or more, unless it repeats a phrase beside it.
    """
    cost = SHINGLE - 1
    breaks = int(least * (1 - threshold) / (cost * (1 + threshold)))
    return max(1, min(math.ceil(threshold * (least + cost * n) - 1e-9) // (n + 1) for n in range(breaks + 1)))


def least_hashes(hashes: np.ndarray, least: int) -> np.ndarray:
    """The least hash of each stretch of ``least`` shingles.

    A stretch is the end of one block of ``least`` shingles and the start of the next, so running
    minima from both sides of the blocks are enough.
    """
    blocks = np.append(hashes, np.full(-len(hashes) % least, np.iinfo(np.uint64).max)).reshape(-1, least)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[: len(hashes) - least + 1], from_start[least - 1 : len(hashes)])


def item_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each stretch of ``size`` shingles, from those at its start, middle and end."""
    count = max(0, len(hashes) - size + 1)
    items = np.zeros(count, np.uint64)
    for k in (0, size // 2, size - 1):
        items = scramble(items * FACTORS[0] + hashes[k : k + count] * FACTORS[1])
    return items


def compact_windows(hashes: np.ndarray, least: int, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least hashes of runs, and the first and the last start of the runs with each.

    A run is as long as what two similar stretches of ``least`` shingles have in common. What is hashed
    is half as long, since single shingles are often common phrases.
    """
    run = common_run(least, threshold)
    size = (run + 1) // 2
    items = item_hashes(hashes, size)
    key = least_hashes(items, run - size + 1)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first].view(np.int64), first, np.append(first[1:], len(key)) - 1


def _windows(least: int, threshold: float):
    # Runs that are common at one threshold are so at any higher one.
    lower = {"threshold": threshold} if threshold < THRESHOLD else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                hashes = shingles(word_list(text.as_py()), SHINGLE)
                if len(hashes) >= least:
                    keys, first, last = compact_windows(hashes, least, **lower)
                    parts.append((keys, np.full(len(keys), doc_id), first, last))
            columns = [np.concatenate(x) for x in zip(*parts)] or [np.empty(0, np.int64)] * 4
            kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds)], ["key", "doc_id", "first", "last"])

    return run


def partners(one: np.ndarray, held: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each shingle of ``one``, its place in another text, or -1.

    ``held`` has the other text's shingles in ascending order, and ``order`` their places. If a shingle
    stands there more than once, the place that best goes on from the shingle before counts.
    """
    low, high = np.searchsorted(held, one), np.searchsorted(held, one, "right")
    places = np.where(high > low, order[np.minimum(low, len(order) - 1)], -1)
    for k in np.flatnonzero(high - low > 1).tolist():
        group = order[low[k] : high[k]]
        wanted = places[k - 1] + 1 if k and places[k - 1] >= 0 else -1
        if wanted < 0:
            after = np.flatnonzero(high[k:] - low[k:] == 1)
            wanted = places[k + after[0]] - after[0] if len(after) else 0
        at = int(np.searchsorted(group, wanted))
        near = group[max(0, at - 1) : at + 1]
        places[k] = near[np.abs(near - wanted).argmin()]
    return places


def shared_passages(one: np.ndarray, two: np.ndarray, least: int, threshold: float, order: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Stretches of ``one``'s shingles, first and end, made of parts with a similar part in ``two``.

    A part has ``least`` shingles. Its partner is what lies between the places of its shingles in
    ``two``. ``order`` has the places of ``two``'s shingles in ascending order, if they are known.
    """
    order = np.argsort(two, kind="stable") if order is None else order
    two = two[order]
    held = two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one
    sums = np.append(0, np.cumsum(held))
    counts = sums[least:] - sums[:-least]
    # Even with a partner as short as the shingles in common, it takes this share.
    starts = np.flatnonzero(counts >= threshold * least)
    if not len(starts):
        return []
    places = partners(one, two, order)
    far = np.iinfo(np.int64).max
    good = []
    for part in np.array_split(starts, len(starts) // 4096 + 1):
        at = part[:, None] + np.arange(least)
        low = np.where(held, places, far)[at].min(1)
        high = np.where(held, places, -1)[at].max(1)
        both = counts[part]
        width = np.maximum(high - low + 1, both)
        good.append(part[both >= threshold * (least + width - both)])
    good = np.concatenate(good)
    if not len(good):
        return []
    breaks = np.flatnonzero(np.diff(good) > least) + 1
    shared = np.flatnonzero(held)
    # A stretch may start and end with shingles of its own; these don't belong to the passage.
    ends = [(np.searchsorted(shared, g[0]), np.searchsorted(shared, g[-1] + least) - 1) for g in np.split(good, breaks)]
    return [(int(shared[a]), int(shared[b]) + 1) for a, b in ends]


def _copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, digest, other)``: documents with the same text as an earlier one, ``other``."""
    texts = documents.where("text is not null").select("doc_id", F.md5("text").alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("top")).where("other < top")
    return store(texts.join(firsts.drop("top"), "digest").where("doc_id > other").distinct(), "copies")


def _compare(least: int, threshold: float):
    def run(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        held = defaultdict(list)
        for doc_id, text in zip(texts["id"].to_pylist(), texts["text"]):
            hashes = shingles(word_list(text.as_py()), SHINGLE)
            if len(hashes) >= least:
                held[doc_id].append((hashes, np.argsort(hashes, kind="stable")))
        found = [
            (doc_id, other, first + start, first + end)
            for doc_id, other, first, last in zip(*(pairs[c].to_pylist() for c in ("doc_id", "other", "first", "last")))
            for one, _ in held[doc_id]
            for two, order in held[other]
            for start, end in shared_passages(one[first:last], two, least, threshold, order)
        ]
        columns = np.array(found, np.int64).reshape(-1, 4).T
        kinds = {"doc_id": pa.int64(), "other": pa.int64(), "start": pa.int32(), "end": pa.int32()}
        return pa.table({name: pa.array(c).cast(kind) for (name, kind), c in zip(kinds.items(), columns)})

    return run


def _compared(texts: DataFrame, pairs: DataFrame, least: int, threshold: float) -> DataFrame:
    """``(doc_id, other, start, end)``: the passages of each pair's first document that the other has.

    They are looked for between the shingles ``first`` and ``last`` of that document.
    """
    # Both sides of the pairs are dealt to rows and columns of blocks, so a text goes to few of them.
    side = math.ceil(math.sqrt(pairs.count() / BLOCK)) + 1
    row, column = (F.pmod(F.xxhash64(c), F.lit(side)) for c in ("doc_id", "other"))
    pairs = pairs.withColumn("block", row * side + column)
    members = pairs.select(F.col("block").alias("at"), F.explode(F.array("doc_id", "other")).alias("id")).distinct()
    sent = members.join(texts.withColumnRenamed("doc_id", "id"), "id")
    found = pairs.groupBy("block").cogroup(sent.groupBy("at")).applyInArrow(
        _compare(least, threshold), "doc_id long, other long, start int, end int"
    )
    return store(found, "compared")


def _components(found: DataFrame) -> DataFrame:
    return connected_components(found.select(F.col("doc_id").alias("a"), F.col("other").alias("b")))


def _members(windows: DataFrame, found: DataFrame, run: int) -> DataFrame:
    """``windows`` with the document's component ``tied`` and whether the window is ``open``.

    It is open unless a run of it lies in a passage of the document.
    """
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    inside = lambda s: F.least(s["end"] - s["start"], F.col("last") + run - s["start"], s["end"] - F.col("first")) >= run
    tied = _components(found).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "tied")
    return windows.join(tied, "doc_id", "left").join(spans, "doc_id", "left").select(
        *windows.columns, F.coalesce("tied", "doc_id").alias("tied"), (~F.coalesce(F.exists("spans", inside), F.lit(False))).alias("open")
    )


def _unsettled(members: DataFrame, key: str) -> DataFrame:
    """The ``members`` of groups in which some are not tied to each other, or one is open that isn't the first."""
    groups = members.groupBy(key).agg(
        F.min("doc_id").alias("head"), F.min("tied").alias("low"), F.max("tied").alias("high"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("top")
    )
    return members.join(groups.where("low <> high or top > head").select(key), key)


def stretch_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the shingles from each ``start`` to its ``end``, the same wherever they stand."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), FACTORS[0])))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), np.uint64(pow(int(FACTORS[0]), -1, 2**64)))))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))
    return scramble((sums[end] - sums[start]) * inverse[start])


def _runs(run: int, reach: int):
    """The runs in each document's ``windows``, with a hash of all that lies within ``reach`` of them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, tied, text, windows in zip(batch["doc_id"].to_pylist(), batch["tied"].to_pylist(), batch["text"], batch["windows"].to_pylist()):
                hashes = shingles(word_list(text.as_py()), SHINGLE)
                held, is_open = np.zeros((2, max(0, len(hashes) - run + 1)), bool)
                for w in windows:
                    held[w["first"] : w["last"] + 1] = True
                    is_open[w["first"] : w["last"] + 1] |= w["open"]
                at = np.flatnonzero(held)
                keys, first, place, count = np.unique(stretch_hashes(hashes, at, at + run), True, True, True)
                around = stretch_hashes(hashes, np.maximum(at - reach, 0), np.minimum(at + run + reach, len(hashes)))[first]
                # What lies around a run that stands here more than once is not the same everywhere.
                around = np.where(count > 1, np.uint64(doc_id % 2**64), around)
                last = at[first]
                np.maximum.at(last, place, at)
                ids = np.full(len(keys), doc_id), np.full(len(keys), tied)
                parts.append((keys.view(np.int64), around.view(np.int64), *ids, at[first], last, np.bincount(place, is_open[at], len(keys)) > 0))
            columns = [np.concatenate(x) for x in zip(*parts)] or [np.empty(0, np.int64)] * 6 + [np.empty(0, bool)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "around", "doc_id", "tied", "first", "last", "open"])

    return emit


def _open_pairs(texts: DataFrame, windows: DataFrame, found: DataFrame, least: int, threshold: float) -> DataFrame:
    """``(doc_id, other, first, last)``: documents with a common run that the passages ``found`` don't settle.

    For documents that are tied, ``first`` and ``last`` say between which shingles of the later one such
    runs can lie in a similar stretch; others are to be compared as a whole.
    They have no tie yet, or the later one's run isn't part of a passage. Of documents that are the same
    as far as a similar stretch with the run can reach, the first stands for all.
    """
    run = common_run(least, threshold)
    members = store(_members(windows, found, run), "members")
    wanted = _unsettled(members, "key").groupBy("doc_id", "tied").agg(F.collect_set(F.struct("first", "last", "open")).alias("windows"))
    reach = math.ceil(least / threshold) - run
    runs = texts.join(wanted, "doc_id").mapInArrow(_runs(run, reach), "run long, around long, doc_id long, tied long, first long, last long, open boolean")
    runs = store(_unsettled(store(runs, "runs"), "run"), "runs")
    others = runs.groupBy("run", "around").agg(F.min(F.struct("doc_id", "tied")).alias("head")).select("run", F.col("head.doc_id").alias("other"), F.col("head.tied").alias("to"))
    pairs = runs.join(others, "run").where("other < doc_id and (open or tied <> to)").groupBy("doc_id", "other")
    is_tied = F.bool_and(F.col("tied") == F.col("to"))
    first, last = F.greatest(F.lit(0), F.min("first") - reach), F.max("last") + run + reach
    return pairs.agg(F.when(is_tied, first).otherwise(0).alias("first"), F.when(is_tied, last).alias("last"))


def repeated_passages(documents: DataFrame, words: int = 50, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, component_id, passages, copy_of)`` for every row of ``documents(doc_id, text)``.

    ``passages`` holds the stretches of at least ``words`` words, as first word and end, that an
    earlier document has as well; earlier means a lower ``doc_id``. Without them, each passage
    would be left in its first document only. A passage is made of stretches of ``words`` words
    whose sets of shingles have at least the similarity ``threshold`` to a stretch of the other
    text. ``copy_of`` lists the earlier documents that were compared with success, ``component_id``
    is the lowest ``doc_id`` that such ties lead to. Null, empty and shorter texts have no
    passages and a component of their own. Rows without an id are left out; rows that repeat an id are one document, whose
    passages are those of any of them. Other columns are ignored, and an empty table gives no rows.
    """
    least = max(1, words - SHINGLE + 1)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    copies = _copies(documents)
    texts = documents.where("text is not null").withColumn("digest", F.md5("text"))
    texts = texts.join(copies.select("doc_id", "digest"), ["doc_id", "digest"], "left_anti").select("doc_id", "text")

    same = Window.partitionBy("key")
    windows = texts.mapInArrow(_windows(least, threshold), "key long, doc_id long, first int, last int")
    windows = windows.withColumns({"other": F.min("doc_id").over(same), "top": F.max("doc_id").over(same)})
    windows = store(windows.where("other < top").drop("top"), "windows")
    texts = store(texts.join(windows.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    pairs = store(windows.where("other < doc_id").select("doc_id", "other").distinct(), "pairs")
    found = _compared(texts, pairs.withColumns({"first": F.lit(0), "last": F.lit(None).cast("long")}), least, threshold)
    more = _open_pairs(texts, windows.drop("other"), found, least, min(threshold, THRESHOLD))
    more = store(more.join(pairs, ["doc_id", "other"], "left_anti"), "pairs")
    found = found.union(_compared(texts, more, least, threshold))

    length = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) - (SHINGLE - 1)
    whole = documents.withColumn("digest", F.md5("text")).join(copies, ["doc_id", "digest"])
    whole = whole.select("doc_id", "other", F.lit(0).alias("start"), length.alias("end")).where(F.col("end") >= least)
    found = store(found.union(whole), "passages")
    components = _components(found)
    in_order = F.array_sort(F.collect_set(F.struct("start", (F.col("end") + SHINGLE - 1).alias("end"))))
    spans = found.groupBy("doc_id").agg(in_order.alias("spans"), F.sort_array(F.collect_set("other")).alias("copy_of"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    joined = lambda done, s: F.when(
        F.element_at(done, -1)["end"] >= s["start"],
        F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
        ),
    ).otherwise(F.concat(done, F.array(s)))
    merged = F.aggregate(F.slice("spans", 2, F.size("spans")), F.slice("spans", 1, 1), joined)
    return (
        documents.select("doc_id")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(spans.select("doc_id", merged.alias("passages"), "copy_of"), "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce("passages", none).alias("passages"),
            F.coalesce("copy_of", F.array().cast("array<long>")).alias("copy_of"),
        )
    )
