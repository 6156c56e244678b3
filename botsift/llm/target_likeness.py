"""Quality rules: word counts, and likeness to a trusted target by hashed n-grams.

Words and word pairs are hashed to buckets. The counts of the whole corpus and of trusted
documents give two multinomials, and a document's likeness is the mean log ratio of the two over
its n-grams. All of it runs as Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 14
#: Log ratios are kept as whole thousandths, so that sums don't depend on their order.
UNIT = 1000


def words(text: Column) -> Column:
    """White-space separated words; none for null."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), SPACE, " " * len(SPACE)), " ")
    return F.filter(split, lambda w: w != "")


def hashed_ngrams(word_array: str, buckets: int = BUCKETS) -> Column:
    """A bucket for each word and each pair of neighbouring words."""
    at = F.col(word_array)
    single = F.transform(at, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    pairs = F.transform(at, lambda w, i: F.pmod(F.xxhash64(w, F.get(at, i + 1)), F.lit(buckets)).cast("int"))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(at) - 1, F.lit(0))))


def log_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, most: int = 20_000) -> list[int]:
    """Per bucket, the log ratio of its share in trusted documents to its share in all, in thousandths.

    All of ``documents(doc_id, text)`` is counted. The target's shares are those of up to ``most``
    documents of ``trusted(doc_id)``, picked by a hash of their ids.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("chosen", F.lit(1))
    counts = (
        documents.join(F.broadcast(chosen), "doc_id", "left")
        .select("chosen", words(F.col("text")).alias("words"))
        .select("chosen", F.explode(hashed_ngrams("words", buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("chosen").alias("target"))
        .collect()
    )
    every = sum(r["n"] for r in counts) + buckets
    target = sum(r["target"] for r in counts) + buckets
    ratios = [0] * buckets
    for r in counts:
        ratios[r["bucket"]] = round(UNIT * math.log((r["target"] + 1) / target / ((r["n"] + 1) / every)))
    return ratios


def text_counts(documents: DataFrame) -> DataFrame:
    """Add ``words`` and the counts that the base rules use to ``documents(text, ...)``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = documents.withColumns({"words": words(F.col("text")), "lines": lines}).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        }
    )
    following = lambda i, k: F.get(F.col("hashes"), i + k)
    windows = F.slice(
        F.transform("hashes", lambda h, i: F.xxhash64(h, following(i, 1), following(i, 2))),
        1,
        F.greatest(F.size("hashes") - 2, F.lit(0)),
    )
    counted = counted.withColumn("windows", windows)
    # Equal windows stand side by side once sorted; their places give the words they cover.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn(
        "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
    )
    beside = lambda x, i, k: F.coalesce(F.get(F.col("placed"), i + k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("placed", lambda x, i: beside(x, i, -1) | beside(x, i, 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return counted.withColumn(
        "n_repeat_words", F.size(F.coalesce(F.array_distinct(covered), F.array())).cast("long")
    ).drop("lines", "hashes", "windows", "placed")


def judge_quality(
    documents: DataFrame, ratios: list[int], threshold: float, least_words: int = 50, repeated_percent: int = 50
) -> DataFrame:
    """Counts, ``base_failed``, ``likeness`` and ``kept`` for every row of ``documents(doc_id, text)``.

    A document fails the base rules with fewer than ``least_words`` words, or if more than
    ``repeated_percent`` of its words lie in three-word windows that occur again in it. The
    others are kept if their mean log ratio is at least ``threshold``. Null and empty texts have
    no words, a likeness of 0, and fail. Repeated rows are judged each, other columns are
    ignored, and an empty table gives no rows.
    """
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")
    counted = text_counts(documents.select("doc_id", "text")).drop("text")
    ngrams = hashed_ngrams("words", len(ratios))
    total = F.aggregate(ngrams, F.lit(0).cast("long"), lambda s, b: s + F.get(table, b))
    return (
        counted.withColumn("total", total)
        .withColumn("likeness", F.col("total") / UNIT / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
        .withColumn(
            "base_failed",
            (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
        .drop("words", "total")
    )
