"""Drawing documents that resemble a target: importance weights, then an exact parallel sort.

1. Runs of words are hashed to buckets. A bucket's gain is how much more often the target has it
   than all documents do, and a document's weight is its mean gain. Seeded Gumbel noise on top of
   the weights makes the highest scores a draw without replacement, likelier for higher weights.
2. The scores are sorted by regular sampling. Each task sorts its own run and gives every so many
   rows as a sample; the sorted samples give splitters. The rows between two splitters go to one
   task, which merges them. The sizes of the segments before a row's own, and its place there, make
   its rank. Segments beyond the last rank that is drawn never move.

Gains, weights and scores are whole numbers, so they don't depend on the order of the rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.decontamination import plain_words
from botsift.llm.tables import store

#: A task forgets the buckets of words it has met beyond this many.
MOST_KNOWN = 500_000
#: Rows of a segment that a task merges, about, and samples that lead to a segment's splitter.
SEGMENT = 2_000_000
SAMPLES = 32


class _Buckets(dict):
    """The bucket of each feature, worked out when it comes up first."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) > MOST_KNOWN:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.count
        return bucket

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """A bucket for each run of 1 to ``longest`` words."""
        runs = [words] + [[b" ".join(words[k : k + n]) for k in range(len(words) - n + 1)] for n in range(2, longest + 1)]
        return np.concatenate([np.fromiter(map(self.__getitem__, run), np.int64, len(run)) for run in runs])


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many runs of 1 to ``longest`` words of ``texts(text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(known.of(plain_words(text.as_py()), longest), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its smoothed shares in the target and in all, in thousandths."""
    every, wanted = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    ratio = lambda s, t: (t + 1) * every / ((s + 1) * wanted)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(raw.tolist(), target.tolist())])


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(chance)))


def _samples(step: int):
    """Every ``step``-th row of a sorted run. The first place differs, so that short runs count too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = zlib.crc32(b"%d" % TaskContext.get().partitionId()) % step
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, len(batch), step)))
            skip = (skip - len(batch)) % step if skip < len(batch) else skip - len(batch)

    return run


def _segments(splitters: np.ndarray):
    """Add to each row how many splitters come before it in the order of the keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch[k].to_numpy() for k in KEYS])
            order = np.lexsort(np.concatenate([splitters, keys], 1)[::-1])
            ours = order >= splitters.shape[1]
            segment = np.empty(len(batch), np.int32)
            segment[order[ours] - splitters.shape[1]] = np.cumsum(~ours)[ours]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "segment"])

    return run


#: What rows are sorted by: falling score, then rising id; ``row`` tells repeated rows apart.
KEYS = ["falling", "doc_id", "row"]


def first_ranks(scored: DataFrame, percent: int, segment_rows: int = SEGMENT) -> DataFrame:
    """Add ``rank``, from 1, to this ``percent`` of the rows with the highest ``score``; the rest have null.

    ``scored(doc_id, score, takes_part, ...)`` is a written table. Rows that don't take part, or
    have no ``doc_id``, aren't counted and get no rank. Equal scores go by ``doc_id``. Only samples
    and the segments' sizes reach the driver: about ``SAMPLES`` rows for each ``segment_rows`` rows,
    and one for each task.
    """
    columns = scored.columns
    part = F.col("takes_part") & F.col("doc_id").isNotNull()
    keyed = scored.withColumn("falling", -F.col("score")).withColumn("row", F.monotonically_increasing_id())
    runs = store(keyed.where(part).sortWithinPartitions(*KEYS), "sorted-runs")
    count = runs.count()
    wanted = percent * count // 100
    step = max(1, segment_rows // SAMPLES)
    samples = runs.select(KEYS).mapInArrow(_samples(step), "falling long, doc_id long, row long").collect()
    splitters = np.array(sorted(samples)[SAMPLES - 1 :: SAMPLES], np.int64).reshape(-1, len(KEYS)).T
    schema = runs.withColumn("segment", F.lit(None).cast("int")).schema
    placed = runs.mapInArrow(_segments(splitters), schema)

    sizes = np.zeros(splitters.shape[1] + 1, np.int64)
    for row in placed.groupBy("segment").count().collect():
        sizes[row[0]] = row[1]
    before = (np.cumsum(sizes) - sizes).tolist()
    moving = sum(b < wanted for b in before)
    firsts = scored.sparkSession.createDataFrame(list(enumerate(before[:moving])), "segment int, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*KEYS))
    moved = placed.where(F.col("segment") < moving).withColumn("place", place).join(F.broadcast(firsts), "segment")
    rank = F.col("before") + F.col("place")
    moved = moved.withColumn("rank", F.when(rank <= wanted, rank))
    none = F.lit(None).cast("long").alias("rank")
    stay = placed.where(F.col("segment") >= moving).select(*columns, none)
    return moved.select(*columns, "rank").union(stay).union(scored.where(~part).select(*columns, none))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int,
    seed: int,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``documents(doc_id, text)``.

    Of the documents with at least ``least_words`` words, the ``percent`` with the highest scores are
    drawn and get ranks from 1; ``target(text)`` shows what to draw. A feature is a run of 1 to
    ``longest`` words. Null and empty texts have no features and a weight of 0. Rows without an id
    have no score and are never drawn. Repeated rows are drawn each, ties go to the lower id, other
    columns are ignored, and an empty table gives no rows. With an empty target, texts of rare words
    weigh more.
    """
    gain = gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(buckets)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = plain_words(text.as_py())
                found = known.of(words, longest)
                rows.append((len(found), int(gain[found].sum()) // max(1, len(found)), len(words)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_features", "weight", "n_words"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighed = texts.mapInArrow(run, "doc_id long, n_features long, weight long, n_words long")
    scored = weighed.select(
        "doc_id",
        "n_features",
        "weight",
        (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("takes_part"),
    )
    return first_ranks(store(scored, "scores"), percent).drop("takes_part")
