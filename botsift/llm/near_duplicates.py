"""Near-duplicate documents: SetSketch registers, banding, likelihood estimates, exact checks.

1. Each text becomes its set of word shingles and a sketch of that set. A register holds the
   least of exponentially distributed hashes of the set, on a logarithmic scale cut off at one
   byte. Sketches of two sets merge by taking the larger registers, and equal registers are
   about as likely as the sets are similar.
2. Texts with equal sets form a class, and only the member with the least id goes on.
3. Registers are cut into bands. Classes that agree on a whole band are tied to the first class
   of that bucket, and connected buckets form a cluster. A link can't leave its cluster, except
   with a chance below ``MISS``.
4. Within a cluster, pairs are compared inside the tasks: by likelihood from the registers, then
   on the full sets. Pairs that are already connected are passed over, and a task returns only
   the links that connect something. Large clusters are cut into blocks, and each pair of blocks
   is a task of its own, so memory stays bounded. The number of comparisons still grows with the
   square of a cluster's different texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.components import connected_components
from botsift.llm.tables import store
from botsift.llm.words import scramble, shingles, word_list

REGISTERS = 256
BASE = 1.1
RATE = 20.0
MISS = 1e-5
#: Standard errors by which an estimate may fall short before the full sets are not compared.
SLACK = 4.5
BLOCK_SHINGLES = 400_000
#: One odd factor for each register, as a column.
FACTORS = (scramble(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def band_width(threshold: float) -> int:
    """The most registers a band may have for a pair at the threshold to share one surely enough."""
    widths = [w for w in range(1, 33) if (1 - threshold**w) ** (REGISTERS // w) <= MISS]
    return max(widths, default=1)


def sketch(members: np.ndarray) -> np.ndarray:
    """One byte for each register of a non-empty set of 64-bit hashes."""
    low, high = members.astype(np.uint32), (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 1024):  # so that a step's table stays in the processor's cache
        part = slice(start, start + 1024)
        np.minimum(least, ((low[part] * FACTORS) ^ high[part]).min(1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 255).astype(np.uint8)


def maybe_similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the most likely similarity of set ``one`` to each of ``others`` reaches the threshold.

    The likelihood of the counts of larger, smaller and equal registers is concave in the
    similarity, so the sign of its slope at the threshold tells on which side the maximum lies.
    """
    more, less = (one > others).sum(1), (one < others).sum(1)
    u = size / (size + sizes)
    v = 1 - u
    c, log_b = (BASE - 1) / BASE, math.log(BASE)
    reachable = np.minimum(u / v, v / u)
    j = np.minimum(threshold, reachable * 0.999)
    x, y = 1 - c * (u - v * j), 1 - c * (v - u * j)
    p, q = -np.log(x) / log_b, -np.log(y) / log_b
    dp, dq = -v * c / (x * log_b), -u * c / (y * log_b)
    slope = more * dp / p + less * dq / q - (REGISTERS - more - less) * (dp + dq) / (1 - p - q)
    return slope >= 0


def _sketches(size: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, whole, registers = [], [], np.zeros((len(batch), REGISTERS), np.uint8)
            for k, text in enumerate(batch["text"]):
                members = np.unique(shingles(word_list(text), size))
                sizes.append(len(members))
                sums = scramble(members).sum(), np.bitwise_xor.reduce(members), np.uint64(len(members))
                whole.append(np.array(sums, np.uint64).tobytes())
                if len(members):
                    registers[k] = sketch(members)
            keys = np.tile(np.arange(REGISTERS // width, dtype=np.uint64), (len(batch), 1))
            for k in range(width):
                column = registers[:, k : REGISTERS // width * width : width].astype(np.uint64)
                keys = scramble(keys * np.uint64(257) + column + np.uint64(1))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "whole": whole, "bands": list(keys.view(np.int64))}
            )

    return run


class _Groups:
    """Which of the texts at hand are connected so far."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def tie(self, a: int, b: int) -> None:
        self.of[self.of == self.of[b]] = self.of[a]


def _links(size: int, threshold: float):
    margin = max(0.05, threshold - SLACK * math.sqrt(threshold * (1 - threshold) / REGISTERS))
    percent = round(100 * threshold)

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("doc_id", ignore_index=True)
        ids, side = part["doc_id"].to_numpy(), part["side"].to_numpy()
        members = [np.unique(shingles(word_list(text), size)) for text in part["text"]]
        sizes = np.array([len(m) for m in members])
        registers = np.stack([sketch(m) for m in members])
        first, last = part["first"].iloc[0], part["last"].iloc[0]
        sets: dict[int, frozenset] = {}

        def whole(k: int) -> frozenset:
            if k not in sets:
                sets[k] = frozenset(members[k].tolist())
            return sets[k]

        groups, out = _Groups(len(ids)), []
        for a in range(len(ids) - 1):
            rest = np.arange(a + 1, len(ids))
            near = (100 * np.minimum(sizes[a], sizes[rest]) >= percent * np.maximum(sizes[a], sizes[rest])) & (groups.of[rest] != groups.of[a])
            if first != last:  # pairs within a block have a task of their own
                near &= side[rest] != side[a]
            rest = rest[near]
            if not len(rest):
                continue
            rest = rest[maybe_similar(registers[a], registers[rest], sizes[a], sizes[rest], margin)]
            for b in rest.tolist():
                if groups.of[a] == groups.of[b]:
                    continue
                both = len(whole(a) & whole(b))
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    groups.tie(a, b)
                    out.append((ids[b], ids[a]))
        return pd.DataFrame(out, columns=["a", "b"]).astype("int64")

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents(doc_id, text)``.

    Texts are linked if their sets of shingles have at least this Jaccard similarity (in whole
    percent). ``component_id`` is the least ``doc_id`` that links lead to, and that document is
    ``kept``. A text of fewer words than a shingle is one shingle. Null and empty texts have no
    shingles, stay alone and are kept. Rows without an id are left out, since a link can't name
    them; repeated rows are answered once each. An empty table gives no rows, and other columns
    of ``documents`` are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketched = store(
        documents.mapInPandas(
            _sketches(shingle_words, band_width(threshold)),
            "doc_id long, n_shingles long, whole binary, bands array<long>",
        ),
        "sketches",
    )
    classes = sketched.where("n_shingles > 0").groupBy("whole").agg(F.min("doc_id").alias("first_id"))
    members = store(
        sketched.drop("bands").join(classes, "whole", "left").select(
            "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")
        ),
        "classes",
    )
    heads = members.where("doc_id = first_id and n_shingles > 0").select("doc_id").distinct()
    bands = (
        sketched.where("n_shingles > 0").join(heads, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    )
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    clusters = connected_components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    blocks = (
        clusters.join(members.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
        .groupBy("component")
        .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    texts = documents.join(clusters.join(blocks, "component").withColumnRenamed("node", "doc_id"), "doc_id")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    paired = (
        texts.withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(every))
        .select(
            "component", "doc_id", "text", "side",
            F.least("side", "other").alias("first"), F.greatest("side", "other").alias("last"),
        )
    )
    links = paired.groupBy("component", "first", "last").applyInPandas(
        _links(shingle_words, threshold), "a long, b long"
    )
    found = connected_components(links)
    return (
        members.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
        .withColumn("component_id", F.coalesce("component", "first_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
