"""Token ids as binary shards in a shuffled training order.

1. Each task packs the tokens of its documents into sequences of equal length, one document after
   the other, with an end mark between them.
2. A keyed Feistel permutation over the number of sequences gives each one its slot in the order
   of training. It needs no sort and no table: any slot can be worked out from the key alone.
3. Slots are dealt out by range, one range to a shard. A shard is a file of fixed-size records, so
   a reader can go through it from start to end, or go on from any slot after a stop.

Spark's own text writer stores the records, so they reach any file system that Spark can write,
and a task that is run again leaves no half-written or double file. It ends each record with a
separator of the width of one id, which readers skip (``read_shard``).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.llm.tables import new_folder, store

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = "\0\0"
ROUNDS = 4


@dataclass(frozen=True)
class Shards:
    """Where the shards are, and how to find a slot: ``slot // per_shard``, ``slot % per_shard``."""

    folder: str
    length: int
    per_shard: int
    count: int
    #: ``(slot, shard, record, n_tokens, doc_ids)`` for every sequence.
    index: DataFrame


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed one-to-one map of ``0 .. size - 1`` onto itself.

    The Feistel network works on the next even number of bits; values that leave the range go
    through it again until they are back in it.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low, mask = np.uint64(half), np.uint64((1 << half) - 1)
    out = values.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> low, out[todo] & mask
        for k in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + k + 1) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << low) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _slot(number: Column, size: int, key: int) -> Column:
    @F.pandas_udf("long")
    def slot(values: pd.Series) -> pd.Series:
        return pd.Series(permute(values.to_numpy(), size, key))

    return slot(number)


def _encoder(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), len(table)


def _pack(ranks, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(ranks.value)
        pack = zstandard.ZstdCompressor(level=6).compress
        count, held, ids, n_held, rows, kind = 0, [], [], 0, [], pa.int64()

        def close() -> None:
            nonlocal count, held, ids, n_held
            full = np.full(length, end, "<u2")
            full[:n_held] = np.concatenate(held)
            rows.append((count, n_held, ids, pack(full.tobytes())))
            count, held, ids, n_held = count + 1, [], [], 0

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 4
            rows.clear()
            kinds = pa.int64(), pa.int32(), pa.list_(kind), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["number", "n_tokens", "doc_ids", "tokens"])

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if not (text := text.as_py()):
                    continue
                tokens, at = np.array(encoder.encode_ordinary(text) + [end], "<u2"), 0
                while at < len(tokens):
                    part = tokens[at : at + length - n_held]
                    held.append(part)
                    ids.append(doc_id)
                    n_held, at = n_held + len(part), at + len(part)
                    if n_held == length:
                        close()
            yield written()
        if held:
            close()
            yield written()

    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for start in range(0, len(batch), 256):
            records = [unpack(x.as_py()) for x in batch["tokens"][start : start + 256]]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def write_shards(
    documents: DataFrame, ranks: bytes, key: int = 1, length: int = 2048, per_shard: int = 8192
) -> Shards:
    """Write the tokens of every row of ``documents(doc_id, text)`` as shards of ``uint16`` ids.

    ``ranks`` is the content of a ``.tiktoken`` file with fewer than 65,536 entries; the first
    free id ends each document and fills up the last sequence of a task. Null and empty texts have
    no tokens and appear in no sequence. A text without an id is written, with a null in
    ``doc_ids``. Repeated rows are written each, long texts run over several sequences, other
    columns are ignored, and an empty table gives no shards and an empty index.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(ranks)
    packed = documents.select("doc_id", "text").mapInArrow(
        _pack(shared, length), f"number long, n_tokens int, doc_ids array<{kind}>, tokens binary"
    )
    packed = store(packed.withColumn("task", F.spark_partition_id()), "sequences")
    # One row for each task says how many sequences come before its own.
    tasks = packed.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").collect()
    starts, count = [], 0
    for row in tasks:
        starts.append((row["task"], count))
        count += row["n"]
    starts = F.broadcast(spark.createDataFrame(starts, "task int, start long"))
    slot = _slot(F.col("start") + F.col("number"), count, key)
    placed = packed.join(starts, "task").withColumn("slot", slot)
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    folder = new_folder(spark, "shards")
    n_shards = max(1, -(-count // per_shard))
    (
        placed.select("slot", "tokens")
        .repartitionById(n_shards, shard)
        .sortWithinPartitions("slot")
        .select("tokens")
        .mapInArrow(_unpack, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", SEPARATOR)
        .text(folder)
    )
    index = placed.select(
        "slot", shard.alias("shard"), (F.col("slot") % per_shard).cast("int").alias("record"), "n_tokens", "doc_ids"
    )
    return Shards(folder, length, per_shard, count, index)


def read_shard(data: bytes, length: int) -> np.ndarray:
    """The sequences in a shard's bytes, one to a row."""
    return np.frombuffer(data, "<u2").reshape(-1, length + 1)[:, :length]
