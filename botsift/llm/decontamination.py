"""Benchmark passages in documents, by Wu-Manber search over words.

The patterns are the windows of consecutive words of all benchmark items. A block of words that
no pattern holds lets the search skip ahead by almost a window. Where a block ends a pattern, the
patterns with that suffix are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every byte that isn't a digit, a letter or part of a non-ASCII character becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


class Patterns:
    """Word sequences of one length, with their shift table and suffix buckets."""

    def __init__(self, length: int, block: int = 3):
        self.length, self.block = length, min(block, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)

    def add(self, pattern: tuple, name: str | None) -> None:
        for end in range(self.block, self.length + 1):
            part = pattern[end - self.block : end]
            self.shifts[part] = min(self.length - end, self.shifts.get(part, self.length))
        self.buckets[pattern[-self.block :]].setdefault(pattern, set()).update([] if name is None else [name])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and names of each occurrence, in order."""
        end, size, block, shifts = self.length, self.length, self.block, self.shifts
        far = size - block + 1
        while end <= len(words):
            suffix = tuple(words[end - block : end])
            shift = shifts.get(suffix, far)
            if not shift:
                names = self.buckets[suffix].get(tuple(words[end - size : end]))
                if names is not None:
                    yield end - size, names
                shift = 1
            end += shift


def _blocks(benchmark: DataFrame, window: int, most: int) -> Iterator[dict[int, Patterns]]:
    """The benchmark's patterns by length, in blocks of about ``most`` words."""
    patterns, held = {}, 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = plain_words(text)
        length = min(window, len(words))
        if not length:
            continue
        for start in range(len(words) - length + 1):
            patterns.setdefault(length, Patterns(length)).add(tuple(words[start : start + length]), name)
        held += len(words)
        if held >= most:
            yield patterns
            patterns, held = {}, 0
    if patterns:
        yield patterns


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = shared.value if shared else {}
        for batch in batches:
            counts, hits, items = [], [], []
            for text, before, known in zip(batch["text"], batch["hits"].to_pylist(), batch["items"].to_pylist()):
                words = plain_words(text.as_py())
                spans, names = list(zip(before[::2], before[1::2])), set(known)
                for one in patterns.values():
                    for start, found in one.find(words):
                        names |= found
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(spans[-1][1], start + one.length))
                        else:
                            spans.append((start, start + one.length))
                merged: list[list[int]] = []
                for start, end in sorted(spans):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                counts.append(len(words))
                hits.append([x for span in merged for x in span])
                items.append(sorted(names))
            new = pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *new], ["doc_id", "text", "n_words", "hits", "items"])

    return run


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 2_000_000
) -> DataFrame:
    """``(doc_id, text, n_words, hits, items)`` for every row of ``documents(doc_id, text)``.

    ``hits`` holds the first and the end word of each stretch that lies in windows of the
    benchmark, ``items`` the ids of the items with such windows, as sorted strings. An item with
    fewer words than a window is one window. The benchmark goes through the driver in blocks of
    about ``block_words`` words; each block is sent to the tasks and searched in one pass.
    Null and empty texts have no words and no hits. Items without words are
    ignored; those without an id count in ``hits``, but not in ``items``. Rows that share an item id count as one item. Other columns are ignored, repeated
    documents are answered each, and an empty table gives no rows.
    """
    none = {"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<long>"), "items": F.array().cast("array<string>")}
    found = documents.select("doc_id", "text").withColumns(none)
    schema = found.schema
    searched = False
    for patterns in _blocks(benchmark, window, block_words):
        found = found.mapInArrow(_search(documents.sparkSession.sparkContext.broadcast(patterns)), schema)
        searched = True
    return found if searched else found.mapInArrow(_search(None), schema)


def _is_clean(shared):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        known = shared.value.values()
        held = (any(next(one.find(words), None) for one in known) for words in map(plain_words, texts))
        return pd.Series([not x for x in held], dtype=bool)

    return clean


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 2_000_000
) -> DataFrame:
    """The rows of ``documents`` whose ``text`` holds no window of the benchmark, with all columns.

    Windows are those of ``benchmark_hits``. Null and empty texts stay.
    """
    for patterns in _blocks(benchmark, window, block_words):
        clean = _is_clean(documents.sparkSession.sparkContext.broadcast(patterns))
        documents = documents.where(clean("text"))
    return documents
