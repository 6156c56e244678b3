"""Byte-pair encoding and decoding of whole texts, with shared prefixes encoded once.

The encoding of a word ends in a token that depends only on the last tokens of the word's shorter
prefixes. So each prefix needs just one number, its last token, and words with a common prefix share
the numbers of that prefix. The distinct words of a stretch of text are put in order, which is a trie
in depth-first order: each word goes back to the prefix that it shares with the one before, and on
from there. The tokens of a word are then read off from its end.

The search tries the tokens that end a prefix. Exactly one of them stays apart from the last token of
what comes before it: no merge of the two tokens' parts reaches across their border.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = 1 << 62
#: Known words and pairs of tokens are forgotten beyond this many, which bounds a worker's memory.
MOST_KNOWN = 500_000
#: Characters of text that are split at once.
STRETCH = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter by which vocabularies write each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """A byte-level vocabulary with its merges, from the text of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, letters = parsed["model"], byte_letters()
        kinds = model["type"], (parsed["pre_tokenizer"] or {}).get("type"), parsed["normalizer"]
        if kinds != ("BPE", "ByteLevel", None) or parsed["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in parsed["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        if len(self.ids.keys() & {bytes([b]) for b in range(256)}) < 256:
            raise ValueError("the vocabulary lacks single bytes")
        self.longest = max(map(len, self.ids))
        self.lengths = {i: len(token) for token, i in self.ids.items()} | {-1: 0}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = model["vocab"][left], model["vocab"][right]
            self.merges[pair] = rank
            self.parts.setdefault(model["vocab"][left + right], pair)
        self.library = Tokenizer.from_str(definition).pre_tokenizer
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.same_class: set[str] = set()
        self.other_class: set[str] = set()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at a token's edge while it is merged, and the merge that ends each."""
        edge, until = [(token, NEVER)], NEVER
        while parts := self.parts.get(token):
            until, token = self.merges[parts], parts[side]
            edge.append((token, until))
        return edge

    def stay_apart(self, one: int, two: int) -> bool:
        """Whether no merge reaches across the border of two neighbouring tokens.

        Merges happen in the order of their ranks, equal ones from left to right.
        """
        return not any(
            (rank := self.merges.get((left, right), NEVER)) < left_until and rank <= right_until and rank < NEVER
            for left, left_until in self._edge(one, 1)
            for right, right_until in self._edge(two, 0)
        )

    def _last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The last token of ``word[:end]``, given those of all shorter prefixes."""
        for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
            token = self.ids.get(word[start:end])
            if token is not None and start:
                pair = last[start] << 32 | token
                if pair not in self.apart:
                    self.apart[pair] = self.stay_apart(last[start], token)
                if not self.apart[pair]:
                    continue
            if token is not None:
                return token
        raise ValueError("no token fits")

    def add_words(self, words: set[str]) -> None:
        """Encode words that aren't known yet, in the depth-first order of their trie."""
        last, before, ids, apart, lengths = [-1], b"", self.ids, self.apart, self.lengths
        for word in sorted([text.encode() for text in words]):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            token = last[-1]
            for end in range(shared + 1, len(word) + 1):
                # Mostly, the token before grows by this byte, or the byte starts a new one.
                start = end - 1 - lengths[token]
                grown = ids.get(word[start:end])
                if grown is not None and (not start or apart.get(last[start] << 32 | grown)):
                    token = grown
                else:
                    token = self._last_token(word, end, last)
                last.append(token)
            tokens, end = [token], len(word) - lengths[token]
            while end:
                tokens.append(last[end])
                end -= lengths[last[end]]
            self.words[word.decode()], before = array("i", tokens[::-1]).tobytes(), word

    def split(self, text: str) -> list[str]:
        """The words of a text, as the library splits it.

        Its Unicode tables can be older than those of ``regex``. A text with a character on which
        the two differ is split by the library itself, which is slower.
        """
        if not text.isascii():
            for c in set(text) - self.same_class - self.other_class:
                probe = f"a{c}1{c}{c} "
                same = SPLIT.findall(probe) == self._library_split(probe)
                (self.same_class if same else self.other_class).add(c)
            if self.other_class and not self.other_class.isdisjoint(text):
                return self._library_split(text)
        return SPLIT.findall(text)

    def _library_split(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens, four bytes each."""
        if len(self.words) > MOST_KNOWN:
            self.words = {}
        if len(self.apart) > MOST_KNOWN:
            self.apart = {}
        split = [self.split(text) for text in texts]
        self.add_words(set().union(*split) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; special tokens that it spells out count as such."""
        parts = [self.at_special.split(text) if self.special else [text] for text in texts]
        plain = iter(self._encode_plain([p for row in parts for p in row[::2]]))
        joined = (b"".join(self.special[p] if k % 2 else next(plain) for k, p in enumerate(row)) for row in parts)
        return [np.frombuffer(ids, np.int32) for ids in joined]


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> np.ndarray:
    """What each id stands for, and nothing for the last entry."""
    parsed, letters = json.loads(definition), byte_letters()
    special = {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    tokens = {i: bytes(letters[c] for c in token) for token, i in parsed["model"]["vocab"].items() if i not in special} | special
    table = np.full(max(tokens) + 2, b"", object)
    for i, token in tokens.items():
        table[i] = token
    return table


def decode_ids(ids: np.ndarray, table: np.ndarray) -> str:
    """The text of these ids; unknown ones are passed over, and broken characters replaced."""
    known = np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1)
    return b"".join(table[known]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """Workers serve many tasks, and keep the vocabulary and the words they know."""
    return Encoder(definition)


def _stretches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``STRETCH`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= STRETCH:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """Replace ``text`` in ``documents(text, ...)`` by ``ids``, its token ids.

    ``definition`` is the text of a ``tokenizers`` JSON file with a byte-level BPE vocabulary. Null
    and empty texts have no ids. Texts are encoded whole, however long; repeated rows are encoded
    each, other columns stay as they are, and an empty table gives no rows. A column that is called
    ``ids`` already is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            ids = [tokens for texts in _stretches(batch["text"]) for tokens in encoder.encode(texts)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *ids])
            kept = [name for name in batch.schema.names if name not in ("text", "ids")]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), lists], [*kept, "ids"])

    schema = documents.drop("text", "ids").withColumn("ids", F.lit(None).cast("array<int>")).schema
    return documents.mapInArrow(run, schema)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``text`` to ``encoded(ids, ...)``: what the ids stand for, special tokens included.

    Null ids give a null text, no ids an empty one. Ids that aren't in the vocabulary are passed
    over. A column that is called ``text`` already is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value)
        for batch in batches:
            lists = batch["ids"]
            flat, present = lists.flatten().fill_null(-1).to_numpy(), lists.is_valid().to_pylist()
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            texts = [decode_ids(ids, table) if held else None for ids, held in zip(np.split(flat, ends[:-1]), present)]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(texts, pa.string())], [*kept, "text"])

    schema = encoded.drop("text").withColumn("text", F.lit(None).cast("string")).schema
    return encoded.mapInArrow(run, schema)
