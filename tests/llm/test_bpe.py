"""Encoding and decoding against the ``tokenizers`` library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from botsift.llm.bpe import Encoder, decode, decode_ids, encode, token_bytes
from botsift.llm.queries import TOKENIZER, vocabulary

PIECES = ["a", "b", " ", "  ", "\n", "\t", " \n", "<|endoftext|>", "<|", "é", "ה", "中文", "1", "½", "՘", "​"]
PIECES += ["\x1c", "\x85", "\xa0", "'s", "'", "aaaa", "\U0001f600", "...", "the", "ing", "ſ", "�", "\0"]


@pytest.fixture(scope="module")
def definition():
    return vocabulary(name=TOKENIZER).decode()


@pytest.fixture(scope="module")
def both(definition):
    table = token_bytes(definition)
    return Encoder(definition), Tokenizer.from_str(definition), lambda ids: decode_ids(np.array(ids, int), table)


def assert_same(both, texts):
    encoder, library, decoded = both
    for text, ids, wanted in zip(texts, encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == wanted.ids, repr(text[:200])
        assert decoded(wanted.ids) == library.decode(wanted.ids, skip_special_tokens=False)


def test_odd_pieces_in_any_order(both):
    rng = random.Random(1)
    assert_same(both, ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(5000)])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_any_text(both, texts):
    assert_same(both, texts)


def test_very_long_words(both):
    assert_same(both, ["a" * 50_000, "ab" * 20_000 + "中" * 5_000, "thethe" * 9_000])


def test_any_ids_decode_alike(both):
    _, library, decoded = both
    rng = random.Random(2)
    for _ in range(2000):
        ids = rng.choices(range(library.get_vocab_size() + 5), k=6)
        assert decoded(ids) == library.decode(ids, skip_special_tokens=False)


def test_tables_keep_their_other_columns(spark, definition, both):
    rows = [(1, "Hello  world\n", "x"), (2, None, "y"), (2, "", None), (None, "été " * 40_000, "z"), (1, "Hello  world\n", "x")]
    encoded = encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), definition)
    assert encoded.columns == ["doc_id", "ids"]
    found = decode(encoded, definition)
    wanted = [(i, both[1].encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0] or 0, len(r[2]))
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(wanted, key=key)
    assert encode(spark.createDataFrame([], "text string"), definition).collect() == []
    unknown = spark.createDataFrame([(None,), ([10**9],)], "ids array<int>")
    assert [r["text"] for r in decode(unknown, definition).collect()] == [None, ""]
