"""Importance resampling against a plain version of its formulas."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from botsift.llm.tables import store
from botsift.llm.target_resampling import first_ranks, resample
from tests.llm.brute import UPPER


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def plain_resample(documents, target, percent, seed, least_words, buckets):
    bucket = lambda word: zlib.crc32(word.encode()) % buckets
    raw, wanted = Counter(), Counter()
    for _, text in documents:
        raw.update(map(bucket, words(text)))
    for text in target:
        wanted.update(map(bucket, words(text)))
    S, T = raw.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((raw[b] + 1) * (T + buckets))))
    rows = []
    for doc_id, text in documents:
        found = [gain(bucket(w)) for w in words(text)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    part = sorted((-r[3], r[0]) for r in rows if r[1] >= least_words)
    rank = {doc_id: k + 1 for k, (_, doc_id) in enumerate(part[: percent * len(part) // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_scores_and_ranks_match_a_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["Straße", "the", "THE", "data", "x1", "été", "ΑΒΓ", "spark", "a-b", "42"]
    documents = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(40)))) for k in range(300)]
    documents += [(300, None), (301, ""), (302, "..."), (303, "word " * 30_000), (304, documents[0][1])]
    target = ["the data x1", "spark spark", None, ""]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in documents], "doc_id long, text string, weight string, rank int")
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 10, 7, least_words=5, buckets=97)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain_resample(documents, target, 10, 7, 5, 97)


def test_longer_features_count_runs_of_words(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a"), (3, None)], "doc_id long, text string")
    found = resample(docs, docs, 100, 1, least_words=1, longest=2)
    assert {r["doc_id"]: (r["n_features"], r["rank"] is not None) for r in found.collect()} == {1: (5, True), 2: (1, True), 3: (0, False)}


def test_ranks_are_exact_over_many_segments(spark):
    rng = random.Random(5)
    # A third of the rows repeat one id, and many scores are equal.
    rows = [(7 if k % 3 == 0 else k, rng.randrange(50), k % 10 != 1) for k in range(6000)] + [(None, 99, True)]
    scored = store(spark.createDataFrame(rows, "doc_id long, score long, takes_part boolean").repartition(12), "scores")
    found = first_ranks(scored, 40, segment_rows=320).collect()
    assert len(found) == len(rows)
    part = sorted((-s, i) for i, s, p in rows if p and i is not None)
    drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in found if r["rank"] is not None)
    assert drawn == [(k + 1, *key) for k, key in enumerate(part[: 40 * len(part) // 100])]


def test_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none, 10, 1).collect() == []
