"""Operators that learn from labelled documents: mixing rates, the quality classifier, likeness."""

import random

import pytest
from pyspark.sql import functions as F

from botsift.llm import mixing, rule_ensemble, target_likeness

WORDS = {
    "en": "the and with reading thing house water light other which",
    "de": "der und mit zwischen straße häuser wasser licht andere welche",
    "fr": "le et avec entre les maisons quelle eau lumière autres",
}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    langs = ["en"] * 6 + ["de"] * 2 + ["fr"]
    rows = []
    for k in range(900):
        lang = langs[k % 9]
        # Good texts are prose, bad ones symbols and repeated words.
        text = " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(60, 90)))
        rows.append((k, text + "." if k % 2 else "### $$ 99 | " * 25 + text[:40], lang, "x"))
    rows += [(900, None, "en", "x"), (901, "", None, "x"), (902, "word " * 50_000, "en", "x"), (None, "no id here", "de", "x"), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rate string").repartition(4)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(0, 900, 5).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("label"))


@pytest.mark.parametrize("floor", [0.0, 1.0])
def test_rates_bring_domains_to_their_targets(documents, labels, floor):
    weights = {"en": 0.4, "de": 0.3, "fr": 0.3}
    prose = documents.where("doc_id % 2 = 1")
    examples = mixing.examples(prose, labels, "lang", most=90)
    assert examples.count() <= 90
    mixer = mixing.fit_rates(prose, examples, weights, floor=floor)
    assert mixer.reached
    rows = prose.select("lang", mixer.measure(F.col("text")).alias("m")).select("lang", "m.*").collect()
    tokens = {lang: sum(r.n_tokens * r.rate for r in rows if r.lang == lang) for lang in weights}
    for lang, share in weights.items():
        assert tokens[lang] / sum(tokens.values()) == pytest.approx(share, abs=0.02)
    assert min(r.rate for r in rows) >= floor


def test_unreachable_targets_are_reported(documents, labels):
    english = documents.where("lang = 'en' and doc_id % 2 = 1")
    assert not mixing.fit_rates(english, mixing.examples(documents, labels, "lang"), {"en": 0.1, "xx": 0.9}, most_steps=3).reached


def test_mixing_an_empty_table(documents, labels):
    none = documents.limit(0)
    mixer = mixing.fit_rates(none, mixing.examples(none, labels, "lang"), {"en": 1.0})
    assert none.select(mixer.measure(F.col("text"))).collect() == []


def test_quality_scores_hold_for_unseen_documents(documents, labels):
    scored = rule_ensemble.score_quality(documents, rule_ensemble.fit(documents, labels)).collect()
    assert len(scored) == documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    unseen = [r for r in scored if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5]
    assert sum(r.predicted == r.doc_id % 2 for r in unseen) / len(unseen) > 0.95


def test_likeness_tells_trusted_texts_from_others(documents, labels):
    ratios = target_likeness.log_ratios(documents, labels.where("label = 1"))
    judged = target_likeness.judge_quality(documents, ratios, 0.0).where("doc_id < 900").collect()
    mean = lambda good: sum(r.likeness for r in judged if r.doc_id % 2 == good) / 450
    assert mean(1) > 0.05 > -0.05 > mean(0)


def test_counts_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        counted = target_likeness.text_counts(spark.createDataFrame([("a b c d",), (None,)], "text string"))
        assert [r.n_repeat_words for r in counted.collect()] == [0, 0]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
