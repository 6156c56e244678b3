"""One query for each operator: ``(spark, tables_dir)`` to a DataFrame over the whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import (
    bpe,
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    repeated_passages,
    rule_ensemble,
    secrets,
    source_divergence,
    target_likeness,
    target_resampling,
    token_shards,
    url_filter,
)
from botsift.session import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Shares of all tokens that the training data is to have in each language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: A vocabulary with its merges and its way of splitting texts.
TOKENIZER = "byte_bpe_50k.json"
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql").read_text()
#: Mean log ratio below which a text isn't like the trusted ones.
LEAST_LIKENESS = -0.1


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.labelled_urls(spark), URL_RULES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), 3, 0.85)


def _digest(values) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with ten-word windows of benchmark items, and how many of their words those cover."""
    hits = decontamination.benchmark_hits(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda s, x: x - s)
    return hits.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest("items").alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, by kind."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        _digest(written(F.filter("spans", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
        F.array_join(written("spans"), ",").alias("spans"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base text counts and likeness to documents labelled as good, with a verdict for each."""
    documents = read_table(spark, tables_dir, "documents")
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    ratios = target_likeness.log_ratios(documents, trusted)
    return target_likeness.judge_quality(documents, ratios, LEAST_LIKENESS)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out third."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").withColumnRenamed("quality", "label").where(~held_out)
    scored = rule_ensemble.score_quality(documents, rule_ensemble.fit(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document, with their places and coverage."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A tokenizer's file, from a folder that ``TOKENIZER_DIR`` names if none is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards; one row for each sequence says where it is."""
    return token_shards.write_shards(read_table(spark, tables_dir, "documents"), vocabulary()).index


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is to appear for the languages' shares to match their targets."""
    documents = read_table(spark, tables_dir, "documents")
    labelled = mixing.examples(documents, read_table(spark, tables_dir, "labels"), "lang")
    mixer = mixing.fit_rates(documents, labelled, LANGUAGE_WEIGHTS)
    measured = documents.select("doc_id", mixer.measure(F.col("text")).alias("found"))
    chances = [F.get("found.chances", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(mixer.classifier.domains)]
    copies = mixing.copies(F.col("found.rate"), "doc_id").alias("copies")
    return measured.select("doc_id", "found.n_tokens", *chances, "found.rate", copies, F.lit(mixer.reached).alias("targets_met"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with an earlier one."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words and more, likelier the more they resemble the benchmark."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return target_resampling.resample(documents, benchmark, percent=10, seed=2024)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and each one's typical words."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    definition = vocabulary(name=TOKENIZER).decode("utf-8")
    encoded = bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), definition)
    return bpe.decode(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
