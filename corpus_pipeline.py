"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with all their
columns; the last one returns where each training sequence is. ``run`` writes what a stage returns
to the shared output folder and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import decontamination, mixing, near_duplicates, rule_ensemble, token_shards
from botsift.llm.queries import LANGUAGE_WEIGHTS, vocabulary
from botsift.llm.tables import store
from botsift.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels").withColumnRenamed("quality", "label")
    return rule_ensemble.accepted(docs, rule_ensemble.fit(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; those without an id stay."""
    surplus = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def in_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of scarce languages; every document stays at least once."""
    labelled = mixing.examples(docs, read_table(spark, tables_dir, "labels"), "lang")
    mixer = mixing.fit_rates(docs, labelled, LANGUAGE_WEIGHTS, floor=1.0)
    row = docs.select(F.struct("*").alias("row"), mixer.measure(F.col("text"))["rate"].alias("rate"))
    copies = mixing.copies(F.col("rate"), "row.doc_id")
    return row.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def as_token_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token shards in training order; one row for each sequence."""
    return token_shards.write_shards(docs, vocabulary()).index


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_texts),
    ("mixing to target weights", in_target_mix),
    ("token shards", as_token_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
