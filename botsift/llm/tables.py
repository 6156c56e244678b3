"""Intermediate tables in the shared output folder; a new folder for each call."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from botsift.session import output_path


def new_folder(spark: SparkSession, name: str) -> str:
    return output_path(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and return the written table, so that later steps start from the files."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
