"""Headered UTF-8 CSV that keeps quotes, tabs, newlines and edge spaces inside values.

Values are quoted when needed and quotes are doubled; leading and trailing spaces are written
and read as they are. Reading uses ``multiLine`` so that a quoted newline stays inside its
value; each file is then read by one task, so write as many files as there are partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files under ``path``, replacing older output."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV files with every column as a string, in the given column order."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**_OPTIONS, multiLine="true").csv(path)


def read_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV files inferring column types (one extra pass over the data)."""
    return spark.read.options(**_OPTIONS, multiLine="true", inferSchema="true").csv(path)


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text (numbers in decimal, times as ISO strings)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
