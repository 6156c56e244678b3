"""Where jobs write their outputs.

Jobs write to a shared folder so that every executor, and a rerun after a failure, sees the same
files. The root is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set on the
SparkContext); a ``botsift.output.dir`` setting takes precedence when a deployment wants its
outputs elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "botsift.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs, read from the session's settings."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/") + "/botsift"
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if root:
        return root.rstrip("/") + "/botsift"
    raise RuntimeError(
        "no shared output folder: set spark.checkpoint.dir (or botsift.output.dir) for this session"
    )


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder below the output root, e.g. ``output_path(spark, "features", "accounts")``."""
    return "/".join([output_root(spark), *parts])


@contextmanager
def output_run(spark: SparkSession, *parts: str) -> Iterator[str]:
    """A new folder for one run's output, recorded as the current one once the run succeeds.

    Tables returned by earlier runs stay readable, since no run writes to another's folder.
    """
    folder = output_path(spark, *parts, f"run-{uuid.uuid4().hex}")
    yield folder
    entry = spark.range(1, numPartitions=1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("finished"))
    entry.write.mode("append").parquet(output_path(spark, *parts, "finished"))


def current_output(spark: SparkSession, *parts: str) -> str:
    """The folder of the latest successful run under this name."""
    runs = spark.read.parquet(output_path(spark, *parts, "finished"))
    return runs.agg(F.max_by("folder", "finished")).first()[0]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` replacing older output, and return the written table.

    Reading the files back cuts the lineage: later stages and retries start from the files,
    not from a recomputation of everything upstream.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
