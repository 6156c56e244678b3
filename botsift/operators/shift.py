"""How far the values of one table differ from those of another, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.operators.accounts import FEATURES
from botsift.session import write_parquet

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _value_counts(one: DataFrame, two: DataFrame, features: list[str]) -> DataFrame:
    """(feature, whole, fraction, one, two): how many rows of each table have each value.

    Values are in ``whole`` if both tables hold whole numbers, which doubles can't always tell apart.
    """
    parts = []
    for side, rows in ((1, one), (0, two)):
        values = []
        for k, c in enumerate(features):
            is_whole = all(isinstance(t.schema[c].dataType, _WHOLE) for t in (one, two))
            value = F.col(c).cast("bigint" if is_whole else "double")
            none = F.lit(None).cast("double" if is_whole else "bigint")
            whole, fraction = (value, none) if is_whole else (none, value)
            values.append(F.struct(F.lit(k).alias("feature"), whole.alias("whole"), fraction.alias("fraction")))
        parts.append(rows.select(F.inline(F.array(*values)), F.lit(side).alias("one"), F.lit(1 - side).alias("two")))
    held = parts[0].union(parts[1]).where("whole is not null or fraction is not null")
    return held.groupBy("feature", "whole", "fraction").agg(F.sum("one").alias("one"), F.sum("two").alias("two"))


def distribution_distance(one: DataFrame, two: DataFrame, stage_dir: str, features: list[str] = FEATURES) -> DataFrame:
    """(feature, distance): the largest gap between the shares of values up to any number.

    This is the two-sample Kolmogorov-Smirnov distance, exact, over non-null values; it is null if
    either table has none. The counts of the distinct values are written to ``stage_dir`` in ranges of
    values. Sums over the ranges before give each range its start, so that no task sorts a whole
    column, however common a value is.
    """
    counts = _value_counts(one, two, features)
    counts = counts.repartitionByRange("feature", "whole", "fraction").withColumn("part", F.spark_partition_id())
    counts = write_parquet(counts, f"{stage_dir}/value_counts")

    ranges = counts.groupBy("feature", "part").agg(F.sum("one").alias("ones"), F.sum("two").alias("twos"))
    every = Window.partitionBy("feature")
    before = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "feature", "part",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("ones", "twos")],
        *[F.sum(c).over(every).alias(f"all_{c}") for c in ("ones", "twos")],
    )
    # One row for each range and feature.
    placed = counts.join(F.broadcast(starts), ["feature", "part"])
    so_far = Window.partitionBy("feature", "part").orderBy("whole", "fraction").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side: F.try_divide(F.sum(side).over(so_far) + F.col(f"{side}s_before"), F.col(f"all_{side}s"))
    gaps = placed.select("feature", F.abs(share("one") - share("two")).alias("gap"))
    names = counts.sparkSession.createDataFrame(list(enumerate(features)), "feature int, name string")
    largest = gaps.groupBy("feature").agg(F.max("gap").alias("distance"))
    return F.broadcast(names).join(largest, "feature", "left").select(F.col("name").alias("feature"), "distance")
