import math
import random
import sys

import pytest
from pyspark.sql import functions as F

from botsift.operators import prepare as prep


def test_dedup_keeps_first_source_then_lowest_id(spark):
    df = spark.createDataFrame([(9, 0, 5, 1), (2, 1, 5, 0), (3, 1, 6, 0)], "user_id long, source_rank int, x long, label int")
    out = sorted(r.user_id for r in prep.dedup_features(df, features=["x"]).collect())
    assert out == [3, 9]


def test_dedup_treats_nulls_as_equal_and_keeps_columns(spark):
    df = spark.createDataFrame(
        [(1, 1, None, 0.5, 0), (2, 0, None, 0.5, 1), (3, 0, 4, 0.5, 0)],
        "user_id long, source_rank int, a long, b double, label int",
    )
    out = prep.dedup_features(df, features=["a", "b"])
    assert out.columns == df.columns
    assert sorted(tuple(r) for r in out.collect()) == [(2, 0, None, 0.5, 1), (3, 0, 4, 0.5, 0)]


def test_exact_median_midpoint_and_fill(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "screen_name_length long")
    med = prep.exact_medians(df, ["screen_name_length"])
    assert med.collect()[0].median == 2.5
    filled = prep.apply_medians(df, med, ["screen_name_length"])
    assert sorted(r[0] for r in filled.collect()) == [1.0, 2.0, 2.5, 3.0, 4.0]


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 5001])
def test_exact_median_matches_sorting(spark, n):
    random.seed(n)
    values = [random.choice([0.0, 1.5, random.expovariate(0.01), -random.random() * 1e6]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    # few parts force many passes
    got = prep.exact_medians(df, ["v"], parts=16).collect()[0]
    s = sorted(values)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert got.median == expected and got.non_null == n


@pytest.mark.parametrize("values", [
    [math.inf] * 3 + [1.0, 2.0], [-math.inf, -math.inf, 5.0], [math.inf, sys.float_info.max], [-math.inf, math.inf, 0.0],
    [-sys.float_info.max, -math.inf, -1.0, -0.0, 0.0, 5e-324, 1e300], [-1e308, 1e308, 3.0, 4.0] + [float(k) for k in range(60)],
])
def test_exact_median_ends_with_extreme_values(spark, values):
    got = prep.exact_medians(spark.createDataFrame([(v,) for v in values], "v double"), ["v"]).collect()[0]
    s, n = sorted(values), len(values)
    assert (got.median, got.non_null) == ((s[(n - 1) // 2] + s[n // 2]) / 2, n)


def test_median_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert prep.exact_medians(df, ["v"]).collect()[0].median is None


def test_approx_median_within_rank_bound(spark):
    values = list(range(10001))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    m = prep.approx_medians(df, ["v"]).collect()[0].median
    n = len(values)
    assert math.floor(0.49 * n) <= m + 1 <= math.ceil(0.51 * n)


def test_zscore_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (4.0, 0.1), (2.5, 0.1)], "a double, b double")
    out = prep.zscore(df, ["a", "b"]).collect()
    assert [r.a for r in out] == pytest.approx([-1.5, -0.5, 0.5, 1.5, 0.0])
    assert [r.b for r in out] == [0.0] * 5


def test_zscore_constant_column_of_many_rows_is_exactly_zero(spark):
    df = spark.range(1000).select(F.lit(0.1).alias("b"))
    assert {r.b for r in prep.zscore(df, ["b"]).collect()} == {0.0}


def test_split_quotas():
    assert prep.split_quotas({0: 7, 1: 4}, 0.2) == {0: 5, 1: 3}
    with pytest.raises(ValueError):
        prep.split_quotas({0: 7, 1: 1}, 0.2)


def test_stratified_split_sizes_and_stability(spark):
    rows = [(u, 0 if u <= 7 else 1) for u in range(1, 12)]
    df = spark.createDataFrame(rows, "user_id long, label int")
    out = prep.stratified_split(df, 0.2, seed=42)
    counts = {(r.split, r.label): r["count"] for r in out.groupBy("split", "label").count().collect()}
    assert counts == {("train", 0): 5, ("train", 1): 3, ("test", 0): 2, ("test", 1): 1}
    again = prep.stratified_split(df.repartition(5), 0.2, seed=42)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in again.collect())


def test_stratified_split_on_feature_rows(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/feature_rows.parquet")
    out = prep.stratified_split(rows, 0.2, seed=42, buckets=16)
    assert out.count() == rows.count()
    per_label = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    quotas = prep.split_quotas(per_label, 0.2)
    train = {r.label: r["count"] for r in out.where("split = 'train'").groupBy("label").count().collect()}
    assert train == quotas
    # every input row appears exactly once
    assert out.drop("split").exceptAll(rows).count() == 0 and rows.exceptAll(out.drop("split")).count() == 0
