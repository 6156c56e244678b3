"""Values of the jobs that prepare, split, export and classify the feature rows."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from botsift import jobs
from botsift.operators import prepare as prep
from botsift.operators.accounts import FEATURES
from botsift.session import current_output


@pytest.fixture(scope="module")
def rows(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/feature_rows.parquet")


def members(prepared):
    return Counter((r.user_id, r.source_rank, r.label, r.split) for r in prepared.collect())


def test_split_narrows_the_range_where_a_quota_ends(spark):
    df = spark.range(3000).select("id", (F.col("id") % 3).cast("int").alias("label"))
    wide = prep.stratified_split(df, 0.2, buckets=4, most=10_000)
    narrow = prep.stratified_split(df, 0.2, buckets=4, most=5)
    assert sorted(wide.collect()) == sorted(narrow.collect())
    assert narrow.where("split = 'train'").groupBy("label").count().select("count").distinct().collect() == [(800,)]


def test_earlier_results_stay_readable(spark, small_tables):
    first = jobs.median_stats(spark, small_tables)
    second = jobs.median_stats(spark, small_tables)
    assert sorted(first.collect()) == sorted(second.collect())
    assert sorted(spark.read.parquet(current_output(spark, "median_stats")).collect()) == sorted(first.collect())


def test_csv_exports_hold_the_prepared_rows(spark, small_tables):
    exported = jobs.export_train_test(spark, small_tables)
    prepared = jobs.prepare_and_split(spark, small_tables).select(exported.columns)
    digits = lambda df: Counter(tuple(round(x, 9) + 0.0 if isinstance(x, float) else x for x in r) for r in df.collect())
    assert digits(exported) == digits(prepared)


def test_class_summary(rows):
    got = {(r.label, r.feature): (r.mean, r.median) for r in prep.class_summary(rows).collect()}
    held = rows.collect()
    assert len(got) == 14 * len({r.label for r in held})
    for (label, feature), (mean, median) in got.items():
        values = [float(r[feature]) for r in held if r.label == label and r[feature] is not None]
        assert mean == pytest.approx(statistics.fmean(values)) and median == statistics.median(values)


def test_every_account_gets_a_score(spark, small_tables):
    scored = jobs.account_spam_scores(spark, small_tables)
    rows = scored.collect()
    labels = Counter(r.label for r in rows)
    assert len(rows) == spark.read.parquet(f"{small_tables}/profiles.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.label == r.predicted for r in rows) / len(rows) > max(0.8, labels.most_common(1)[0][1] / len(rows))
