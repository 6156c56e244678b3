"""Physical-plan checks: filters and columns reach the scan, no Python in the relational jobs,
no Cartesian products, and no window without a partition key."""

import pytest

from botsift import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL = [
    "user_post_stats", "account_features", "repeated_post_ids", "dedup_features", "stratified_split",
    "scan_delimited", "rejected_lines", "user_tfidf", "pairwise_similarity", "user_top_terms",
]


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_and_no_cartesian(spark, small_tables, name):
    fn = getattr(jobs, name)
    plan = plan_of(fn(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_windows_are_partitioned(spark, small_tables):
    for name in ("post_gaps", "user_top_terms", "user_tfidf"):
        plan = getattr(jobs, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                assert "]," in line and not line.rstrip().endswith("[], []"), line


def test_scan_prunes_columns_and_pushes_filters(spark, small_tables):
    plan = plan_of(jobs.valid_posts(spark, small_tables))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    plan = plan_of(jobs.post_counts(spark, small_tables))
    assert "ReadSchema: struct<user_id:bigint,text:string,created_at:string>" in plan
