import pytest
from pyspark.sql import functions as F

from botsift.operators import posts as po
from tests.data import GOLDEN_POST_STATS, GOLDEN_POSTS, POST_SCHEMA


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN_POSTS, POST_SCHEMA)


def test_valid_posts_drop_null_text_and_bad_time(golden):
    valid = po.valid_posts(golden)
    assert sorted(r.post_id for r in valid.collect()) == [1, 2, 3, 4, 7, 8, 9, 10, 11, 12, 13]
    counts = po.valid_post_counts(golden).collect()[0]
    assert (counts.rows_before, counts.rows_after, counts.dropped) == (13, 11, 2)


def test_user_post_stats_golden(golden):
    stats = {r.user_id: r for r in po.user_post_stats(po.valid_posts(golden)).collect()}
    assert set(stats) == set(GOLDEN_POST_STATS)
    for user, expected in GOLDEN_POST_STATS.items():
        r = stats[user]
        got = (r.url_share, r.mention_share, r.hashtag_share, r.repetition_ratio, r.mean_gap_s, r.max_gap_s)
        for g, e in zip(got, expected[:6]):
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-9), (user, got, expected)


def test_repeated_posts_and_totals(golden):
    valid = po.valid_posts(golden)
    repeated = {(r.user_id, r.clean_text): r.n for r in po.repeated_posts(valid).collect()}
    assert repeated == {(1, "buy now"): 2, (5, ""): 2}
    totals = {r.user_id: (r.n_posts, r.repeated) for r in po.repeat_totals(valid).collect()}
    assert totals == {1: (3, 2), 2: (1, 0), 3: (2, 0), 4: (3, 0), 5: (2, 2)}


def test_post_gaps_order_and_ties(spark):
    rows = [
        (1, 3, "a", "2010-01-01 00:00:05", 0),
        (1, None, "b", "2010-01-01 00:00:05", 0),
        (1, 2, "c", "2010-01-01 00:00:00", 0),
        (1, 2, "c", "2010-01-01 00:00:00", 0),  # a repeated row
        (1, 9, "d", "2010-01-01 01:00:01", 0),  # crosses an hour boundary
        (1, 10, "e", "2010-01-01 03:30:00", 0),
    ]
    valid = po.valid_posts(spark.createDataFrame(rows, POST_SCHEMA))
    gaps = sorted(((r.created_at, r.post_id is None, r.post_id or 0, r.gap_s) for r in po.post_gaps(valid).collect()),
                  key=lambda x: (x[0], not x[1], x[2], x[3] is not None, x[3] or 0))
    assert [g[3] for g in gaps] == [None, 0.0, 5.0, 0.0, 3596.0, 8999.0]
    stats = po.gap_stats(valid).collect()[0]
    assert stats.max_gap_s == 8999.0
    assert stats.mean_gap_s == pytest.approx((3 * 3600 + 30 * 60) / 5)


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    posts = spark.read.parquet(f"{small_tables}/post_log.parquet")
    a = po.user_post_stats(po.valid_posts(posts))
    b = po.user_post_stats(po.valid_posts(posts.repartition(7, "text")))
    ra = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in a.collect())
    rb = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in b.collect())
    assert ra == rb


def test_gap_law_mean_equals_span_over_count(spark, small_tables):
    valid = po.valid_posts(spark.read.parquet(f"{small_tables}/post_log.parquet"))
    span = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.timestamp_diff("SECOND", F.min("created_at"), F.max("created_at"))).alias("s"),
    )
    joined = po.gap_stats(valid).join(span, "user_id").collect()
    for r in joined:
        if r.n == 1:
            assert r.mean_gap_s is None and r.max_gap_s is None
        else:
            assert r.mean_gap_s == pytest.approx(r.s / (r.n - 1))
            assert r.max_gap_s >= r.mean_gap_s - 1e-9


def test_shares_lie_in_unit_interval(spark, small_tables):
    valid = po.valid_posts(spark.read.parquet(f"{small_tables}/post_log.parquet"))
    out = po.symbol_shares(valid).agg(*[F.min(c) for c in po.SHARES], *[F.max(c) for c in po.SHARES]).collect()[0]
    assert all(0.0 <= v <= 1.0 for v in out)


def test_mean_shares_do_not_depend_on_row_order(spark):
    texts = [" ".join(["@a", "#b", "http://c"][: k % 4] + ["word"] * (k % 11 + 1)) for k in range(400)]
    rows = [(1, k, text, "2010-01-01 00:00:00", 0) for k, text in enumerate(texts)]
    results = set()
    for order, parts in [(rows, 1), (rows[::-1], 3), (sorted(rows, key=lambda r: r[2]), 7)]:
        valid = po.valid_posts(spark.createDataFrame(order, POST_SCHEMA).repartition(parts))
        for table in (po.user_means(valid), po.user_post_stats(valid)):
            results.add(tuple(table.select(*po.SHARES).first()))
    assert len(results) == 1
