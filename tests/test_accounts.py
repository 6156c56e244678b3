import pytest
from pyspark.sql import functions as F

from botsift.operators import accounts as acc
from botsift.operators import posts as po
from tests.data import GOLDEN_ACCOUNTS, GOLDEN_POSTS, POST_SCHEMA, PROFILE_SCHEMA


def golden_profiles(spark):
    rows = [(u, c, "2010-01-20 00:00:00", fg, fr, pc, 5, None, u % 2) for (u, c, fg, fr, pc), _ in GOLDEN_ACCOUNTS]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_account_features_golden(spark):
    profiles = golden_profiles(spark)
    posts = spark.createDataFrame(GOLDEN_POSTS, POST_SCHEMA)
    stats = po.user_post_stats(po.valid_posts(posts))
    out = acc.account_features(profiles, stats, as_of="2010-01-11 00:00:00")
    assert out.columns == acc.FEATURE_TABLE_COLUMNS
    rows = {r.user_id: r for r in out.collect()}
    for (user, *_), (age, ratio, rate) in GOLDEN_ACCOUNTS:
        r = rows[user]
        assert (r.account_age_days, r.follow_ratio, r.posts_per_day) == (age, ratio, rate)
        assert r.source_rank == 1 - r.label
    # user 6 has no posts: six zero metrics; user 2 has one post: zero gaps
    six = ["url_share", "mention_share", "hashtag_share", "mean_gap_s", "max_gap_s", "repetition_ratio"]
    assert [rows[6][c] for c in six] == [0.0] * 6
    assert (rows[2].mean_gap_s, rows[2].max_gap_s) == (0.0, 0.0)
    assert rows[1].mention_share == 0.111  # rounded by scaling
    assert rows[1].repetition_ratio == 0.667


def test_accounts_keep_repeated_rows_and_drop_posters_without_profile(spark):
    profiles = golden_profiles(spark)
    profiles = profiles.unionByName(profiles.where("user_id = 1"))
    posts = spark.createDataFrame(GOLDEN_POSTS + [(99, 1, "x", "2010-01-01 00:00:00", 1)], POST_SCHEMA)
    stats = po.user_post_stats(po.valid_posts(posts))
    out = acc.accounts_with_post_stats(profiles, stats)
    assert out.count() == len(GOLDEN_ACCOUNTS) + 1
    assert out.where("user_id = 99").count() == 0
    assert out.where("user_id = 6").collect()[0].url_share is None


def test_as_collected_age(spark):
    profiles = golden_profiles(spark)
    stats = po.user_post_stats(po.valid_posts(spark.createDataFrame(GOLDEN_POSTS, POST_SCHEMA)))
    out = {r.user_id: r.account_age_days for r in acc.account_features(profiles, stats, as_of=None).collect()}
    assert out[1] == 19 and out[3] == 0 and out[4] == 1


def test_label_conflicts(spark):
    profiles = golden_profiles(spark)
    flipped = profiles.where("user_id = 1").withColumn("label", F.lit(0))
    out = acc.label_conflicts(profiles.unionByName(flipped)).collect()
    assert [(r.user_id, r.rows, r.polluter_rows, r.legitimate_rows) for r in out] == [(1, 2, 1, 1)]
