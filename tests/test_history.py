from pyspark.sql import functions as F

from botsift.operators import posts as po
from botsift.operators.clients import median_gaps
from botsift.operators.history import post_stats_as_of
from tests.data import GOLDEN_POSTS, POST_SCHEMA


def test_each_moment_sees_only_earlier_posts(spark):
    posts = spark.createDataFrame(GOLDEN_POSTS, POST_SCHEMA)
    valid = po.valid_posts(posts)
    moments = ["2009-01-01 00:00:00", "2010-01-01 00:00:00", "2010-01-01 00:03:00", "2010-01-04 00:00:10", "2011-01-01 00:00:00"]
    users = valid.select("user_id").distinct()
    asked = users.select("user_id", F.explode(F.array(*[F.lit(m).cast("timestamp_ntz") for m in moments])).alias("as_of"))
    found = post_stats_as_of(valid, asked)
    for moment in moments:
        at = F.lit(moment).cast("timestamp_ntz")
        expected = users.join(po.user_post_stats(valid.where(F.col("created_at") <= at)), "user_id", "left")
        got = found.where(F.col("as_of") == at).select(expected.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_medians_of_gaps_in_different_bands(spark):
    gaps = {"even": [0, 5, 9000, 10**7], "odd": [7, 7, 8], "tie": [3600, 3599], "one": [4]}
    rows = [(key, float(gap)) for key, values in gaps.items() for gap in values]
    found = dict(map(tuple, median_gaps(spark.createDataFrame(rows, "key string, gap_s double")).collect()))
    assert found == {"even": 4502.5, "odd": 7.0, "tie": 3599.5, "one": 4.0}
