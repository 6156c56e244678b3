"""Account features as they stood at earlier moments, without anything that came later.

Each post belongs to the first moment of its user that sees it. Figures are gathered per moment and
then added up over a user's moments, so a post is read once however often its account was collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.numeric import round_scaled, seconds_between
from botsift.functions.parse import parse_count_or_null, parse_time
from botsift.functions.text import strip_urls
from botsift.operators import accounts as acc
from botsift.operators import posts as po

CHANGES = {"followers": "followers_change", "followings": "followings_change"}


def post_stats_as_of(valid: DataFrame, moments: DataFrame) -> DataFrame:
    """The metrics of :func:`botsift.operators.posts.user_post_stats` for each of ``moments(user_id, as_of)``,
    over the posts up to that moment; all null without such posts."""
    moments = moments.distinct()
    times = moments.groupBy("user_id").agg(F.array_sort(F.collect_list("as_of")).alias("_times"))

    def placed(rows: DataFrame) -> DataFrame:
        first = F.get(F.filter("_times", lambda t: t >= F.col("created_at")), F.lit(0))
        return rows.join(times, "user_id").withColumn("as_of", first).where("as_of is not null")

    # A text counts as repeated from its second post on, and then with all its posts.
    texts = placed(po.with_symbol_shares(valid)).groupBy("user_id", strip_urls(F.col("text")).alias("clean_text"), "as_of")
    texts = texts.agg(F.count(F.lit(1)).alias("n"), *[po.share_sum(c).alias(c) for c in po.SHARES])
    so_far = F.sum("n").over(Window.partitionBy("user_id", "clean_text").orderBy("as_of"))
    repeated = lambda n: F.when(n > 1, n).otherwise(0)
    texts = texts.withColumn("repeated", repeated(so_far) - repeated(so_far - F.col("n")))
    sums = ["n", "repeated", *po.SHARES]
    texts = texts.groupBy("user_id", "as_of").agg(*[F.sum(c).alias(c) for c in sums])

    gaps = placed(po.post_gaps(valid)).groupBy("user_id", "as_of").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.max("gap_s").alias("max_gap_s")
    )
    known = moments.join(texts, ["user_id", "as_of"], "left").join(gaps, ["user_id", "as_of"], "left")
    until = Window.partitionBy("user_id").orderBy("as_of")
    known = known.select(
        "user_id", "as_of", *[F.sum(c).over(until).alias(c) for c in sums],
        F.min("first").over(until).alias("first"), *[F.max(c).over(until).alias(c) for c in ("last", "max_gap_s")],
    )
    n = F.col("n").cast("double")
    span = seconds_between(F.col("first"), F.col("last")).cast("double")
    return known.select(
        "user_id", "as_of", *[(F.col(c).cast("double") / n).alias(c) for c in po.SHARES],
        round_scaled(F.col("repeated").cast("double") / n, 3).alias("repetition_ratio"),
        F.when(n > 1, span / (n - 1)).alias("mean_gap_s"), "max_gap_s",
    )


def account_history_features(history: DataFrame, valid: DataFrame) -> DataFrame:
    """The fourteen features for each collection of an account, with the changes of its followers and followings.

    ``history`` has the profiles columns and ``round_no``. Rows without a valid ``collected_at`` are
    left out. A change is measured against the user's collection with the next lower ``round_no``, and is
    null if there is none or a counter can't be read.
    """
    before = Window.partitionBy("user_id").orderBy("round_no")
    rows = history.withColumn("as_of", parse_time(F.col("collected_at"))).where("as_of is not null")
    counts = {c: parse_count_or_null(F.col(c)) for c in CHANGES}
    rows = rows.withColumns({name: counts[c] - F.lag(counts[c]).over(before) for c, name in CHANGES.items()})
    features = acc.profile_features(rows, None, keep=("round_no", "as_of", *CHANGES.values()))
    stats = post_stats_as_of(valid, rows.select("user_id", "as_of"))
    filled = acc.zero_fill_stats(features.join(stats, ["user_id", "as_of"], "left"))
    return filled.select(
        "user_id", "round_no", F.col("as_of").alias("collected_at"), *acc.FEATURES, *CHANGES.values(), "label"
    )
