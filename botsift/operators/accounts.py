"""Account (profile) features and their combination with per-user post statistics.

Input tables have the profiles columns: ``user_id``, ``created_at``, ``collected_at``,
``followings``, ``followers``, ``post_count`` (all as read from text), the two profile lengths
and ``label``. One output row per profile row: repeated rows and repeated ids are kept, since
deduplication belongs to preparation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions.numeric import round_scaled
from botsift.functions.parse import parse_count, parse_time
from botsift.functions.profile import account_age_days, as_of_literal, follow_ratio, posts_per_day
from botsift.operators.posts import USER_STATS_COLUMNS

# Default reference time for account age: a fixed literal, so results do not depend on the run date.
DEFAULT_AS_OF = "2011-02-01 00:00:00"

POST_METRICS = ["url_share", "mention_share", "hashtag_share", "mean_gap_s", "max_gap_s", "repetition_ratio"]

# The fourteen model features and the label, in export order.
FEATURES = [
    "screen_name_length", "description_length", "account_age_days", "followings", "followers",
    "follow_ratio", "posts_per_day", "url_share", "mention_share", "hashtag_share",
    "mean_gap_s", "max_gap_s", "repetition_ratio", "post_count",
]
MODEL_COLUMNS = [*FEATURES, "label"]
FEATURE_TABLE_COLUMNS = ["user_id", "source_rank", *FEATURES, "label"]


def coerce_timestamps(profiles: DataFrame) -> DataFrame:
    """Creation and collection times parsed independently; bad values become null."""
    return profiles.select(
        "user_id",
        parse_time(F.col("created_at")).alias("created_at"),
        parse_time(F.col("collected_at")).alias("collected_at"),
    )


def coerce_counts(profiles: DataFrame) -> DataFrame:
    """The three profile counters as integers; bad or missing values become 0."""
    return profiles.select(
        "user_id",
        *[parse_count(F.col(c)).alias(c) for c in ("followings", "followers", "post_count")],
    )


def _age(profiles: DataFrame, as_of: str | Column | None) -> Column:
    created = parse_time(F.col("created_at"))
    ref = parse_time(F.col("collected_at")) if as_of is None else as_of_literal(as_of)
    return account_age_days(created, ref)


def account_age(profiles: DataFrame, as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Whole days from creation to ``as_of``, at least 1, 0 when creation is unknown."""
    return profiles.select(
        "user_id",
        parse_time(F.col("created_at")).alias("created_at"),
        _age(profiles, as_of).alias("account_age_days"),
    )


def follow_ratios(profiles: DataFrame) -> DataFrame:
    """Smoothed followings-to-followers ratio per profile row."""
    counts = coerce_counts(profiles)
    return counts.select(
        "user_id", "followings", "followers",
        follow_ratio(F.col("followings"), F.col("followers")).alias("follow_ratio"),
    )


def posting_rates(profiles: DataFrame, as_of: str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Profile post counter per day of account age."""
    rows = profiles.select(
        "user_id",
        parse_count(F.col("post_count")).alias("post_count"),
        _age(profiles, as_of).alias("account_age_days"),
    )
    return rows.withColumn(
        "posts_per_day", posts_per_day(F.col("post_count"), F.col("account_age_days"))
    )


def profile_features(
    profiles: DataFrame, as_of: str | Column | None = DEFAULT_AS_OF, source_rank: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Profile-only features per profile row.

    ``as_of=None`` measures each account's age at its own ``collected_at``. ``source_rank``
    defaults to ``1 - label`` (polluter files load first). Columns in ``keep`` are carried along.
    """
    rank = (F.lit(1) - F.col("label")) if source_rank is None else source_rank
    rows = profiles.select(
        "user_id",
        *keep,
        rank.cast("int").alias("source_rank"),
        F.col("screen_name_length").cast("bigint").alias("screen_name_length"),
        F.col("description_length").cast("bigint").alias("description_length"),
        _age(profiles, as_of).alias("account_age_days"),
        *[parse_count(F.col(c)).alias(c) for c in ("followings", "followers", "post_count")],
        F.col("label").cast("int").alias("label"),
    )
    return rows.withColumns(
        {
            "follow_ratio": follow_ratio(F.col("followings"), F.col("followers")),
            "posts_per_day": posts_per_day(F.col("post_count"), F.col("account_age_days")),
        }
    )


def accounts_with_post_stats(profiles: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Every profile row with its user's post statistics, or nulls when the user has none."""
    return profiles.select("user_id", "label").join(user_stats, "user_id", "left").select(
        "user_id", "label", *POST_METRICS
    )


def zero_fill_stats(accounts: DataFrame) -> DataFrame:
    """Missing post metrics become 0; the mention share is rounded to 3 places by scaling."""
    filled = accounts.fillna(0.0, subset=POST_METRICS)
    return filled.withColumn("mention_share", round_scaled(F.col("mention_share"), 3))


def account_features(profiles: DataFrame, user_stats: DataFrame, as_of=DEFAULT_AS_OF,
                     source_rank: Column | None = None) -> DataFrame:
    """The fourteen features plus label (and ``user_id``, ``source_rank``) per profile row.

    ``user_stats`` is :func:`botsift.operators.posts.user_post_stats` over the valid posts.
    Posters without a profile drop out in the left join.
    """
    base = profile_features(profiles, as_of, source_rank)
    stats = user_stats.select(*USER_STATS_COLUMNS)
    joined = zero_fill_stats(base.join(stats, "user_id", "left"))
    return joined.select(*FEATURE_TABLE_COLUMNS)


def account_symbol_shares(profiles: DataFrame, means: DataFrame) -> DataFrame:
    """Profile rows with their user's mean symbol shares, null where the user has no valid post."""
    return profiles.select("user_id", "label").join(means, "user_id", "left").select(
        "user_id", "label", "url_share", "mention_share", "hashtag_share"
    )


def label_conflicts(profiles: DataFrame) -> DataFrame:
    """Accounts listed under both classes, with their row counts per class."""
    return (
        profiles.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1).alias("polluter_rows"),
            F.count_if(F.col("label") == 0).alias("legitimate_rows"),
        )
        .where((F.col("polluter_rows") > 0) & (F.col("legitimate_rows") > 0))
    )


def select_features(features: DataFrame) -> DataFrame:
    """The fifteen model columns in export order (drops ``user_id`` and ``source_rank``)."""
    return features.select(*MODEL_COLUMNS)
