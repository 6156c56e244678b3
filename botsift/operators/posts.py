"""Per-post and per-user behaviour metrics over a post table.

Input tables have the post_log columns: ``user_id``, ``post_id``, ``text``, ``created_at``
(a string) and ``label``. Every metric is computed over *valid* posts: a text that is not null
and a time that parses. Repeated rows are separate posts throughout.

Scale notes
-----------
* Aggregations are keyed by ``user_id`` or ``(user_id, clean_text)`` and use Spark's partial
  (map-side) aggregation, so a user holding a large share of all posts sends at most one
  partial row per map task and key to the shuffle.
* The only ordered computation, gaps between consecutive posts, is windowed over
  ``(user_id, hour)`` rather than ``user_id``; the gap that crosses an hour boundary is fixed
  with a small per-(user, hour) table. A hot user is therefore spread over as many tasks as it
  has active hours instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.numeric import round_scaled, seconds_between
from botsift.functions.parse import parse_time, parse_time_strict
from botsift.functions.text import (
    DEFAULT_SYMBOLS,
    strip_urls,
    symbol_share_columns,
    tokens_without_emails,
)

SHARES = ["url_share", "mention_share", "hashtag_share"]
USER_STATS_COLUMNS = [
    "user_id", "url_share", "mention_share", "hashtag_share",
    "repetition_ratio", "mean_gap_s", "max_gap_s",
]


def valid_posts(posts: DataFrame, strict_time: bool = False) -> DataFrame:
    """Posts with a text and a parseable time; ``created_at`` becomes a naive timestamp."""
    parse = parse_time_strict if strict_time else parse_time
    return (
        posts.where(F.col("text").isNotNull())
        .select(
            F.col("user_id"), F.col("post_id"), F.col("text"),
            parse(F.col("created_at")).alias("created_at"), F.col("label"),
        )
        .where(F.col("created_at").isNotNull())
    )


def valid_post_counts(posts: DataFrame) -> DataFrame:
    """One row: rows before and after the validity filter, and how many were dropped."""
    is_valid = F.col("text").isNotNull() & parse_time(F.col("created_at")).isNotNull()
    return posts.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(is_valid).alias("rows_after"),
    ).withColumn("dropped", F.col("rows_before") - F.col("rows_after"))


def parsed_post_times(posts: DataFrame, strict: bool = False) -> DataFrame:
    """Every post row with its time parsed (leniently, or only the exact layout when strict)."""
    parse = parse_time_strict if strict else parse_time
    return posts.select("user_id", "post_id", parse(F.col("created_at")).alias("created_at"))


def with_symbol_shares(valid: DataFrame, symbols: dict[str, str] | None = None) -> DataFrame:
    """Add one share column per symbol (e-mail tokens excluded) to each valid post."""
    shares = valid.withColumn("_tokens", tokens_without_emails(F.col("text")))
    return shares.withColumns(symbol_share_columns(F.col("_tokens"), symbols)).drop("_tokens")


def share_sum(share: str) -> Column:
    """Sum of a share over posts, in fixed-point numbers so that the order of the rows has no effect."""
    return F.sum(F.col(share).cast("decimal(20,18)"))


def symbol_shares(valid: DataFrame, symbols: dict[str, str] | None = None) -> DataFrame:
    """Per valid post: the share of non-e-mail tokens containing each symbol."""
    out = with_symbol_shares(valid, symbols)
    names = list((symbols or DEFAULT_SYMBOLS).keys())
    return out.select("user_id", "post_id", *names)


def clean_texts(valid: DataFrame) -> DataFrame:
    """Per valid post: the text with URL-like runs removed and ends trimmed."""
    return valid.select("user_id", "post_id", strip_urls(F.col("text")).alias("clean_text"))


def post_gaps(valid: DataFrame) -> DataFrame:
    """Seconds since the same user's previous post (null for the first).

    Order within a user is ``created_at`` then ``post_id`` with nulls first. The window runs
    per (user, hour); the first post of an hour takes the last time of the user's previous
    active hour from a per-(user, hour) summary, which is small next to the posts.
    """
    base = valid.select(
        "user_id", "post_id", "created_at",
        F.date_trunc("HOUR", F.col("created_at")).alias("_hour"),
    )
    in_hour = Window.partitionBy("user_id", "_hour").orderBy(
        F.col("created_at").asc(), F.col("post_id").asc_nulls_first()
    )
    with_prev = base.withColumn("_prev", F.lag("created_at").over(in_hour))
    hours = base.groupBy("user_id", "_hour").agg(F.max("created_at").alias("_hour_last"))
    by_user = Window.partitionBy("user_id").orderBy("_hour")
    hours = hours.select(
        "user_id", "_hour", F.lag("_hour_last").over(by_user).alias("_prev_hour_last")
    )
    prev = F.coalesce(F.col("_prev"), F.col("_prev_hour_last"))
    gap = seconds_between(prev, F.col("created_at")).cast("double")
    return with_prev.join(hours, ["user_id", "_hour"], "inner").select(
        "user_id", "post_id", "created_at", gap.alias("gap_s")
    )


def gap_stats(valid: DataFrame) -> DataFrame:
    """Per user: mean gap ``(last - first) / (n - 1)`` and the largest gap, in seconds.

    Both are null for a user with a single valid post.
    """
    per_user = post_gaps(valid).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        F.max("gap_s").alias("max_gap_s"),
    )
    span = seconds_between(F.col("_first"), F.col("_last")).cast("double")
    mean = F.when(F.col("_n") > 1, span / (F.col("_n") - 1).cast("double"))
    return per_user.select("user_id", mean.alias("mean_gap_s"), "max_gap_s")


def repeated_posts(valid: DataFrame) -> DataFrame:
    """Per user, each URL-stripped text occurring in two or more posts, with its count."""
    return (
        clean_texts(valid)
        .groupBy("user_id", "clean_text")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def post_counts(valid: DataFrame) -> DataFrame:
    """Number of valid post rows per user."""
    return valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))


def _text_groups(valid: DataFrame, with_shares: bool) -> DataFrame:
    """Posts collapsed to (user, clean text) groups, optionally with summed symbol shares."""
    rows = with_symbol_shares(valid) if with_shares else valid
    rows = rows.withColumn("clean_text", strip_urls(F.col("text")))
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_shares:
        aggs += [share_sum(c).alias(f"_sum_{c}") for c in SHARES]
    return rows.groupBy("user_id", "clean_text").agg(*aggs)


def _repeat_columns() -> list:
    return [
        F.sum("n").alias("n_posts"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("repeated"),
    ]


def repeat_totals(valid: DataFrame) -> DataFrame:
    """Per user: valid posts and how many of them fall in repeated-text groups (0 when none)."""
    return _text_groups(valid, with_shares=False).groupBy("user_id").agg(*_repeat_columns())


def _ratio(repeated: str = "repeated", total: str = "n_posts"):
    return round_scaled(F.col(repeated).cast("double") / F.col(total).cast("double"), 3)


def repetition_ratio(valid: DataFrame) -> DataFrame:
    """Per user: share of posts whose URL-stripped text repeats, rounded to 3 places by scaling."""
    return repeat_totals(valid).select("user_id", _ratio().alias("repetition_ratio"))


def user_means(valid: DataFrame) -> DataFrame:
    """Per user: the plain mean over valid posts of each per-post symbol share."""
    n = F.count(F.lit(1)).cast("double")
    means = [(share_sum(c).cast("double") / n).alias(c) for c in SHARES]
    return with_symbol_shares(valid).groupBy("user_id").agg(*means)


def posts_with_user_stats(valid: DataFrame) -> DataFrame:
    """Each valid post with its user's repetition ratio and gap figures."""
    per_user = repetition_ratio(valid).join(gap_stats(valid), "user_id", "inner")
    return valid.select("user_id", "post_id").join(per_user, "user_id", "inner").select(
        "user_id", "post_id", "repetition_ratio", "mean_gap_s", "max_gap_s"
    )


def user_post_stats(valid: DataFrame) -> DataFrame:
    """Six behaviour metrics per posting user, nothing zero-filled.

    Symbol shares and repetition come from one aggregation over (user, clean text) groups;
    gaps from the windowed branch; the two per-user tables are joined on ``user_id``.
    """
    groups = _text_groups(valid, with_shares=True)
    per_user = groups.groupBy("user_id").agg(
        *_repeat_columns(), *[F.sum(f"_sum_{c}").alias(f"_sum_{c}") for c in SHARES]
    )
    means = [
        (F.col(f"_sum_{c}").cast("double") / F.col("n_posts").cast("double")).alias(c) for c in SHARES
    ]
    per_user = per_user.select("user_id", *means, _ratio().alias("repetition_ratio"))
    return per_user.join(gap_stats(valid), "user_id", "inner").select(*USER_STATS_COLUMNS)


def repeated_post_ids(posts: DataFrame) -> DataFrame:
    """Post ids found in two or more rows, with their users and distinct texts."""
    return (
        posts.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("text").alias("texts"),
        )
        .where(F.col("copies") > 1)
    )
