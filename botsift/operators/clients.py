"""How each client program is used: by whom, for what and how fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.text import strip_urls
from botsift.operators import posts as po

#: Seconds in a band of gaps; a task orders the bands of a client, or the gaps within one band.
BAND = 3600


def median_gaps(gaps: DataFrame) -> DataFrame:
    """(key, median_gap_s): exact median of the whole numbers ``gap_s`` for each ``key``.

    Equal gaps are counted first. The bands with the middle ranks are found from their totals, so
    no task has to order all gaps of a key.
    """
    counts = gaps.groupBy("key", "gap_s").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.withColumn("band", F.floor(F.col("gap_s") / BAND))
    by_key = Window.partitionBy("key")
    bands = counts.groupBy("key", "band").agg(F.sum("c").alias("held")).select(
        "key", "band", (F.sum("held").over(by_key.orderBy("band")) - F.col("held")).alias("before"),
        "held", F.sum("held").over(by_key).alias("n"),
    )
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    bands = bands.where((F.col("before") < high) & (F.col("before") + F.col("held") >= low))
    upto = F.col("before") + F.sum("c").over(Window.partitionBy("key", "band").orderBy("gap_s"))
    ranked = counts.join(bands, ["key", "band"]).withColumn("upto", upto)
    middle = [F.min(F.when(F.col("upto") >= rank, F.col("gap_s"))) for rank in (low, high)]
    return ranked.groupBy("key").agg(((middle[0] + middle[1]) / 2).alias("median_gap_s"))


def client_posting_habits(posts: DataFrame) -> DataFrame:
    """One row per ``client`` among the valid posts of ``posts`` (post_log columns and ``client``).

    A missing client name is a client of its own. Repetition and gaps count only a user's posts
    with the same client.
    """
    # A key that is never null, for joins; no name can equal the one for missing names.
    key = F.coalesce(F.concat(F.lit("="), F.col("client")), F.lit(""))
    # One user's posts with one client are treated as those of a user.
    valid = po.valid_posts(posts.withColumn("user_id", F.struct(F.col("user_id").alias("id"), key.alias("key"))))
    texts = po.with_symbol_shares(valid).groupBy("user_id", strip_urls(F.col("text")).alias("clean_text")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("polluter"), po.share_sum("url_share").alias("url"),
    )
    users = texts.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "polluter", "url")], F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated")
    )
    clients = users.groupBy("user_id.key").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("accounts"), *[F.sum(c).alias(c) for c in ("polluter", "url", "repeated")]
    )
    gaps = po.post_gaps(valid).where("gap_s is not null").select("user_id.key", "gap_s")
    share = lambda c: F.col(c).cast("double") / F.col("posts")
    return clients.join(median_gaps(gaps), "key", "left").select(
        F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).alias("client"), "posts", "accounts",
        share("polluter").alias("polluter_share"), share("url").alias("url_share"),
        share("repeated").alias("repeated_share"), "median_gap_s",
    )
