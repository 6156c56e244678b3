"""Accounts that repeatedly post the same texts at almost the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.numeric import seconds_between
from botsift.functions.text import strip_urls
from botsift.operators.components import connected_components
from botsift.session import write_parquet


def _shared_posts(valid: DataFrame, seconds: int) -> DataFrame:
    """(user_id, text, at, slot): posts that can count, of users with two such texts or more.

    A post can count if another account has its text in the same or a neighbouring time slot. Only the
    lowest and highest account of each slot are needed to tell.
    """
    at = seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at")).cast("bigint")
    posts = valid.select("user_id", strip_urls(F.col("text")).alias("text"), at.alias("at")).where("text <> ''").distinct()
    posts = posts.withColumn("slot", F.floor(F.col("at") / seconds))
    ends = posts.groupBy("text", "slot").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    around = ends.select("text", F.explode(F.array(*[F.col("slot") + k for k in (-1, 0, 1)])).alias("slot"), "low", "high")
    around = around.groupBy("text", "slot").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    posts = posts.join(around, ["text", "slot"], "left_semi")
    users = posts.groupBy("user_id").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b")
    return posts.join(users, "user_id", "left_semi")


def account_links(valid: DataFrame, stage_dir: str, seconds: int = 60, texts: int = 2) -> DataFrame:
    """(a, b): accounts that posted at least ``texts`` equal texts within ``seconds`` of each other, ``a < b``.

    Texts are compared without URLs. Accounts are paired only within a text and a time slot, and the
    posts are written first, so that Spark can split a slot in which very many accounts post.
    """
    posts = write_parquet(_shared_posts(valid, seconds), f"{stage_dir}/shared_posts")
    earlier = posts.select(
        "text", F.col("user_id").alias("one"), F.col("at").alias("from"), F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("slot")
    )
    both = earlier.join(posts, ["text", "slot"]).where((F.col("one") != F.col("user_id")) & (F.col("at") - F.col("from")).between(0, seconds))
    pairs = both.select(F.least("one", "user_id").alias("a"), F.greatest("one", "user_id").alias("b"), "text").distinct()
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= texts).select("a", "b")


def coordinated_accounts(valid: DataFrame, stage_dir: str, seconds: int = 60, texts: int = 2) -> DataFrame:
    """(user_id, group_id, group_size, partners) for each account with a link (see :func:`account_links`).

    Accounts joined by a chain of links are one group, named after its lowest ``user_id``;
    ``partners`` counts direct links.
    """
    links = write_parquet(account_links(valid, stage_dir, seconds, texts), f"{stage_dir}/links")
    partners = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("user_id")).agg(F.count(F.lit(1)).alias("partners"))
    groups = connected_components(links, f"{stage_dir}/groups").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").join(partners, "user_id").select("user_id", "group_id", "group_size", "partners")
