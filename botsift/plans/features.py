"""Posts and accounts to the per-user statistics table and the account feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from botsift.operators import accounts as acc
from botsift.operators import posts as po
from botsift.session import write_parquet


def build_user_post_stats(posts: DataFrame, out_path: str) -> DataFrame:
    """Six behaviour metrics per posting user, written to ``out_path`` and read back."""
    return write_parquet(po.user_post_stats(po.valid_posts(posts)), out_path)


def build_account_features(profiles: DataFrame, user_stats: DataFrame, out_path: str,
                           as_of=acc.DEFAULT_AS_OF, source_rank: Column | None = None) -> DataFrame:
    """The account feature table, written to ``out_path`` and read back."""
    features = acc.account_features(profiles, user_stats, as_of, source_rank)
    return write_parquet(features, out_path)
