"""Raw labelled account and post files to standardised train and test sets.

Stages and their outputs below ``out_dir``:

====================  =============================================================
ingest                ``ingest/accounts``, ``ingest/posts``, ``ingest/audit/*``, ``ingest/rejected``
post statistics       ``features/user_post_stats``
account features      ``features/accounts``
preparation           ``prepare/*`` including ``prepare/train`` and ``prepare/test``
====================  =============================================================

Every stage reads only what the previous stage wrote and replaces its own outputs, so a rerun
after a stop at any point gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.operators.accounts import DEFAULT_AS_OF
from botsift.plans import features as feat
from botsift.plans import ingest
from botsift.plans import prepare as prep_plan
from botsift.session import write_parquet


def run(manifest: DataFrame, account_lines: DataFrame, post_lines: DataFrame, out_dir: str,
        as_of: str = DEFAULT_AS_OF, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Run every stage; return the prepared rows with their split."""
    audit = ingest.write_audit(manifest, account_lines, post_lines, f"{out_dir}/ingest")
    for kind in ("accounts", "posts"):
        ingest.require_accepted(audit["gate"], kind)
    tables = {}
    for kind, lines in (("accounts", account_lines), ("posts", post_lines)):
        records = ingest.labelled_records(lines, kind, audit["profiles"], audit["gate"])
        tables[kind] = write_parquet(records, f"{out_dir}/ingest/{kind}")
    stats = feat.build_user_post_stats(tables["posts"], f"{out_dir}/features/user_post_stats")
    features = feat.build_account_features(
        tables["accounts"], stats, f"{out_dir}/features/accounts", as_of,
        source_rank=F.col("source_rank"),
    )
    return prep_plan.prepare_and_split(features, f"{out_dir}/prepare", test_size, seed)
