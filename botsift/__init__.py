"""botsift: account-behaviour features for spam and bot detection, built on Spark DataFrames.

The package turns labelled social-media accounts and their posts into model-ready tables:
load and audit raw delimited files, compute profile and posting-behaviour features, then
deduplicate, impute, standardise and split into reproducible train and test sets.

Layout
------
functions   column expressions (parsing, text, rounding, profile arithmetic)
sources     readers and writers (raw tab-separated lines, CSV, load audit)
operators   table-level transformations (post metrics, account features, preparation, similarity)
plans       multi-step batch jobs that write their outputs (ingest, features, prepare, end to end)
streaming   Structured Streaming versions of ingest, audit and per-user statistics
jobs        one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
