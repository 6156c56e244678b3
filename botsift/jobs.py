"""One job per named query: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables (``profiles``, ``post_log``, ``feature_rows``,
``source_files``, ``account_lines``, ``post_lines``). Jobs that the product runs for their side
effects (writing feature tables, train and test sets, audits) write below the session's output
root (see :mod:`botsift.session`) and return what they wrote, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import accounts as acc
from botsift.operators import classify, clients, coordination, history
from botsift.operators import posts as po
from botsift.operators import prepare as prep
from botsift.operators import shift
from botsift.operators import similarity as sim
from botsift.plans import end_to_end as e2e
from botsift.plans import ingest
from botsift.functions.parse import parse_time
from botsift.plans import prepare as prep_plan
from botsift.plans.refresh import UserStatsStore
from botsift.session import output_path, output_run, read_table, write_parquet
from botsift.sources import csv
from botsift.sources import delimited as dl
from botsift.streaming import audit as stream_audit
from botsift.streaming import ingest as stream_ingest
from botsift.streaming import user_stats as stream_stats

AS_OF = acc.DEFAULT_AS_OF


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_log")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.valid_posts(_posts(spark, tables_dir))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profiles")


def _feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows")


# ------------------------------------------------------------------ posts


def post_gaps(spark, tables_dir):
    """Seconds since the same user's previous valid post."""
    return po.post_gaps(_valid(spark, tables_dir))


def gap_stats(spark, tables_dir):
    """Mean and largest gap between a user's consecutive posts."""
    return po.gap_stats(_valid(spark, tables_dir))


def repeated_posts(spark, tables_dir):
    """Per user, URL-stripped texts occurring more than once."""
    return po.repeated_posts(_valid(spark, tables_dir))


def post_counts(spark, tables_dir):
    """Valid posts per user."""
    return po.post_counts(_valid(spark, tables_dir))


def repeat_totals(spark, tables_dir):
    """Posts in repeated-text groups beside the total, per user."""
    return po.repeat_totals(_valid(spark, tables_dir))


def repetition_ratio(spark, tables_dir):
    """Share of a user's posts whose URL-stripped text repeats."""
    return po.repetition_ratio(_valid(spark, tables_dir))


def user_means(spark, tables_dir):
    """Per-user mean of per-post symbol shares."""
    return po.user_means(_valid(spark, tables_dir))


def posts_with_user_stats(spark, tables_dir):
    """Each valid post with its user's repetition and gap figures."""
    return po.posts_with_user_stats(_valid(spark, tables_dir))


def user_post_stats(spark, tables_dir):
    """Six behaviour metrics per posting user, written as the per-user statistics table."""
    stats = po.user_post_stats(_valid(spark, tables_dir))
    with output_run(spark, "user_post_stats") as out:
        return write_parquet(stats, out)


def coerce_timestamps(spark, tables_dir):
    """Account creation and collection times parsed; bad values null."""
    return acc.coerce_timestamps(_profiles(spark, tables_dir))


def coerce_timestamps_strict(spark, tables_dir):
    """Post times accepted only in the exact layout."""
    return po.parsed_post_times(_posts(spark, tables_dir), strict=True)


def coerce_counts(spark, tables_dir):
    """Profile counters as integers; bad values 0."""
    return acc.coerce_counts(_profiles(spark, tables_dir))


def valid_posts(spark, tables_dir):
    """Posts with a text and a valid time."""
    return _valid(spark, tables_dir)


def valid_post_counts(spark, tables_dir):
    """Post rows before and after the validity filter."""
    return po.valid_post_counts(_posts(spark, tables_dir))


def symbol_shares(spark, tables_dir):
    """Per post, shares of tokens with a URL marker, a mention and a hashtag."""
    return po.symbol_shares(_valid(spark, tables_dir))


def strip_urls(spark, tables_dir):
    """Post texts without URL-like runs."""
    return po.clean_texts(_valid(spark, tables_dir))


def repeated_post_ids(spark, tables_dir):
    """Post ids occurring in more than one row."""
    return po.repeated_post_ids(_posts(spark, tables_dir))


# ------------------------------------------------------------------ accounts


def account_age(spark, tables_dir):
    """Whole days from creation to the reference time."""
    return acc.account_age(_profiles(spark, tables_dir), AS_OF)


def follow_ratio(spark, tables_dir):
    """Smoothed followings-to-followers ratio."""
    return acc.follow_ratios(_profiles(spark, tables_dir))


def posts_per_day(spark, tables_dir):
    """Profile post counter per day of account age."""
    return acc.posting_rates(_profiles(spark, tables_dir), AS_OF)


def accounts_with_post_stats(spark, tables_dir):
    """Every account with its post statistics, nulls where it has none."""
    stats = po.user_post_stats(_valid(spark, tables_dir))
    return acc.accounts_with_post_stats(_profiles(spark, tables_dir), stats)


def zero_fill_stats(spark, tables_dir):
    """Account post statistics with missing values 0 and the mention share rounded."""
    return acc.zero_fill_stats(accounts_with_post_stats(spark, tables_dir))


def select_features(spark, tables_dir):
    """The fifteen model columns in export order."""
    return acc.select_features(_feature_rows(spark, tables_dir))


def account_features(spark, tables_dir):
    """Flagship: fourteen features plus label per account, written as the feature table."""
    stats = po.user_post_stats(_valid(spark, tables_dir))
    features = acc.account_features(_profiles(spark, tables_dir), stats, AS_OF)
    with output_run(spark, "account_features") as out:
        return write_parquet(features, out)


def account_features_as_collected(spark, tables_dir):
    """Account features with age measured at each account's own collection time."""
    stats = po.user_post_stats(_valid(spark, tables_dir))
    return acc.account_features(_profiles(spark, tables_dir), stats, as_of=None)


def account_history_features(spark, tables_dir):
    """Account features as they stood at each collection of an account, with follower changes, so that
    models can learn from the past without seeing later posts; written."""
    features = history.account_history_features(read_table(spark, tables_dir, "profile_history"), _valid(spark, tables_dir))
    with output_run(spark, "account_history_features") as out:
        return write_parquet(features, out)


def client_posting_habits(spark, tables_dir):
    """Per client program, who posts with it, what and how fast, to tell automation tools from
    clients that people use."""
    return clients.client_posting_habits(read_table(spark, tables_dir, "tagged_posts"))


def coordinated_accounts(spark, tables_dir):
    """Groups of accounts that repeatedly post the same texts at almost the same time, to uncover
    spam campaigns run through many accounts."""
    valid = po.valid_posts(read_table(spark, tables_dir, "tagged_posts"))
    with output_run(spark, "coordinated_accounts") as out:
        return coordination.coordinated_accounts(valid, out)


def account_symbol_shares(spark, tables_dir):
    """Accounts with their mean symbol shares, missing where they have no posts."""
    means = po.user_means(_valid(spark, tables_dir))
    return acc.account_symbol_shares(_profiles(spark, tables_dir), means)


def label_conflicts(spark, tables_dir):
    """Accounts present under both classes."""
    return acc.label_conflicts(_profiles(spark, tables_dir))


# ------------------------------------------------------------------ preparation


def dedup_features(spark, tables_dir):
    """Feature rows deduplicated on the fourteen features; first source wins."""
    return prep.dedup_features(_feature_rows(spark, tables_dir))


def distinct_feature_rows(spark, tables_dir):
    """Feature rows without exact repeats."""
    return prep.distinct_rows(_feature_rows(spark, tables_dir))


def median_stats(spark, tables_dir):
    """Exact median and non-null count per feature, saved for reuse."""
    stats = prep.exact_medians(_feature_rows(spark, tables_dir))
    with output_run(spark, "median_stats") as out:
        return write_parquet(stats, out)


def impute_median(spark, tables_dir):
    """Missing feature values filled with the exact column median."""
    rows = _feature_rows(spark, tables_dir)
    return prep.apply_medians(rows, prep.exact_medians(rows))


def impute_median_approx(spark, tables_dir):
    """Missing feature values filled with an approximate median (one sketch pass)."""
    rows = _feature_rows(spark, tables_dir)
    return prep.apply_medians(rows, prep.approx_medians(rows))


def scaler_stats(spark, tables_dir):
    """Fitted standardisation statistics per feature, saved for reuse."""
    stats = prep.scaler_stats(_feature_rows(spark, tables_dir))
    with output_run(spark, "scaler_stats") as out:
        return write_parquet(stats, out)


def zscore(spark, tables_dir):
    """Every feature standardised to mean 0 and population deviation 1."""
    return prep.zscore(_feature_rows(spark, tables_dir))


def stratified_split(spark, tables_dir):
    """Seeded, exact-size, class-preserving train/test split of the feature rows."""
    return prep.stratified_split(_feature_rows(spark, tables_dir), test_size=0.2, seed=42)


def zscore_train_fitted(spark, tables_dir):
    """Train and test standardised with statistics fitted on the train rows only."""
    split = prep.stratified_split(_feature_rows(spark, tables_dir), test_size=0.2, seed=42)
    with output_run(spark, "zscore_train_fitted") as out:
        return prep_plan.fit_on_train(write_parquet(split, f"{out}/split"))


# ------------------------------------------------------------------ raw files and audit


def _raw(spark, tables_dir):
    return (
        read_table(spark, tables_dir, "source_files"),
        read_table(spark, tables_dir, "account_lines"),
        read_table(spark, tables_dir, "post_lines"),
    )


def scan_delimited(spark, tables_dir):
    """Raw post lines split into the four named fields, one record per loaded line."""
    lines = read_table(spark, tables_dir, "post_lines")
    return dl.scan_delimited(lines, dl.POST_FIELDS, dl.file_profile(dl.field_histogram(lines)))


def scan_delimited_accounts(spark, tables_dir):
    """Raw account lines split into the eight named fields."""
    lines = read_table(spark, tables_dir, "account_lines")
    return dl.scan_delimited(lines, dl.ACCOUNT_FIELDS, dl.file_profile(dl.field_histogram(lines)))


def line_counts(spark, tables_dir):
    """Physical lines of every raw file."""
    _, accounts, posts = _raw(spark, tables_dir)
    return dl.line_counts(accounts, posts)


def load_reconciliation(spark, tables_dir):
    """Per listed file: physical, loaded and missing lines, written beside the loaded data."""
    manifest, accounts, posts = _raw(spark, tables_dir)
    recon = dl.load_reconciliation(manifest, dl.kind_profiles(accounts, posts))
    with output_run(spark, "ingest", "audit", "reconciliation_only") as out:
        return write_parquet(recon, out)


def file_gate(spark, tables_dir):
    """Per listed file: width and whether it is loaded; fails when a kind has no accepted file."""
    manifest, accounts, posts = _raw(spark, tables_dir)
    with output_run(spark, "file_gate") as out:
        gate = write_parquet(dl.file_gate(manifest, dl.kind_profiles(accounts, posts)), out)
    for kind in ("accounts", "posts"):
        ingest.require_accepted(gate, kind)
    return gate


def labelled_union(spark, tables_dir):
    """Records of accepted post files stamped with label and source rank."""
    manifest, accounts, posts = _raw(spark, tables_dir)
    profiles = dl.kind_profiles(accounts, posts)
    gate = dl.file_gate(manifest, profiles)
    scanned = dl.scan_delimited(posts, dl.POST_FIELDS, profiles.where(F.col("kind") == "posts"))
    return dl.labelled_union(scanned, gate, "posts")


def ingest_labelled_posts(spark, tables_dir):
    """Raw post files to one labelled post table, with audit and quarantine."""
    manifest, accounts, posts = _raw(spark, tables_dir)
    with output_run(spark, "ingest") as out:
        return ingest.ingest_labelled(manifest, accounts, posts, "posts", out)


def ingest_labelled_accounts(spark, tables_dir):
    """Raw account files to one labelled account table, with audit and quarantine."""
    manifest, accounts, posts = _raw(spark, tables_dir)
    with output_run(spark, "ingest") as out:
        return ingest.ingest_labelled(manifest, accounts, posts, "accounts", out)


def rejected_lines(spark, tables_dir):
    """Every raw line that is not loaded, with its reason, written as the quarantine table."""
    manifest, accounts, posts = _raw(spark, tables_dir)
    with output_run(spark, "ingest") as out:
        return ingest.write_audit(manifest, accounts, posts, out)["rejected"]


def scan_csv(spark, tables_dir):
    """post_log written as headered CSV and read back as strings."""
    posts = _posts(spark, tables_dir).select("user_id", "post_id", "text", "created_at", "label")
    with output_run(spark, "csv", "post_log") as out:
        csv.write_csv(csv.as_text(posts), out)
        return csv.read_csv_strings(spark, out, posts.columns)


def sink_csv(spark, tables_dir):
    """profiles written as headered CSV, replacing older output, and read back as strings."""
    cols = ["user_id", "created_at", "collected_at", "followings", "followers", "post_count",
            "screen_name_length", "description_length", "label"]
    profiles = _profiles(spark, tables_dir).select(*cols)
    with output_run(spark, "csv", "profiles") as out:
        csv.write_csv(csv.as_text(profiles), out)
        return csv.read_csv_strings(spark, out, cols)


# ------------------------------------------------------------------ preparation jobs


def prepare_and_split(spark, tables_dir):
    """Feature rows to deduplicated, imputed, standardised train and test sets."""
    with output_run(spark, "prepare") as out:
        return prep_plan.prepare_and_split(_feature_rows(spark, tables_dir), out, test_size=0.2, seed=42)


def export_train_test(spark, tables_dir):
    """The prepared train and test sets as headered CSV files, read back with their types."""
    with output_run(spark, "export_train_test") as out:
        prep_plan.prepare_and_split(
            _feature_rows(spark, tables_dir), out, test_size=0.2, seed=42, export_format="csv"
        )
        return prep_plan.read_csv_exports(spark, out)


def training_feature_shift(spark, tables_dir):
    """Per feature, the largest gap between its distributions in the training table and in new accounts."""
    new = account_features(spark, tables_dir)
    with output_run(spark, "training_feature_shift") as out:
        return shift.distribution_distance(_feature_rows(spark, tables_dir), new, out)


def feature_class_summary(spark, tables_dir):
    """Mean and exact median of every feature within each class."""
    return prep.class_summary(_feature_rows(spark, tables_dir))


def split_class_counts(spark, tables_dir):
    """Rows per split and label of the prepared sets."""
    return prep_plan.split_class_counts(prepare_and_split(spark, tables_dir))


def apply_fitted_preparation(spark, tables_dir):
    """Account features of new accounts prepared with statistics fitted on the feature rows."""
    with output_run(spark, "fitted") as out:
        fitted = prep_plan.fit_preparation(_feature_rows(spark, tables_dir), out)
    stats = po.user_post_stats(_valid(spark, tables_dir))
    rows = acc.account_features(_profiles(spark, tables_dir), stats, AS_OF)
    return prep_plan.apply_preparation(rows, fitted["medians"], fitted["scaler"])


def end_to_end(spark, tables_dir):
    """Raw labelled files to standardised train and test sets, every stage written."""
    manifest, accounts, posts = _raw(spark, tables_dir)
    with output_run(spark, "end_to_end") as out:
        return e2e.run(manifest, accounts, posts, out, as_of=AS_OF)


# ------------------------------------------------------------------ text similarity


def user_tfidf(spark, tables_dir):
    """Unit-length per-user TF-IDF weights of each post."""
    return sim.user_tfidf(_valid(spark, tables_dir))


def user_top_terms(spark, tables_dir):
    """Each user's 5,000 most frequent terms."""
    return sim.user_top_terms(_valid(spark, tables_dir), k=5000)


def user_tfidf_capped(spark, tables_dir):
    """Per-user TF-IDF weights over the capped vocabulary."""
    return sim.user_tfidf(_valid(spark, tables_dir), k=5000)


def pairwise_similarity(spark, tables_dir):
    """Mean cosine over all pairs of a user's posts."""
    return sim.pairwise_similarity(_valid(spark, tables_dir))


def nearest_post(spark, tables_dir):
    """Squared distance from each post to the same user's nearest other post."""
    with output_run(spark, "nearest_post") as out:
        return sim.nearest_post(_valid(spark, tables_dir), k=5000, stage_dir=out)


def nearest_similarity(spark, tables_dir):
    """Per user, mean of one minus the nearest-neighbour squared distance."""
    with output_run(spark, "nearest_similarity") as out:
        return sim.nearest_similarity(_valid(spark, tables_dir), k=5000, stage_dir=out)


def user_similarity_drift(spark, tables_dir):
    """Per user and month, self-similarity of that month's posts and its change, to catch accounts
    that turn automated."""
    with output_run(spark, "user_similarity_drift") as out:
        return sim.similarity_drift(_valid(spark, tables_dir), out)


def _similarity_stats(valid, similarity):
    means = po.user_means(valid)
    gaps = po.gap_stats(valid)
    return means.join(similarity, "user_id").join(gaps, "user_id").select(
        "user_id", "url_share", "mention_share", "hashtag_share", "similarity", "mean_gap_s", "max_gap_s"
    )


def user_similarity_stats(spark, tables_dir):
    """Per posting user: symbol shares, nearest-neighbour similarity and gaps, written."""
    valid = _valid(spark, tables_dir)
    with output_run(spark, "user_similarity_stats_stage") as stage:
        nearest = sim.nearest_similarity(valid, k=5000, stage_dir=stage)
    stats = _similarity_stats(valid, nearest)
    with output_run(spark, "user_similarity_stats") as out:
        return write_parquet(stats, out)


def user_pairwise_similarity_stats(spark, tables_dir):
    """Per posting user: symbol shares, all-pairs mean cosine and gaps."""
    valid = _valid(spark, tables_dir)
    return _similarity_stats(valid, sim.pairwise_similarity(valid))


def account_similarity_features(spark, tables_dir):
    """Account features with text self-similarity in place of repetition."""
    valid = _valid(spark, tables_dir)
    with output_run(spark, "account_similarity_features") as stage:
        nearest = sim.nearest_similarity(valid, k=5000, stage_dir=stage)
    stats = po.user_post_stats(valid).join(nearest, "user_id")
    features = acc.account_features(_profiles(spark, tables_dir), stats, AS_OF)
    similarity = F.coalesce(F.col("similarity"), F.lit(0.0)).alias("similarity")
    profiles_sim = _profiles(spark, tables_dir).select("user_id").distinct().join(
        stats.select("user_id", "similarity"), "user_id", "left"
    )
    cols = [similarity if c == "repetition_ratio" else F.col(c) for c in acc.FEATURE_TABLE_COLUMNS]
    return features.join(profiles_sim, "user_id", "left").select(*cols)


# ------------------------------------------------------------------ incremental and streaming


def _run_key(tables_dir: str) -> str:
    """A folder name tied to the input tables, so runs over other tables keep separate state."""
    import hashlib

    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def refresh_user_post_stats(spark, tables_dir):
    """Per-user statistics stored for posts before 2010, then upserted with all later rows."""
    posts = _posts(spark, tables_dir)
    cutoff = F.lit("2010-01-01 00:00:00").cast("timestamp_ntz")
    parsed = parse_time(F.col("created_at"))
    early = parsed.isNotNull() & (parsed < cutoff)
    with output_run(spark, "refresh_user_post_stats") as out:
        store = UserStatsStore(spark, out)
        store.take_batch(posts.where(early), "A")
        return store.take_batch(posts.where(~early | early.isNull()), "B")


def stream_ingest_posts(spark, tables_dir):
    """Raw post lines ingested as a stream; restarts resume from the checkpoint."""
    out = output_path(spark, "stream_ingest_posts", _run_key(tables_dir))
    manifest = read_table(spark, tables_dir, "source_files")
    return stream_ingest.run_stream_ingest(spark, tables_dir, manifest, out, pattern="post_lines.parquet")


def stream_load_audit(spark, tables_dir):
    """Per-file load audit maintained from streams of raw lines."""
    out = output_path(spark, "stream_load_audit", _run_key(tables_dir))
    manifest = read_table(spark, tables_dir, "source_files")
    sources = {"accounts": (tables_dir, "account_lines.parquet"), "posts": (tables_dir, "post_lines.parquet")}
    return stream_audit.run_stream_audit(spark, sources, manifest, out)


def stream_user_post_stats(spark, tables_dir):
    """Per-user statistics maintained from a stream of posts, late ones included."""
    out = output_path(spark, "stream_user_post_stats", _run_key(tables_dir))
    return stream_stats.run_stream_user_stats(spark, tables_dir, out, pattern="post_log.parquet")


# ------------------------------------------------------------------ classifiers


def _prepared_sets(spark, tables_dir):
    prepared = prepare_and_split(spark, tables_dir)
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test")


def spam_classifier(spark, tables_dir):
    """Gradient-boosted trees trained on the prepared train set, scoring the test set; the
    model is saved."""
    train, test = _prepared_sets(spark, tables_dir)
    model = classify.fit(train, "gradient_boosted_trees", seed=42)
    with output_run(spark, "spam_classifier") as out:
        model.write().save(f"{out}/model")
    return classify.score(model, test)


def classifier_comparison(spark, tables_dir):
    """Test-set accuracy, precision, recall, F1 and AUC of several classifiers."""
    train, test = _prepared_sets(spark, tables_dir)
    return classify.compare(train, test)


def account_spam_scores(spark, tables_dir):
    """A spam score for every account, by models that never saw that account, written."""
    features = account_features(spark, tables_dir)
    with output_run(spark, "account_spam_scores") as out:
        return write_parquet(classify.cross_fitted_scores(features, seed=42), out)


def classifier_feature_importance(spark, tables_dir):
    """Share of the impurity reduction that each feature brings to boosted trees."""
    train, _ = _prepared_sets(spark, tables_dir)
    return classify.importances(classify.fit(train, "gradient_boosted_trees", seed=42))


def nearest_similarity_approx(spark, tables_dir):
    """Nearest-neighbour similarity, searched within buckets of about 256 posts of a user."""
    with output_run(spark, "nearest_similarity_approx") as out:
        return sim.nearest_similarity(_valid(spark, tables_dir), k=5000, approximate=True, stage_dir=out)
