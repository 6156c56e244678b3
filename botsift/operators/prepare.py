"""Training-set preparation: deduplicate, impute, standardise and split.

Fitted statistics (medians, means, deviations) are small tables with one row per feature. They
are computed by distributed aggregations; only those few rows reach the driver, where they
become literals in the expressions applied to every row.
"""

from __future__ import annotations

import math
import struct

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.operators.accounts import FEATURES

_STAT_SCHEMA_MEDIAN = "feature string, median double, non_null bigint"
_STAT_SCHEMA_SCALER = "feature string, non_null bigint, mean double, std double, min double, max double"


# --------------------------------------------------------------------------------------------
# Deduplication


def dedup_features(df: DataFrame, features: list[str] = FEATURES,
                   order: tuple[str, ...] = ("source_rank", "user_id")) -> DataFrame:
    """One row per distinct feature vector: the first by ``order``, other columns unchanged.

    Nulls compare equal. ``min_by`` is a partial aggregate, so a feature vector shared by a
    large fraction of the rows is reduced map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in features]
    tiebreak = [*order, *[c for c in others if c not in order]]
    keep = F.min_by(F.struct(*others), F.struct(*tiebreak)).alias("_keep")
    kept = df.groupBy(*features).agg(keep)
    return kept.select(*[F.col(f"_keep.{c}") if c in others else F.col(c) for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows removed (all columns compared, nulls equal)."""
    return df.distinct()


# --------------------------------------------------------------------------------------------
# Medians


def _sortable(value: float) -> int:
    """A whole number for each double, in the same order."""
    (bits,) = struct.unpack("<q", struct.pack("<d", value + 0.0))
    return bits if bits >= 0 else -(bits & 0x7FFFFFFFFFFFFFFF)


def _double(number: int) -> float:
    """The double that :func:`_sortable` gives this number."""
    return struct.unpack("<d", struct.pack("<Q", number if number >= 0 else -number | 1 << 63))[0]


def _cuts(low: float, high: float, parts: int) -> list[float]:
    """Bounds of up to ``parts`` ranges that hold equally many doubles from ``low`` to ``high``."""
    first, last = _sortable(low), _sortable(high) + 1
    cuts = map(_double, sorted({first + (last - first) * k // parts for k in range(parts)}))
    return [-math.inf, *(c for c in cuts if -math.inf < c < math.inf), math.inf]


def exact_medians(df: DataFrame, features: list[str] = FEATURES, parts: int = 256) -> DataFrame:
    """Exact median and non-null count of each feature, as a (feature, median, non_null) table.

    Radix selection. Doubles in order are whole numbers of 64 bits, and each pass cuts the range
    that holds a feature's middle value into ``parts`` ranges of equally many doubles. It counts the
    values in each and goes on with the range of the middle one. So with 256 parts (8 bits) at most
    eight passes are needed, whatever the values, infinities included; mostly it is two or three,
    since a range shrinks to the values found in it. A pass is a partially aggregated scan, of which
    ``parts`` rows for each feature reach the driver. An even count takes the midpoint of the two
    middle values. NaN counts as infinity.
    """
    spark = df.sparkSession
    # Adding 0.0 turns -0.0, which a search takes for a smaller number, into 0.0.
    value = lambda c: F.when(F.isnan(c.cast("double")), F.lit(math.inf)).otherwise(c.cast("double") + F.lit(0.0))
    values = df.select(*[value(F.col(c)).alias(f"v{k}") for k, c in enumerate(features)])
    first = values.agg(*[x for c in values.columns for x in (F.count(c), F.min(c), F.max(c))]).first()
    counts = {k: first[3 * k] for k in range(len(features))}
    bands = {k: (first[3 * k + 1], first[3 * k + 2]) for k in counts if counts[k]}
    middle: dict[int, list[float]] = {}
    # Infinity can only be the end of a range, so it gets the one that is kept for NaN.
    finite = lambda v: F.when(v < math.inf, v).otherwise(F.lit(math.nan))
    while bands:
        at = sorted(bands)
        cut = Bucketizer(
            splitsArray=[_cuts(*bands[k], parts) for k in at],
            inputCols=[f"f{k}" for k in at], outputCols=[f"b{k}" for k in at], handleInvalid="keep",
        ).transform(values.withColumns({f"f{k}": finite(F.col(f"v{k}")) for k in at}))
        placed = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"b{k}").alias("b"), F.col(f"v{k}").alias("v")) for k in at])
        found = cut.select(F.inline(placed)).where("v is not null").groupBy("k", "b")
        found = found.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        for k in at:
            before, ranges = 0, sorted((r for r in found if r["k"] == k), key=lambda r: r["b"])
            wanted = (counts[k] - 1) // 2
            for place, r in enumerate(ranges):
                if wanted < before + r["n"]:
                    break
                before += r["n"]
            if r["low"] == r["high"]:
                # The other middle value is the same or the next one.
                same = counts[k] // 2 < before + r["n"]
                middle[k] = [r["low"], r["low"] if same else ranges[place + 1]["low"]]
                del bands[k]
            else:
                bands[k] = r["low"], r["high"]
    rows = [(c, sum(middle[k]) / 2 if k in middle else None, counts[k]) for k, c in enumerate(features)]
    return spark.createDataFrame(rows, _STAT_SCHEMA_MEDIAN)


def class_summary(df: DataFrame, features: list[str] = FEATURES, label: str = "label") -> DataFrame:
    """(label, feature, mean, median) for every class, over its non-null values.

    A feature without values in a class has a row with nulls.
    """
    means = df.groupBy(label).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features])
    rows = []
    for r in means.collect():  # one row per class
        medians = _stat_map(exact_medians(df.where(F.col(label).eqNullSafe(F.lit(r[label]))), features))
        rows += [(r[label], c, r[c], medians[c]["median"]) for c in features]
    kind = df.schema[label].dataType.simpleString()
    return df.sparkSession.createDataFrame(rows, f"{label} {kind}, feature string, mean double, median double")


def approx_medians(df: DataFrame, features: list[str] = FEATURES, accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error about 1/accuracy) from one pass of quantile sketches."""
    spark = df.sparkSession
    aggs = []
    for c in features:
        v = F.col(c).cast("double")
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m_{c}"), F.count(v).alias(f"n_{c}")]
    row = df.agg(*aggs).collect()[0]
    return spark.createDataFrame(
        [(c, row[f"m_{c}"], row[f"n_{c}"]) for c in features], _STAT_SCHEMA_MEDIAN
    )


def _stat_map(stats: DataFrame, key: str = "feature") -> dict[str, dict]:
    """A fitted-statistics table (one row per feature: a bounded size) as a Python dict."""
    return {r[key]: r.asDict() for r in stats.collect()}


def apply_medians(df: DataFrame, medians: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Fill nulls of each feature with its fitted median.

    The two profile lengths, the nullable columns, become double because a median can be a
    midpoint such as 2.5; other columns keep their type.
    """
    fitted = _stat_map(medians)
    cols = {}
    for c in features:
        m = fitted.get(c, {}).get("median")
        dtype = df.schema[c].dataType
        if c in ("screen_name_length", "description_length") or isinstance(dtype, (T.DoubleType, T.FloatType)):
            target = "double"
        else:
            target = dtype.simpleString()
        if m is None:
            cols[c] = F.col(c).cast(target)
        else:
            cols[c] = F.coalesce(F.col(c).cast(target), F.lit(float(m)).cast(target))
    return df.withColumns(cols)


# --------------------------------------------------------------------------------------------
# Standardisation


def scaler_stats(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature over non-null values: count, mean, population deviation, minimum, maximum."""
    spark = df.sparkSession
    aggs = []
    for c in features:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"mean_{c}"),
            F.stddev_pop(v).alias(f"std_{c}"), F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}"),
        ]
    row = df.agg(*aggs).collect()[0]
    rows = [
        (c, row[f"n_{c}"], row[f"mean_{c}"], row[f"std_{c}"], row[f"min_{c}"], row[f"max_{c}"])
        for c in features
    ]
    return spark.createDataFrame(rows, _STAT_SCHEMA_SCALER)


def apply_scaler(df: DataFrame, stats: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Map x to (x - mean) / std, or to exactly 0 where the fitted min equals the fitted max.

    Nulls stay null; a feature with no fitted values stays null.
    """
    fitted = _stat_map(stats)
    cols = {}
    for c in features:
        s = fitted.get(c)
        x = F.col(c).cast("double")
        if s is None or s["mean"] is None:
            cols[c] = F.lit(None).cast("double")
        elif s["min"] == s["max"]:
            cols[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[c] = (x - F.lit(s["mean"])) / F.lit(s["std"])
    return df.withColumns(cols)


def zscore(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Standardise each feature with statistics fitted on ``df`` itself."""
    return apply_scaler(df, scaler_stats(df, features), features)


# --------------------------------------------------------------------------------------------
# Stratified split


def split_quotas(label_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Train rows per label: proportional floors, leftovers to the largest remainders.

    ``n_test = ceil(test_size * N)``; remainder ties go to the smaller label.
    """
    n = sum(label_counts.values())
    for label, count in label_counts.items():
        if count < 2:
            raise ValueError(f"label {label} has {count} row(s); stratified split needs at least 2")
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    if n_train < len(label_counts) or n_test < len(label_counts):
        raise ValueError("each side of the split needs at least one row per label")
    quotas = {c: (k * n_train) // n for c, k in label_counts.items()}
    remainders = {c: (k * n_train) % n for c, k in label_counts.items()}
    left = n_train - sum(quotas.values())
    for c in sorted(remainders, key=lambda c: (-remainders[c], c))[:left]:
        quotas[c] += 1
    return quotas


def _map_literal(values: dict[int, int], key: Column) -> Column:
    """Look up a small label -> value mapping as a literal map (bounded by the label count)."""
    pairs = []
    for k, v in sorted(values.items()):
        pairs += [F.lit(k), F.lit(v).cast("bigint")]
    return F.create_map(*pairs)[key]


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "label",
                     buckets: int = 1024, by: list[str] | None = None, most: int = 100_000) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-label sizes, reproducible for a seed.

    Rows are ordered within their label by a seeded hash of the columns ``by`` (all, if none are
    named; ties by all columns, so identical rows are interchangeable). No label is ranked in one
    task: counts per range of hashes tell in which range a label's quota ends. That range is cut
    into ``buckets`` (a power of two) again until it holds at most ``most`` rows, and only they
    are ranked.
    """
    if label not in df.columns:
        raise ValueError(f"the table has no '{label}' column")
    if df.where(F.col(label).isNull()).limit(1).count():
        raise ValueError(f"'{label}' has missing values")
    cols = list(df.columns)
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in by or cols]))
    step, bits = buckets.bit_length() - 1, 0
    edge: dict[int, int] = {}
    take: dict[int, int] = {}
    inside = keyed
    while True:
        bits += step
        first_bits = F.shiftrightunsigned("_key", 64 - bits)
        per_label: dict[int, dict[int, int]] = {}
        # at most labels x buckets rows
        for r in inside.groupBy(label, first_bits.alias("_range")).count().collect():
            per_label.setdefault(r[label], {})[r["_range"]] = r["count"]
        if not take:
            take = split_quotas({c: sum(b.values()) for c, b in per_label.items()}, test_size)
            edge = dict.fromkeys(take, 0)
        largest = 0
        for c in take:
            ranges = per_label.get(c, {})
            edge[c] = (edge[c] + 1) << step  # past the last range, if the quota covers them all
            for b in sorted(ranges):
                if take[c] < ranges[b]:
                    edge[c], largest = b, max(largest, ranges[b])
                    break
                take[c] -= ranges[b]
        if largest <= most or bits + step >= 63:
            break
        inside = keyed.where(first_bits == _map_literal(edge, F.col(label)))
    edge_range, edge_take = _map_literal(edge, F.col(label)), _map_literal(take, F.col(label))
    side = F.when(first_bits < edge_range, F.lit("train")).otherwise(F.lit("test"))
    settled = keyed.where(first_bits != edge_range).withColumn("split", side)
    order = Window.partitionBy(label).orderBy(F.shiftrightunsigned("_key", 1), "_key", *cols)
    ranked = keyed.where(first_bits == edge_range).withColumn("_pos", F.row_number().over(order))
    side = F.when(F.col("_pos") <= edge_take, F.lit("train")).otherwise(F.lit("test"))
    return settled.unionByName(ranked.withColumn("split", side).drop("_pos")).drop("_key")
