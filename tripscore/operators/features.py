"""Per-trip features, the aggressiveness label and model-input checks.

Features (duration, hourly rates, zero-as-missing) depend only on the row
itself, so scoring a trip alone or in any batch gives the same input.  The
label (percentile buckets of the two brake rates over all trips) depends on
the whole population and is computed only for training.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.functions.numeric import missing_if_zero, safe_rate
from tripscore.functions.time import hours_between
from tripscore.operators.ranking import approx_percentile_buckets, percentile_buckets
from tripscore.schemas import BRAKES3, BRAKES10, COUNT_COLUMNS, FEATURES, LABEL, SENSOR_FEATURES, TRIP_KEYS


def with_duration(df: DataFrame, start: str = "min_time", end: str = "max_time",
                  out: str = "duration_h") -> DataFrame:
    """Trip duration in hours: exact microsecond difference / 3.6e9."""
    return df.withColumn(out, hours_between(start, end))


def trip_duration(summary: DataFrame) -> DataFrame:
    """vehicle_id, trip_id and duration in hours per summary row."""
    return with_duration(summary).select(*TRIP_KEYS, "duration_h")


def rate_per_hour(df: DataFrame, columns: list[str] | None = None,
                  duration: str = "duration_h") -> DataFrame:
    """Replace each count column by count / duration; NULL at zero duration."""
    cols = COUNT_COLUMNS if columns is None else columns
    return df.withColumns({c: safe_rate(c, duration) for c in cols})


def with_rates(summary: DataFrame) -> DataFrame:
    """Summary rows with duration_h, rate10 and rate3 (raw counts kept)."""
    d = with_duration(summary)
    return d.withColumns({
        "rate10": safe_rate(BRAKES10, "duration_h"),
        "rate3": safe_rate(BRAKES3, "duration_h"),
    })


def aggressiveness(summary: DataFrame, k: int = 100, exact: bool = True) -> DataFrame:
    """Summary rows with duration, both rates, their buckets and the score.

    Buckets are equal-count percentiles over all rows, ties broken by
    vehicle and trip; the score is their sum and NULL if either is NULL.
    """
    rated = with_rates(summary)
    if exact:
        bucketize = percentile_buckets
    else:
        # The sampled boundaries take three passes (count, sample, assign)
        # per rate; read them from one materialised copy of the trips.
        rated = rated.checkpoint(eager=True)
        bucketize = approx_percentile_buckets
    b10 = bucketize(rated, "rate10", "bucket10", TRIP_KEYS, k)
    both = bucketize(b10, "rate3", "bucket3", TRIP_KEYS, k)
    return both.withColumn(LABEL, (F.col("bucket10") + F.col("bucket3")).cast("int"))


def trip_aggressiveness(summary: DataFrame, exact: bool = True) -> DataFrame:
    """Keys, duration, both rates, both buckets and the score per summary row."""
    return aggressiveness(summary, exact=exact).select(
        *TRIP_KEYS, "duration_h", "rate10", "rate3", "bucket10", "bucket3", LABEL)


def training_table(scored: DataFrame) -> DataFrame:
    """The training table from aggressiveness rows: keys, label, ten features.

    The strict hard-brake count column carries its hourly rate, so it is
    both a feature and half of the label.
    """
    return scored.select(
        *TRIP_KEYS,
        F.col(LABEL),
        *SENSOR_FEATURES,
        F.col("rate10").alias(BRAKES10),
    )


def scoring_features(summary: DataFrame, zero_missing: bool = True) -> DataFrame:
    """Model input for stored trips, one row per summary row, no ranking."""
    rated = with_duration(summary).withColumn(BRAKES10, safe_rate(BRAKES10, "duration_h"))
    out = rated.select(*TRIP_KEYS, *FEATURES)
    return zero_as_missing(out) if zero_missing else out


def zero_as_missing(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Feature values equal to 0 become NULL; the label and keys are untouched."""
    cols = FEATURES if features is None else features
    return df.withColumns({c: missing_if_zero(c) for c in cols if c in df.columns})


def select_features(df: DataFrame, target: str = LABEL, features: list[str] | None = None,
                    keys: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Check the target and feature names and project keys, features, target.

    Unknown target or feature: ValueError naming it.  A target listed among
    the features draws a warning and is removed from them.  The default
    features are every column but the target and the keys, in table order.
    """
    key_cols = TRIP_KEYS if keys is None else keys
    columns = df.columns
    if target not in columns:
        raise ValueError(f"target column '{target}' is not in the table")
    if features is None:
        chosen = [c for c in columns if c != target and c not in key_cols]
    else:
        for f in features:
            if f not in columns:
                raise ValueError(f"feature column '{f}' is not in the table")
        chosen = list(features)
        if target in chosen:
            warnings.warn(f"target '{target}' was listed as a feature and is excluded", stacklevel=2)
            chosen = [f for f in chosen if f != target]
    present_keys = [k for k in key_cols if k in columns and k not in chosen]
    return df.select(*present_keys, *chosen, target), chosen


def assemble_features(training: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Labelled rows with the label as DOUBLE and an ordered feature array.

    A feature equal to 0 or NULL is NULL in the array; the array always has
    one element per feature.
    """
    cols = FEATURES if features is None else features
    return training.where(F.col(LABEL).isNotNull()).select(
        *TRIP_KEYS,
        F.col(LABEL).cast("double").alias("label"),
        F.array(*[missing_if_zero(F.col(c).cast("double")) for c in cols]).alias("features"),
    )


def feature_missing_counts(training: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per feature: labelled rows, rows where it is NULL, rows where it is 0."""
    cols = FEATURES if features is None else features
    labelled = training.where(F.col(LABEL).isNotNull())
    wide = labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in cols],
        *[F.count_if(F.col(c) == 0).alias(f"{c}__zero") for c in cols],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__zero").alias("n_zero"))
        for c in cols
    ])
    return wide.select("n_rows", F.inline(rows)).select(
        "feature", F.col("n_rows").cast("long"), F.col("n_null").cast("long"), F.col("n_zero").cast("long"))


def encode_label_mapping(df: DataFrame, label: str, order: list[str]) -> DataFrame:
    """0-based codes for a text target in order of first appearance.

    The first appearance of a label is its smallest row in ``order`` (then
    the label text); codes number the labels by that first row.  The mapping
    is a small table to store with the model and join to every split.
    """
    from tripscore.operators.ranking import global_rank

    key = F.struct(*[F.col(c) for c in order], F.col(label))
    first = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.min(key).alias("_first"))
    ranked = global_rank(first.select(label, *[F.col(f"_first.{c}").alias(f"_o{i}") for i, c in enumerate(order)]),
                         [f"_o{i}" for i in range(len(order))] + [label], rank_col="_code")
    return ranked.select(F.col(label).alias("label"), (F.col("_code") - 1).cast("int").alias("code"))


def apply_label_mapping(df: DataFrame, mapping: DataFrame, label: str, out: str = "label_code") -> DataFrame:
    """Attach the fitted code of each row's text label (NULL if unseen)."""
    m = mapping.select(F.col("label").alias(label), F.col("code").alias(out))
    return df.join(m, on=label, how="left")


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Logical columns to 0/1, text columns to 1-based level codes, numbers to DOUBLE.

    Text levels are numbered in sorted order, as a factor's levels are.  The
    level table of each text column has one row per distinct value and is
    joined back; Spark broadcasts it when its measured size is small.
    """
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    out = df
    for c in columns:
        t = types[c]
        if t == "boolean":
            out = out.withColumn(c, F.col(c).cast("double"))
        elif t == "string":
            from tripscore.operators.ranking import global_rank

            levels = out.where(F.col(c).isNotNull()).select(c).distinct()
            coded = global_rank(levels, [c], rank_col="_lvl").select(
                c, F.col("_lvl").cast("double").alias("_code"))
            out = out.join(coded, on=c, how="left").withColumn(c, F.col("_code")).drop("_code")
        else:
            out = out.withColumn(c, F.col(c).cast("double"))
    return out.select(*df.columns)
