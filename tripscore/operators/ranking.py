"""Global ranking and percentile buckets that scale past one task.

A window with no PARTITION BY sorts the whole table in one task; that is
used only below a checked row bound.  Above it the distinct rows are
range-partitioned on the full ordering key instead, sorted inside each
partition, and numbered with ``monotonically_increasing_id``
(partition index in the upper bits, position in the partition in the lower
33 bits).  The numbered rows are checkpointed so the partition sizes and the
positions come from one fixed materialisation; the sizes (one row per
partition, a bound set by the partition count) give each partition's
offset, which is broadcast back.  The sort key includes the tie-breaking
trip keys, so a heavily repeated value (for example a brake rate of 0 held
by a large share of trips) still spreads over many partitions, and repeated
identical rows are ranked once with a copy count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscore.session import checkpoint_dir

_LOCAL_BITS = 33


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_rank(df: DataFrame, order: list[str], rank_col: str = "_rank",
                count_col: str = "_n", count_of: str | None = None,
                chunk_rows: int = 100_000) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order``.

    NULLs of the leading column sort last, those of the others first.  ``count_col`` holds the total
    number of rows, or of non-NULL ``count_of`` values when given.  Rows tied
    on every ordering column take consecutive positions in arbitrary order.

    Identical rows are first collapsed into one row with a copy count (with
    map-side combining, so even a group of copies holding a large share of
    the input shrinks before any shuffle) and checkpointed.  The distinct rows
    are then ranked by the sizes of their range partitions.  Copies
    are re-emitted in chunks of at most ``chunk_rows``; the chunks of large
    groups are spread over tasks before they are expanded.
    """
    checkpoint_dir(df.sparkSession)
    columns = df.columns
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).checkpoint(eager=True)
    counted = F.col("_copies") if count_of is None else F.when(F.col(count_of).isNotNull(), F.col("_copies"))
    placed = _place_by_ranges(distinct, order, counted, count_col)
    return _expand_copies(placed.select(*columns, count_col, "_start", "_copies"),
                          columns, count_col, rank_col, chunk_rows)


def _sort_cols(order: list[str]) -> list[Column]:
    return [F.col(order[0]).asc_nulls_last(), *(F.col(c).asc_nulls_first() for c in order[1:])]


def _place_by_ranges(distinct: DataFrame, order: list[str], counted: Column, count_col: str) -> DataFrame:
    """First position of each distinct row from range partitions and their sizes."""
    sort_cols = _sort_cols(order)
    staged = (distinct.repartitionByRange(*sort_cols)
                      .sortWithinPartitions(*sort_cols)
                      .withColumn("_mid", F.monotonically_increasing_id()))
    staged = staged.checkpoint(eager=True)
    staged = staged.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).drop("_mid")
    sizes = staged.groupBy("_part").agg(F.sum("_copies").alias("_size"), F.sum(counted).alias("_counted"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_counted").over(everything), F.lit(0)).alias(count_col),
    )
    # Each range partition holds a bounded share of the distinct rows.
    prior = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the ranked data: a bounded broadcast.
    return (staged.withColumn("_prior", F.coalesce(F.sum("_copies").over(prior), F.lit(0)))
                  .join(F.broadcast(offsets), on="_part", how="inner")
                  .withColumn("_start", F.col("_offset") + F.col("_prior") + F.lit(1)))


def running_sums(df: DataFrame, order: list[str], sums: list[str]) -> DataFrame:
    """Replace each column of ``sums`` by its sum over this row and all rows before it in ascending ``order``.

    Rows are sorted over many tasks; what is broadcast is one offset for each of them.  ``order`` must tell all rows apart.
    """
    checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(*(F.sum(c).alias(c) for c in sums)).select(
        "_part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in sums))
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.join(F.broadcast(offsets), "_part")
                  .withColumns({c: F.sum(c).over(upto) + F.col(f"_before_{c}") for c in sums}).select(*df.columns))


def _expand_copies(placed: DataFrame, columns: list[str], count_col: str, rank_col: str,
                   chunk_rows: int) -> DataFrame:
    """One row per copy, ranks _start .. _start + _copies - 1, large groups in chunks."""
    chunk = F.lit(int(chunk_rows))
    small = placed.where(F.col("_copies") <= chunk).select(
        *columns, count_col, F.col("_start").alias("_first"), F.col("_copies").alias("_len"))
    large = (placed.where(F.col("_copies") > chunk)
                   .select(*columns, count_col, "_start", "_copies",
                           F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("long")))
                           .alias("_chunk"))
                   .repartition(F.col("_start"), F.col("_chunk"))
                   .select(*columns, count_col,
                           (F.col("_start") + F.col("_chunk") * chunk).alias("_first"),
                           F.least(chunk, F.col("_copies") - F.col("_chunk") * chunk).alias("_len")))
    expanded = small.unionByName(large).select(
        *columns, count_col, "_first", F.explode(F.sequence(F.lit(0), F.col("_len") - 1)).alias("_i"))
    return expanded.select(*columns, count_col, (F.col("_first") + F.col("_i")).alias(rank_col))


def ntile_of_rank(rank, n, k) -> Column:
    """SQL NTILE(k) of a 1-based rank among n rows.

    With q, m = divmod(n, k), buckets 1..m hold q + 1 rows and later ones q;
    n below k gives buckets 1..n.
    """
    r, n_, k_ = _col(rank), _col(n), F.lit(k) if isinstance(k, int) else _col(k)
    q = F.floor(n_ / k_).cast("long")
    m = (n_ - q * k_).cast("long")
    cut = m * (q + 1)
    return (F.when(r <= cut, F.floor((r - 1) / (q + 1)) + 1)
             .when(q > 0, m + F.floor((r - cut - 1) / q) + 1)).cast("int")


def percentile_buckets(df: DataFrame, value: str, bucket: str, keys: list[str],
                       k: int = 100) -> DataFrame:
    """Exact equal-count buckets of ``value`` over all rows of ``df``.

    Rows with a non-NULL value are ordered by (value, *keys); NULL values get
    a NULL bucket and are not counted.  Every input row is kept.  Rows still
    tied are ordered by their remaining columns, so the result is the same
    on every run; identical copies take consecutive buckets.
    """
    rest = [c for c in df.columns if c not in (value, *keys)]
    ranked = global_rank(df, [value, *keys, *rest], rank_col="_r", count_col="_nn", count_of=value)
    return (ranked.withColumn(bucket, F.when(F.col(value).isNotNull(),
                                             ntile_of_rank("_r", "_nn", k)))
                  .drop("_r", "_nn"))


def approx_percentile_buckets(df: DataFrame, value: str, bucket: str, keys: list[str],
                              k: int = 100, sample_rows: int = 100_000,
                              seed: int = 3451) -> DataFrame:
    """Percentile buckets from sampled boundaries: no shuffle of the full data.

    A uniform sample of about ``sample_rows`` rows fixes the k - 1
    bucket boundaries on the full ordering key (value, *keys); each row's
    bucket is one plus the number of boundaries at or below its key.  With
    N non-NULL rows and a uniform sample of s rows, a boundary's rank error
    has a standard deviation of at most N / (2 sqrt(s)); in buckets that is
    k / (2 sqrt(s)), 0.16 of a bucket for the default s = 10^5 and k = 100,
    so every bucket stays within one of the exact one.  Buckets never decrease as the
    key grows.
    """
    nonnull = df.where(F.col(value).isNotNull()).select(value, *keys)
    n = nonnull.count()
    if n == 0:
        return df.withColumn(bucket, F.lit(None).cast("int"))
    sample = nonnull.sample(withReplacement=False, fraction=min(1.0, sample_rows / n), seed=seed)
    order = [F.col(value)] + [F.col(c) for c in keys]
    w = Window.orderBy(*order)  # bounded sample: a single sorted task is fine
    numbered = sample.withColumn("_r", F.row_number().over(w)) \
                     .withColumn("_s", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    starts = numbered.withColumn("_b", ntile_of_rank("_r", "_s", k)) \
                     .groupBy("_b").agg(F.min(F.struct(*order)).alias("_start")) \
                     .where(F.col("_b") > 1)
    boundaries = [row["_start"] for row in starts.orderBy("_b").collect()]  # at most k - 1 rows
    fields = [value, *keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.struct(*[F.col(c).alias(c) for c in fields])
    if not boundaries:
        position = F.lit(0)
    else:
        bounds = F.array(*[
            F.struct(*[F.lit(b[i]).cast(types[c]).alias(c) for i, c in enumerate(fields)])
            for b in boundaries
        ])
        position = F.size(F.filter(bounds, lambda b: b <= key))
    return df.withColumn(bucket, F.when(F.col(value).isNotNull(), (position + 1).cast("int")))


def approx_quantiles(df: DataFrame, values: str | list[str], percents: list[int] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate cut points of each column in ``values`` at whole percents.

    Output rows (rate, pct, value), one per column and percent (default
    1..99), all from one aggregation pass.  ``percentile_approx`` with
    accuracy A keeps the rank error within N / A, so the default meets a
    0.01 N bound with a wide margin; values are taken from the data and never
    decrease with the percent.  A column without non-NULL values gives NULLs.
    """
    cols = [values] if isinstance(values, str) else list(values)
    pcts = percents or list(range(1, 100))
    probs = F.array(*[F.lit(p / 100.0) for p in pcts])
    cuts = df.agg(*[F.percentile_approx(F.col(c), probs, accuracy).alias(f"_cuts{i}") for i, c in enumerate(cols)])
    pct_array = F.array(*[F.lit(p) for p in pcts])
    rows = F.array(*[F.struct(F.lit(c).alias("rate"), F.col(f"_cuts{i}").alias("cuts")) for i, c in enumerate(cols)])
    per_col = cuts.select(F.explode(rows).alias("_c")).select("_c.rate", "_c.cuts")
    return per_col.select("rate", F.posexplode(pct_array).alias("_i", "pct"), "cuts").select(
        "rate",
        F.col("pct").cast("int").alias("pct"),
        F.element_at(F.col("cuts"), F.col("_i") + 1).cast("double").alias("value"),
    )
