import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripscore.operators.ranking import approx_percentile_buckets, approx_quantiles, global_rank, percentile_buckets


def frame(spark, values):
    # Made-up (value, vehicle, trip) rows; NULL values included.
    return spark.createDataFrame([(v, i % 7, f"t{i:05d}") for i, v in enumerate(values)],
                                 "value DOUBLE, vehicle_id BIGINT, trip_id STRING")


def window_ntile(df, k=100):
    w = Window.partitionBy(F.col("value").isNull()).orderBy("value", "vehicle_id", "trip_id")
    return df.withColumn("expected", F.when(F.col("value").isNotNull(), F.ntile(k).over(w)))


def buckets(df):
    return {r["trip_id"]: r["bucket"] for r in df.collect()}


def test_one_row_gets_bucket_one(spark):
    assert buckets(percentile_buckets(frame(spark, [3.5]), "value", "bucket", ["vehicle_id", "trip_id"])) == {"t00000": 1}


def test_250_distinct_values(spark):
    df = frame(spark, [float(i) for i in range(250)])
    got = percentile_buckets(df, "value", "bucket", ["vehicle_id", "trip_id"])
    sizes = {r["bucket"]: r["count"] for r in got.groupBy("bucket").count().collect()}
    assert all(sizes[b] == 3 for b in range(1, 51)) and all(sizes[b] == 2 for b in range(51, 101))


def test_fewer_rows_than_buckets(spark):
    got = percentile_buckets(frame(spark, [5.0, 1.0, None, 3.0]), "value", "bucket", ["vehicle_id", "trip_id"])
    assert buckets(got) == {"t00000": 3, "t00001": 1, "t00002": None, "t00003": 2}


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_distributed_ntile_equals_window_ntile(spark, parts):
    rng = random.Random(parts)
    # Heavy ties: a third of the rows share the value 0, some are NULL.
    values = [0.0 if rng.random() < 0.33 else (None if rng.random() < 0.05 else float(rng.randint(0, 50)))
              for _ in range(3000)]
    df = window_ntile(frame(spark, values)).repartition(parts)
    got = percentile_buckets(df, "value", "bucket", ["vehicle_id", "trip_id"])
    assert got.where(~F.col("bucket").eqNullSafe(F.col("expected"))).count() == 0
    assert got.count() == 3000


def test_global_rank_is_a_permutation(spark):
    df = frame(spark, [float(i % 13) for i in range(1000)]).repartition(5)
    ranked = global_rank(df, ["value", "vehicle_id", "trip_id"], rank_col="r")
    ranks = sorted(r["r"] for r in ranked.select("r").collect())
    assert ranks == list(range(1, 1001))


def test_approx_buckets_within_one_and_monotone(spark):
    rng = random.Random(7)
    values = [0.0 if rng.random() < 0.4 else rng.random() * 10 for _ in range(120000)]
    df = window_ntile(frame(spark, values))
    # Half of the rows are sampled: the boundary rank error is then a small
    # fraction of a bucket, as the operator's sample size guarantees.
    got = approx_percentile_buckets(df, "value", "bucket", ["vehicle_id", "trip_id"], sample_rows=60000).toPandas()
    assert (got["bucket"] - got["expected"]).abs().max() <= 1
    ordered = got.sort_values(["value", "vehicle_id", "trip_id"])
    assert ordered["bucket"].is_monotonic_increasing
    assert got["bucket"].between(1, 100).all()


def test_approx_buckets_exact_for_small_input(spark):
    df = window_ntile(frame(spark, [float(i % 5) for i in range(57)] + [None]))
    got = approx_percentile_buckets(df, "value", "bucket", ["vehicle_id", "trip_id"]).toPandas()
    assert ((got["bucket"] - got["expected"]).abs().fillna(0) <= 1).all()
    assert got["bucket"].isna().sum() == 1


def test_approx_quantiles_rank_bound(spark):
    values = [float(i) for i in range(1, 10001)]
    q = approx_quantiles(frame(spark, values), "value").toPandas()
    assert len(q) == 99
    for pct, v in zip(q["pct"], q["value"]):
        assert abs(v - pct * 100) <= 100  # rank within 0.01 N
    assert q["value"].is_monotonic_increasing


def test_approx_quantiles_all_null(spark):
    q = approx_quantiles(frame(spark, [None, None]), "value").toPandas()
    assert len(q) == 99 and q["value"].isna().all()


def test_hot_group_of_copies(spark):
    # One made-up row copied 5000 times among 2000 other rows; small chunks
    # force the spread-out expansion path.
    hot = [(1.0, 3, "t-hot")] * 5000
    rest = [(float(i % 40), i % 7, f"t{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(hot + rest, "value DOUBLE, vehicle_id BIGINT, trip_id STRING").repartition(6)
    ranked = global_rank(df, ["value", "vehicle_id", "trip_id"], rank_col="r", chunk_rows=700)
    assert sorted(r["r"] for r in ranked.select("r").collect()) == list(range(1, 7001))
    got = percentile_buckets(window_ntile(df), "value", "bucket", ["vehicle_id", "trip_id"])
    # Copies are interchangeable: compare bucket counts per distinct row.
    per_row = got.groupBy("value", "vehicle_id", "trip_id", "bucket").count()
    expected = window_ntile(df).groupBy("value", "vehicle_id", "trip_id", F.col("expected").alias("bucket")).count()
    assert per_row.exceptAll(expected).count() == 0 and expected.exceptAll(per_row).count() == 0


def test_ties_are_ordered_with_nulls_first(spark):
    """Made up: two rows of one trip with equal strict rates, one of them without a loose rate."""
    df = spark.createDataFrame([(1, "a", 2.0, 7.0), (1, "a", 2.0, None)], "vehicle_id long, trip_id string, rate10 double, rate3 double")
    got = percentile_buckets(df, "rate10", "bucket", ["vehicle_id", "trip_id"]).collect()
    assert {r["rate3"]: r["bucket"] for r in got} == {None: 1, 7.0: 2}
