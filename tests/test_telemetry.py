import pytest
from pyspark.sql import functions as F

from tests.handmade import t, tables
from tripscore.operators.features import trip_aggressiveness
from tripscore.operators.telemetry import filter_trip, join_telemetry, trip_aggregates, trip_summary
from tripscore.plans.summary import summary_sql


def by_trip(df):
    return {(r["vehicle_id"], r["trip_id"]): r for r in df.collect()}


def test_summary_of_handmade_trips(spark):
    trip, drive, accel = tables(spark)
    rows = by_trip(trip_summary(trip, drive, accel))
    assert set(rows) == {(1, "a"), (1, "b"), (2, "d"), (3, "f")}  # c parked, e has no counts
    a = rows[(1, "a")]
    assert (a["max_velocity"], a["avg_velocity"], a["max_time"]) == (40.0, 30.0, t(8, 30))
    b = rows[(1, "b")]
    assert (b["max_velocity"], b["avg_velocity"], b["max_iat"], b["min_iat"]) == (10.0, 10.0, 0.0, -2.0)
    assert b["max_eng_load"] == 20.0


def test_aggressiveness_of_handmade_trips(spark):
    trip, drive, accel = tables(spark)
    rows = by_trip(trip_aggressiveness(trip_summary(trip, drive, accel)))
    got = {k: (r["duration_h"], r["rate10"], r["rate3"], r["bucket10"], r["bucket3"], r["aggressiveness_score"])
           for k, r in rows.items()}
    assert got == {
        (1, "a"): (0.5, 4.0, 10.0, 2, 3, 5),
        (1, "b"): (2.0, 0.0, 3.0, 1, 2, 3),
        (2, "d"): (0.0, None, None, None, None, None),
        (3, "f"): (1.0, 4.0, 1.0, 3, 1, 4),
    }


def test_repeated_engine_row_reweights_average(spark):
    trip, drive, accel = tables(spark, extra_drive=[(1, "a", t(8, 30), 90.0, 50.0, 55.0, 14.0, 2500.0)])
    a = by_trip(trip_summary(trip, drive, accel))[(1, "a")]
    assert a["avg_velocity"] == pytest.approx(100.0 / 3)
    pairs = join_telemetry(trip, drive).where((F.col("trip_id") == "a") & (F.col("datetime") == t(8, 30)))
    assert pairs.count() == 2


def test_repeated_count_row_repeats_trip(spark):
    trip, drive, accel = tables(spark, extra_accel=[("a", 2.0, 5.0)])
    rows = trip_summary(trip, drive, accel).where(F.col("trip_id") == "a").collect()
    assert len(rows) == 2


def test_aggregates_keep_parked_and_unmatched(spark):
    trip, drive, _ = tables(spark)
    keys = set(by_trip(trip_aggregates(trip, drive)))
    assert (2, "c") in keys and (3, "e") in keys


def test_injection_text_is_only_an_id(spark):
    trip, drive, accel = tables(spark)
    bad = "x' OR '1'='1"
    assert filter_trip(trip_summary(trip, drive, accel), bad).count() == 0
    assert summary_sql(spark, trip, drive, accel, trip_id=bad).count() == 0
    assert summary_sql(spark, trip, drive, accel, vehicle_id=1).count() == 2
    assert summary_sql(spark, trip, drive, accel, vehicle_id=1, trip_id="b").count() == 1
    assert summary_sql(spark, trip, drive, accel).count() == 4


def test_filters_reach_the_parquet_scan(spark, sf0001):
    from tripscore.plans.tables import Sources

    src = Sources(spark, sf0001)
    plan = trip_summary(src.trip(), src.drive(), src.accel(), vehicle_id=42)._jdf.queryExecution() \
        .executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "vehicle_id" in line]
    assert len(scans) == 2 and all("EqualTo(vehicle_id,42)" in line for line in scans)
    # Samples are combined map-side per exact key before they are shuffled.
    assert "partial_sum" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_aggregates_never_build_the_pair_product(spark, sf0001):
    from tripscore.plans.tables import Sources

    src = Sources(spark, sf0001)
    plan = trip_aggregates(src.trip(), src.drive())._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("HashAggregate") >= 4  # partial and final, per key and per trip
