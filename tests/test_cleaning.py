"""Cleaned samples and the brake counts derived from them, on rows made up for the tests."""

import datetime as dt
import os

import pytest

from tests.frames import assert_same_rows, library_sql, oracle
from tripscore.operators.cleaning import _owners, brake_counts, clean_samples
from tripscore.plans import jobs
from tripscore.plans.cleaning import cleaned_telemetry, sampled_brake_counts
from tripscore.schemas import COUNT_COLUMNS, DRIVE_SCHEMA, TRIP_SCHEMA

START = dt.datetime(2024, 1, 2, 23, 59, 50)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def cleaned(spark, speeds, engine=()):
    return clean_samples(spark.createDataFrame(speeds, TRIP_SCHEMA), spark.createDataFrame(list(engine), DRIVE_SCHEMA))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples_equal_sql(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = cleaned_telemetry(spark, data_dir, quarantine_path=str(tmp_path / "q"))
    assert_same_rows(got, oracle(data_dir, library_sql("clean_telemetry")))
    lost = oracle(data_dir, "SELECT count(*) AS n FROM trip WHERE trip_id IS NULL")["n"][0]
    assert spark.read.parquet(str(tmp_path / "q" / "trip")).count() == lost


def test_latest_usable_value_and_one_vehicle(spark):
    speeds = [(2, "a", at(0), 10.0, at(1)), (2, "a", at(0), 12.0, at(1)), (2, "a", at(0), 655.35, at(9)), (2, "a", at(0), float("nan"), at(9)),
              (1, "a", at(1), 20.0, at(2)), (1, "b", at(0), float("inf"), at(2)), (9, None, at(0), 1.0, at(2))]
    engine = [(2, "a", at(2.7), 80.0, None, None, 0.0, None, at(3)), (3, "b", at(0), None, None, None, None, 900.0, at(3))]
    got = {(r["trip_id"], r["datetime"]): (r["vehicle_id"], r["velocity"], r["engine_coolant_temp"], r["rpm"]) for r in cleaned(spark, speeds, engine).collect()}
    assert got == {("a", at(0)): (2, 12.0, None, None), ("a", at(1)): (2, 20.0, None, None), ("a", at(2)): (2, None, 80.0, None),
                   ("b", at(0)): (1, None, None, 900.0)}
    assert cleaned(spark, []).count() == 0


def test_only_trips_of_several_vehicles_need_an_owner(spark):
    trip = spark.createDataFrame([(1, "a", at(0), 1.0, at(1)), (2, "b", at(0), 1.0, at(1)), (3, "b", at(1), 1.0, at(1)), (3, "b", at(2), 1.0, at(2))], TRIP_SCHEMA)
    drive = spark.createDataFrame([(1, "a", at(3), 80.0, None, None, None, None, at(3)), (2, "b", at(0.5), 80.0, None, None, None, None, at(3))], DRIVE_SCHEMA)
    assert [(r["trip_id"], r["owner"]["vehicle_id"]) for r in _owners(trip, drive).collect()] == [("b", 3)]


def plain_counts(points, strict=10.0, loose=3.0):
    counts = [0.0] * 8
    for (t0, v0), (t1, v1) in zip(points, points[1:]):
        change = round((v1 - v0) / (t1 - t0), 6)
        for first, sign in ((0, -1), (4, 1)):
            if change * sign > 0:
                hard, soft, every, time = (0, 1, 2, 3) if first == 0 else (5, 6, 4, 7)
                counts[every] += 1
                counts[time] += t1 - t0
                counts[soft] += change * sign >= loose
                counts[hard] += change * sign >= strict
    return counts


def test_counts_equal_a_plain_walk_also_over_midnight(spark):
    points = [(0, 50.0), (1, 40.0), (3, 34.0), (9, 34.0), (12, 64.0), (13, 60.9), (14, 63.9), (90_000, 0.0), (200_000, 5.0)]
    speeds = [(1, "long", at(t), v, at(t)) for t, v in points] * 2 + [(1, "single", at(0), 3.0, at(0)), (1, "none", at(0), None, at(0))]
    got = {r["trip_id"]: [r[c] for c in COUNT_COLUMNS] for r in brake_counts(cleaned(spark, speeds)).collect()}
    assert got == {"long": plain_counts(points), "single": [0.0] * 8}


def test_counts_stand_in_for_the_export(spark, sf0001, tmp_path):
    counts = sampled_brake_counts(spark, sf0001, output_path=str(tmp_path / "counts"))
    assert counts.where("ft_sum_hard_brakes_10_flg_val > ft_sum_hard_brakes_3_flg_val").count() == 0
    summary = jobs.trip_summary_table(spark, sf0001, accel_path=str(tmp_path / "counts"))
    assert summary.count() == jobs.moving_trip_aggregates(spark, sf0001).count()
