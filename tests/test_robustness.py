"""Results follow the data, and odd input neither stops a job nor loses rows."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from tripscore.__main__ import JOBS, _value
from tripscore.functions.time import epoch_seconds_to_ntz
from tripscore.plans import jobs
from tripscore.plans.training import append_run_metrics, run_metrics_table
from tripscore.sources.sinks import has_data


def test_training_table_follows_new_files(spark, sf0001, tmp_path):
    for name in ("trip", "drive"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    accel = spark.read.parquet(f"{sf0001}/accel.parquet")
    accel.write.parquet(f"{tmp_path}/accel.parquet")
    before = jobs.trip_features_table(spark, str(tmp_path)).count()
    known = jobs.trip_summary_table(spark, str(tmp_path)).select("trip_id").limit(1)
    accel.join(known, "trip_id", "left_semi").limit(1).write.mode("append").parquet(f"{tmp_path}/accel.parquet")
    assert jobs.trip_features_table(spark, str(tmp_path)).count() > before


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(1_704_067_200,), (1_704_067_200_000_000,)], "s long").select(epoch_seconds_to_ntz("s").alias("t"))
    assert [r["t"] is None for r in rows.collect()] == [False, True]


def test_run_id_stays_text(spark, tmp_path):
    metrics = spark.createDataFrame([("2024-04-01", "test", "rmse", 1.5)], "run_id string, split string, metric string, value double")
    append_run_metrics(metrics, f"{tmp_path}/metrics")
    assert run_metrics_table(spark, f"{tmp_path}/metrics").first().asDict() == metrics.first().asDict()


def test_only_a_missing_path_counts_as_absent(spark, tmp_path):
    assert not has_data(spark, f"{tmp_path}/none")
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception) as error:
        has_data(spark, f"{tmp_path}/bad")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_trip_keys_are_given_whole_and_stay_text(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.scored_single_trip(spark, sf0001, vehicle_id=1)
    assert _value(JOBS["score_trips"], "trip_id", "00123") == "00123"
    assert _value(JOBS["score_trips"], "vehicle_id", "123") == 123
