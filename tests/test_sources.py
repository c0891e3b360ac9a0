import datetime as dt
import json

import pytest
from tripscore.schemas import ACCEL_SCHEMA, COUNT_COLUMNS
from tripscore.sources.csv import read_accel, read_accel_csv, write_accel_csv
from tripscore.sources.parquet import SchemaMismatchError, read_trip


def test_csv_round_trip_keeps_ids_as_text(spark, tmp_path):
    # Made-up brake counts; ids that look numeric, padded or upper-cased.
    rows = [("00123", 1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0, 8.0),
            ("12e3", None, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("ABC ", 3.0, None, None, None, None, None, None, None),
            ("00123", 1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0, 8.0)]
    df = spark.createDataFrame(rows, ACCEL_SCHEMA)
    path = str(tmp_path / "accel_csv")
    write_accel_csv(df, path)
    back = read_accel_csv(spark, path)
    assert back.schema == ACCEL_SCHEMA
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_parts_with_different_columns(spark, tmp_path):
    folder = tmp_path / "accel csv+parts"
    folder.mkdir()
    strict, loose = COUNT_COLUMNS[:2]
    (folder / "a.csv").write_text(f"trip_id,{strict},{loose}\n007,1,2\n")
    (folder / "b.csv").write_text(f"{loose},trip_id,{strict},ft_cnt_vehicle_accel_val\n4,12e3,3,5\n")
    (folder / "c.csv").write_text("")
    rows = read_accel_csv(spark, str(folder)).collect()
    assert sorted((r["trip_id"], r[strict], r[loose], r["ft_cnt_vehicle_accel_val"]) for r in rows) == [
        ("007", 1.0, 2.0, None), ("12e3", 3.0, 4.0, 5.0)]
    (folder / "d.csv").write_text("009,1,2\n")
    with pytest.raises(ValueError, match="trip_id"):
        read_accel_csv(spark, str(folder))


def test_csv_without_optional_columns(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("trip_id,ft_sum_hard_brakes_10_flg_val,ft_sum_hard_brakes_3_flg_val\n007,1,2\n")
    back = read_accel_csv(spark, str(path)).collect()
    assert back[0]["trip_id"] == "007" and back[0]["ft_sum_time_accel_val"] is None


def test_epoch_seconds_read_as_wall_clock(spark, tmp_path):
    path = str(tmp_path / "trip_epoch")
    spark.createDataFrame([(1, "a", 1704096000, 10.0, 1704096001)],
                          "vehicle_id BIGINT, trip_id STRING, datetime BIGINT, velocity DOUBLE, received_at BIGINT") \
        .write.parquet(path)
    row = read_trip(spark, path).first()
    assert row["datetime"] == dt.datetime(2024, 1, 1, 8, 0, 0)


def test_schema_mismatch_names_column(spark, tmp_path):
    path = str(tmp_path / "trip_bad")
    spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), "fast", dt.datetime(2024, 1, 1))],
                          "vehicle_id BIGINT, trip_id STRING, datetime TIMESTAMP_NTZ, velocity STRING, received_at TIMESTAMP_NTZ") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatchError, match="velocity"):
        read_trip(spark, path)


# Made-up scoring requests covering every accepted and rejected shape.
PAYLOADS = [
    (1, '{"vehicle_id": 1, "trip_id": "a", "min_time": "2024-01-01T08:00:00", "max_time": 1704097800,'
        ' "max_velocity": "40", "avg_velocity": 30, "ft_sum_hard_brakes_10_flg_val": 2}'),
    (2, '[{"vehicle_id": 2, "max_velocity": 1.5}, {"avg_velocity": 3, "extra": true}]'),
    (3, '{"vehicle_id": [1, 2], "avg_velocity": [5.25, null]}'),
    (4, '{"vehicle_id": [1, 2], "avg_velocity": [5]}'),
    (5, '{"vehicle_id": [1, 2], "avg_velocity": 5}'),
    (6, '[]'),
    (7, '[1]'),
    (8, '{"foo": 1}'),
    (9, None),
    (10, '﻿{"vehicle_id": 1}'),
    (11, ''),
    (12, '<html><body>502</body></html>'),
    (13, '{"vehicle_id": 1'),
    (14, 'null'),
    (15, '{"min_time": "2024-02-30T00:00:00", "max_time": "2024-01-01 08:00:00"}'),
    (1, '{"vehicle_id": 1, "trip_id": "a", "min_time": "2024-01-01T08:00:00", "max_time": 1704097800,'
        ' "max_velocity": "40", "avg_velocity": 30, "ft_sum_hard_brakes_10_flg_val": 2}'),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([(i, dt.datetime(2024, 4, 1), p) for i, p in PAYLOADS],
                                 "request_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING")


def test_summary_from_csv_export_equals_parquet(spark, sf0001, tmp_path):
    from tripscore.plans.jobs import trip_summary_table
    from tripscore.plans.tables import Sources

    export = str(tmp_path / "accel.csv")
    write_accel_csv(Sources(spark, sf0001).accel(), export)
    a = trip_summary_table(spark, sf0001, str(tmp_path / "s1"), accel_path=export)
    b = trip_summary_table(spark, sf0001, str(tmp_path / "s2"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() > 0


def test_parquet_copy_of_an_export_is_read_as_parquet(spark, tmp_path):
    path = str(tmp_path / "accel_csv_copy.parquet")
    spark.createDataFrame([("00123", *[1.0] * 8)], ACCEL_SCHEMA).write.parquet(path)
    assert read_accel(spark, path).first()["trip_id"] == "00123"
