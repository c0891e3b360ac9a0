"""Trip summary jobs: DataFrame, SQL-text and incremental (upsert) forms."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tripscore.operators.telemetry import trip_summary
from tripscore.plans.tables import Sources
from tripscore.schemas import SUMMARY_COLUMNS
from tripscore.sources.sinks import write_table


def summary_job(spark: SparkSession, data_dir: str, output_path: str | None = None,
                vehicle_id: int | None = None, trip_id: str | None = None,
                accel_path: str | None = None) -> DataFrame:
    """Trip summary of a data folder; written as a table when a path is given.

    ``accel_path`` reads the brake counts from a CSV export instead of the
    folder's Parquet copy.
    """
    src = Sources(spark, data_dir, accel_path)
    summary = trip_summary(src.trip(), src.drive(), src.accel(), vehicle_id=vehicle_id, trip_id=trip_id)
    if output_path is None:
        return summary
    return write_table(summary, output_path)


# The trip summary as one SQL statement over the registered source tables.
# Samples are reduced per exact (vehicle, trip, time) key before the per-trip
# aggregation, which equals aggregating the exact-time pairs without
# building the n x m pair product of a repeated key.  Id filters are named
# parameters bound by the caller, never text spliced into the statement.
TRIP_SUMMARY_SPARK_SQL = """
WITH samples AS (
  SELECT vehicle_id, trip_id, datetime, 1 AS n_s, 0 AS n_e, velocity,
         CAST(NULL AS DOUBLE) AS engine_coolant_temp, CAST(NULL AS DOUBLE) AS eng_load,
         CAST(NULL AS DOUBLE) AS fuel_level, CAST(NULL AS DOUBLE) AS iat, CAST(NULL AS DOUBLE) AS rpm
  FROM trip
  UNION ALL
  SELECT vehicle_id, trip_id, datetime, 0, 1, CAST(NULL AS DOUBLE),
         engine_coolant_temp, eng_load, fuel_level, iat, rpm
  FROM drive
), per_key AS (
  SELECT vehicle_id, trip_id, datetime,
         sum(n_s) AS n_s, sum(n_e) AS n_e,
         sum(velocity) AS v_sum, count(velocity) AS v_cnt, max(velocity) AS v_max,
         max(engine_coolant_temp) AS c_max, max(eng_load) AS l_max,
         max(fuel_level) AS f_max, min(fuel_level) AS f_min,
         max(iat) AS i_max, min(iat) AS i_min, max(rpm) AS r_max
  FROM samples
  WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND datetime IS NOT NULL
  GROUP BY vehicle_id, trip_id, datetime
), per_trip AS (
  SELECT vehicle_id, trip_id,
         min(datetime) AS min_time, max(datetime) AS max_time,
         max(v_max) AS max_velocity,
         try_divide(sum(v_sum * n_e), nullif(sum(v_cnt * n_e), 0)) AS avg_velocity,
         max(c_max) AS max_coolant_temp, max(l_max) AS max_eng_load,
         max(f_max) AS max_fuel_level, min(f_min) AS min_fuel_level,
         max(i_max) AS max_iat, min(i_min) AS min_iat, max(r_max) AS max_rpm
  FROM per_key
  WHERE n_s > 0 AND n_e > 0
  GROUP BY vehicle_id, trip_id
  HAVING max(v_max) > 0
)
SELECT b.vehicle_id, b.trip_id, b.min_time, b.max_time, b.max_velocity, b.avg_velocity,
       b.max_coolant_temp, b.max_eng_load, b.max_fuel_level, b.min_fuel_level,
       b.max_iat, b.min_iat, b.max_rpm,
       a.ft_sum_hard_brakes_10_flg_val, a.ft_sum_hard_brakes_3_flg_val
FROM per_trip b
JOIN accel a ON a.trip_id = b.trip_id
WHERE TRUE
"""

# Optional predicates appended to the statement; the ids stay bound values.
VEHICLE_PREDICATE = "  AND b.vehicle_id = :vehicle_id\n"
TRIP_PREDICATE = "  AND b.trip_id = :trip_id\n"


def summary_sql(spark: SparkSession, trip: DataFrame, drive: DataFrame, accel: DataFrame,
                vehicle_id: int | None = None, trip_id: str | None = None) -> DataFrame:
    """Run the summary statement over ``trip``, ``drive`` and ``accel`` views."""
    trip.createOrReplaceTempView("trip")
    drive.createOrReplaceTempView("drive")
    accel.createOrReplaceTempView("accel")
    text, args = TRIP_SUMMARY_SPARK_SQL, {}
    if vehicle_id is not None:
        text += VEHICLE_PREDICATE
        args["vehicle_id"] = int(vehicle_id)
    if trip_id is not None:
        text += TRIP_PREDICATE
        args["trip_id"] = str(trip_id)
    return spark.sql(text, args=args).select(*SUMMARY_COLUMNS)


def summary_sql_job(spark: SparkSession, data_dir: str, vehicle_id: int | None = None,
                    trip_id: str | None = None) -> DataFrame:
    """The SQL-text summary over the tables of a data folder."""
    src = Sources(spark, data_dir)
    return summary_sql(spark, src.trip(), src.drive(), src.accel(), vehicle_id, trip_id)


def default_cutoff() -> _dt.datetime:
    """Default first cut-off of the incremental summary: 2024-03-01."""
    return _dt.datetime(2024, 3, 1)
