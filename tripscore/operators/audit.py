"""Data-quality audits of the raw telemetry before and around the joins.

Each audit is a grouped aggregation or a key join over the sources, with
map-side partial aggregation, so heavy vehicles or repeated rows only add
to partial counts rather than concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.functions.ids import is_valid_trip_id, loose_trip_id
from tripscore.functions.time import seconds_between
from tripscore.schemas import ACCEL_SCHEMA, SAMPLE_KEYS, TRIP_KEYS


def quality_counts(df: DataFrame, table_name: str) -> DataFrame:
    """rows, repeated_rows (rows minus distinct rows) and NULL trip_id rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("trip_id").isNull(), F.col("_copies")).otherwise(0)).alias("null_trip_id_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows", "repeated_rows", "null_trip_id_rows")],
    )


def telemetry_quality_report(trip: DataFrame, drive: DataFrame, accel: DataFrame) -> DataFrame:
    """Quality counts of trip, drive and accel, one row per table."""
    return (quality_counts(trip, "trip")
            .unionByName(quality_counts(drive, "drive"))
            .unionByName(quality_counts(accel, "accel")))


def source_key_counts(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """rows and rows with a NULL in any key column."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(any_null).cast("long").alias("null_key_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "null_key_rows")


def late_samples(trip: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Trips with samples received more than ``lateness_seconds`` after their time."""
    delay = seconds_between("datetime", "received_at")
    return (trip.where(F.col("trip_id").isNotNull())
                .groupBy(*TRIP_KEYS)
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(delay > F.lit(float(lateness_seconds))).alias("late_rows"),
                     F.max(delay).alias("max_delay_s"))
                .where(F.col("late_rows") > 0)
                .select(*TRIP_KEYS, F.col("rows").cast("long"), F.col("late_rows").cast("long"),
                        F.col("max_delay_s").cast("double")))


def invalid_trip_id_rows(df: DataFrame) -> DataFrame:
    """Rows whose non-NULL trip_id is not 32 lower-case hex digits."""
    return df.where(F.col("trip_id").isNotNull() & ~is_valid_trip_id("trip_id"))


def invalid_trip_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and offending trip_id: how many rows carry it."""
    parts = [
        invalid_trip_id_rows(df.select("trip_id")).groupBy("trip_id")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias("table_name"), "trip_id", "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpaired_samples(trip: DataFrame, drive: DataFrame) -> DataFrame:
    """Per vehicle and trip: speed, engine and paired rows, and samples left unpaired.

    Both sides are reduced per exact (vehicle, trip, time) key in one pass
    over their union; the pair count of a key is the product of its side
    counts, so nothing is joined row by row.
    """
    speed = trip.select(*SAMPLE_KEYS, F.lit(1).alias("_s"), F.lit(0).alias("_e"))
    engine = drive.select(*SAMPLE_KEYS, F.lit(0).alias("_s"), F.lit(1).alias("_e"))
    samples = speed.unionByName(engine).where(F.col("trip_id").isNotNull())
    per_key = samples.groupBy(*SAMPLE_KEYS).agg(F.sum("_s").alias("ns"), F.sum("_e").alias("ne"))
    timed = F.col("datetime").isNotNull() & F.col("vehicle_id").isNotNull()
    return per_key.groupBy(*TRIP_KEYS).agg(
        F.sum("ns").cast("long").alias("speed_rows"),
        F.sum("ne").cast("long").alias("engine_rows"),
        F.sum(F.when(timed, F.col("ns") * F.col("ne")).otherwise(0)).cast("long").alias("paired_rows"),
        F.sum(F.when(~timed | (F.col("ne") == 0), F.col("ns")).otherwise(0)).cast("long").alias("unpaired_speed"),
        F.sum(F.when(~timed | (F.col("ns") == 0), F.col("ne")).otherwise(0)).cast("long").alias("unpaired_engine"),
    )


def trips_without_brake_counts(moving: DataFrame, accel: DataFrame) -> DataFrame:
    """Moving trips with no exact brake-count id; loose_match if one matches loosely."""
    exact = accel.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
    dropped = moving.select(*TRIP_KEYS).join(exact, on="trip_id", how="left_anti")
    loose = (accel.select(loose_trip_id("trip_id").alias("_loose"))
                  .where(F.col("_loose").isNotNull()).distinct()
                  .withColumn("_hit", F.lit(True)))
    return (dropped.withColumn("_loose", loose_trip_id("trip_id"))
                   .join(loose, on="_loose", how="left")
                   .select(*TRIP_KEYS, F.coalesce(F.col("_hit"), F.lit(False)).alias("loose_match")))


def orphan_brake_counts(accel: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Brake-count rows that attach to no moving trip, with the reason.

    not_moving: the id is a summarised trip that never moved; id_format: it
    matches a summarised trip only after trimming and lower-casing;
    unknown_trip: otherwise.
    """
    ids = aggregates.groupBy("trip_id").agg(F.max(F.col("max_velocity") > 0).alias("_moving"))
    exact = ids.select("trip_id", F.coalesce(F.col("_moving"), F.lit(False)).alias("_moving"),
                       F.lit(True).alias("_known"))
    loose = ids.select(F.col("trip_id").alias("_loose"), F.lit(True).alias("_loose_known"))
    checked = (accel.join(exact, on="trip_id", how="left")
                    .where(~F.coalesce(F.col("_moving"), F.lit(False)))
                    .withColumn("_loose", loose_trip_id("trip_id"))
                    .join(loose, on="_loose", how="left"))
    reason = (F.when(F.col("_known"), F.lit("not_moving"))
               .when(F.col("_loose_known"), F.lit("id_format"))
               .otherwise(F.lit("unknown_trip")))
    return checked.select(*ACCEL_SCHEMA.fieldNames(), reason.alias("reason"))


def shared_trip_ids(trip: DataFrame) -> DataFrame:
    """Trip ids seen under two or more vehicles."""
    per_vehicle = (trip.where(F.col("trip_id").isNotNull())
                       .groupBy("trip_id", "vehicle_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per_vehicle.groupBy("trip_id")
                       .agg(F.count(F.col("vehicle_id")).cast("long").alias("n_vehicles"),
                            F.sum("_n").cast("long").alias("n_rows"))
                       .where(F.col("n_vehicles") >= 2))


def duplicate_station_hours(weather: DataFrame) -> DataFrame:
    """Station hours reported more than once, with how far the reports disagree.

    One row per (station_code, observed_at) with two or more observations:
    reports, and the spread (max minus min) of temperature, precipitation
    and wind over the reports (NULL when no report has a value).
    """
    def spread(c):
        return (F.max(c) - F.min(c)).alias(f"{c}_spread")

    return (weather.groupBy("station_code", "observed_at")
                   .agg(F.count(F.lit(1)).cast("long").alias("reports"),
                        spread("temperature_c"), spread("precipitation_mm"), spread("wind_kph"))
                   .where(F.col("reports") > 1))
