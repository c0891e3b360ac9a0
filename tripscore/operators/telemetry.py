"""Pairing speed and engine samples and summarising them per trip.

The summary pairs each speed sample with each engine sample of equal
(vehicle_id, trip_id, datetime) and aggregates the pairs per trip.  Rather
than materialising the pair product, which grows as n x m for a key held by
n speed and m engine rows, both sample streams are unioned and reduced per
exact key first; every per-trip aggregate over pairs can be rebuilt from
those per-key partials (counts multiply, sums scale by the partner count,
extrema carry over when a partner exists).  Both reductions are ordinary
grouped aggregations, so Spark combines map-side before each shuffle: a
repeated sample collapses before it moves, a long trip is spread over tasks
by its sample times, and the per-trip step only moves partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscore.schemas import (
    AGGREGATE_COLUMNS,
    BRAKES3,
    BRAKES10,
    ENGINE_COLUMNS,
    SAMPLE_KEYS,
    SUMMARY_COLUMNS,
    TRIP_KEYS,
)

PAIR_COLUMNS = SAMPLE_KEYS + ["velocity"] + ENGINE_COLUMNS


def join_telemetry(trip: DataFrame, drive: DataFrame) -> DataFrame:
    """Every pair of a speed and an engine sample with equal vehicle, trip and time.

    Inner equi-join: a NULL key pairs with nothing and a key held by n speed
    and m engine rows yields n * m rows.  ``received_at`` is not carried.
    """
    left = trip.select(*SAMPLE_KEYS, "velocity")
    right = drive.select(*SAMPLE_KEYS, *ENGINE_COLUMNS)
    return left.join(right, on=SAMPLE_KEYS, how="inner").select(*PAIR_COLUMNS)


def _sample_union(trip: DataFrame, drive: DataFrame) -> DataFrame:
    """Speed and engine samples in one frame, tagged by side, NULL keys dropped."""
    null_d = F.lit(None).cast("double")
    speed = trip.select(
        *SAMPLE_KEYS,
        F.lit(1).alias("_speed"), F.lit(0).alias("_engine"),
        F.col("velocity"),
        *[null_d.alias(c) for c in ENGINE_COLUMNS],
    )
    engine = drive.select(
        *SAMPLE_KEYS,
        F.lit(0).alias("_speed"), F.lit(1).alias("_engine"),
        null_d.alias("velocity"),
        *[F.col(c) for c in ENGINE_COLUMNS],
    )
    keyed = F.col("vehicle_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("datetime").isNotNull()
    return speed.unionByName(engine).where(keyed)


def paired_key_stats(trip: DataFrame, drive: DataFrame) -> DataFrame:
    """Per exact sample key: how many speed and engine rows, and their partials."""
    samples = _sample_union(trip, drive)
    return samples.groupBy(*SAMPLE_KEYS).agg(
        F.sum("_speed").alias("n_speed"),
        F.sum("_engine").alias("n_engine"),
        F.sum("velocity").alias("v_sum"),
        F.count("velocity").alias("v_count"),
        F.max("velocity").alias("v_max"),
        F.max("engine_coolant_temp").alias("coolant_max"),
        F.max("eng_load").alias("load_max"),
        F.max("fuel_level").alias("fuel_max"),
        F.min("fuel_level").alias("fuel_min"),
        F.max("iat").alias("iat_max"),
        F.min("iat").alias("iat_min"),
        F.max("rpm").alias("rpm_max"),
    )


def trip_aggregates(trip: DataFrame, drive: DataFrame) -> DataFrame:
    """The eleven per-trip aggregates over exact-time pairs, before any filter.

    min/max over pairs equal min/max over the keys that have a partner;
    the pair-weighted mean of velocity is sum(v_sum * n_engine) over
    sum(v_count * n_engine).  NULLs are skipped; all-NULL gives NULL.
    """
    stats = paired_key_stats(trip, drive).where((F.col("n_speed") > 0) & (F.col("n_engine") > 0))
    weight = F.col("n_engine")
    velocity_pairs = F.sum(F.col("v_count") * weight)
    return stats.groupBy(*TRIP_KEYS).agg(
        F.min("datetime").alias("min_time"),
        F.max("datetime").alias("max_time"),
        F.max("v_max").alias("max_velocity"),
        F.when(velocity_pairs > 0, F.sum(F.col("v_sum") * weight) / velocity_pairs).alias("avg_velocity"),
        F.max("coolant_max").alias("max_coolant_temp"),
        F.max("load_max").alias("max_eng_load"),
        F.max("fuel_max").alias("max_fuel_level"),
        F.min("fuel_min").alias("min_fuel_level"),
        F.max("iat_max").alias("max_iat"),
        F.min("iat_min").alias("min_iat"),
        F.max("rpm_max").alias("max_rpm"),
    ).select(*TRIP_KEYS, "min_time", "max_time",
             # A signed zero carries no meaning in an extremum; report +0.0.
             *[(F.col(c) + F.lit(0.0)).alias(c) for c in AGGREGATE_COLUMNS[2:]])


def moving_trips(aggregates: DataFrame) -> DataFrame:
    """Trips whose top paired speed is above zero (parked and all-NULL trips drop)."""
    return aggregates.where(F.col("max_velocity") > 0)


def attach_brake_counts(trips: DataFrame, accel: DataFrame,
                        counts: list[str] | None = None) -> DataFrame:
    """Join trips to every brake-count row with exactly the same trip_id.

    The match ignores the vehicle, so vehicles sharing a trip id share counts,
    a repeated count row repeats the trip, and a trip without counts drops.
    """
    cols = counts if counts is not None else [BRAKES10, BRAKES3]
    right = accel.select("trip_id", *cols).where(F.col("trip_id").isNotNull())
    return trips.join(right, on="trip_id", how="inner")


def id_filter(df: DataFrame, vehicle_id: int | None = None, trip_id: str | None = None) -> DataFrame:
    """Equality filters on vehicle and trip; values are bound, never parsed."""
    cond: Column | None = None
    if vehicle_id is not None:
        cond = F.col("vehicle_id") == F.lit(int(vehicle_id)).cast("long")
    if trip_id is not None:
        t = F.col("trip_id") == F.lit(str(trip_id))
        cond = t if cond is None else cond & t
    return df if cond is None else df.where(cond)


def trip_summary(trip: DataFrame, drive: DataFrame, accel: DataFrame,
                 vehicle_id: int | None = None, trip_id: str | None = None,
                 counts: list[str] | None = None) -> DataFrame:
    """One row per moving trip and matching brake-count row.

    Columns: the trip keys, the eleven sensor aggregates, then the raw brake
    counts (the two hard-brake counts unless ``counts`` names others).  The
    optional id filters are applied to the sources, so they reach the scans.
    """
    trip = id_filter(trip, vehicle_id, trip_id)
    drive = id_filter(drive, vehicle_id, trip_id)
    accel = id_filter(accel, None, trip_id)
    return summary_of_aggregates(trip_aggregates(trip, drive), accel, counts)


def summary_of_aggregates(aggregates: DataFrame, accel: DataFrame, counts: list[str] | None = None) -> DataFrame:
    """The trip summary made of aggregates that are already there."""
    cols = counts if counts is not None else [BRAKES10, BRAKES3]
    return attach_brake_counts(moving_trips(aggregates), accel, cols).select(*TRIP_KEYS, *AGGREGATE_COLUMNS, *cols)


def filter_vehicle(summary: DataFrame, vehicle_id: int) -> DataFrame:
    """Summary rows of one vehicle."""
    return id_filter(summary, vehicle_id=vehicle_id)


def filter_trip(summary: DataFrame, trip_id: str, vehicle_id: int | None = None) -> DataFrame:
    """Summary rows of one trip id (and vehicle, when given), matched exactly."""
    return id_filter(summary, vehicle_id=vehicle_id, trip_id=trip_id)


__all__ = [
    "join_telemetry",
    "paired_key_stats",
    "trip_aggregates",
    "moving_trips",
    "attach_brake_counts",
    "id_filter",
    "summary_of_aggregates",
    "trip_summary",
    "filter_vehicle",
    "filter_trip",
    "SUMMARY_COLUMNS",
]
