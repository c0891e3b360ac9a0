"""The weather at a trip's departure: the station's latest observation before it, within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.functions.time import MICROS_PER_HOUR, epoch_ntz, hours_between, micros_between
from tripscore.schemas import TRIP_KEYS, WEATHER_COLUMNS

#: What can become of a trip, in the order in which the reasons are looked for.
OUTCOMES = ("no_station", "several_stations", "unknown_station", "no_report", "matched")


def weather_at_departure(trips: DataFrame, stations: DataFrame, weather: DataFrame, hours: float = 6.0) -> DataFrame:
    """One row per trip (vehicle_id, trip_id, min_time) with its weather, or the reason why it has none.

    A trip's station is the one that ``stations`` names for it; ids and codes compare exactly.  Of the station's
    observations from ``hours`` before min_time up to min_time, both included, the latest counts, and of those at
    the same time the one with the highest obs_id.

    Time is cut into spans of ``hours``, so each observation that can count lies in the span of min_time or the one before.
    Trips and observations meet by station and span: a busy station's trips spread over as
    many groups as there are spans, and Spark can split a group in the join.
    """
    width = max(1, round(hours * MICROS_PER_HOUR))
    span = lambda time: F.floor(micros_between(epoch_ntz(), time) / width)
    named = stations.where(F.col("station_code").isNotNull()).groupBy(*TRIP_KEYS).agg(
        F.min("station_code").alias("station_code"), F.max("station_code").alias("_other"))
    known = weather.select("station_code").distinct().withColumn("_known", F.lit(True))
    several = F.col("station_code") != F.col("_other")
    placed = (trips.select(*TRIP_KEYS, "min_time").join(named, TRIP_KEYS, "left")
              .withColumn("_reason", F.when(F.col("station_code").isNull(), "no_station").when(several, "several_stations"))
              .withColumn("station_code", F.when(F.col("_reason").isNull(), F.col("station_code"))).drop("_other")
              .join(known, "station_code", "left")
              .withColumn("_reason", F.coalesce("_reason", F.when(F.col("_known").isNull(), F.lit("unknown_station")))))
    observed = weather.select("station_code", span("observed_at").alias("_span"), F.struct("observed_at", "obs_id", *WEATHER_COLUMNS).alias("_seen"))
    near = placed.withColumn("_span", F.explode(F.array(span("min_time"), span("min_time") - 1))).join(
        observed, ["station_code", "_span"], "left")
    age = micros_between("_seen.observed_at", "min_time")
    latest = near.groupBy(*TRIP_KEYS, "min_time", "station_code", "_reason").agg(
        F.max(F.when(age.between(0, round(hours * MICROS_PER_HOUR)), F.col("_seen"))).alias("_seen"))
    outcome = F.coalesce("_reason", F.when(F.col("_seen").isNull(), F.lit("no_report")), F.lit("matched"))
    return latest.select(*TRIP_KEYS, outcome.alias("outcome"), "station_code", "_seen.obs_id",
                         hours_between("_seen.observed_at", "min_time").alias("age_h"), *(f"_seen.{c}" for c in WEATHER_COLUMNS))
