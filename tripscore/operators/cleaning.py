"""One trustworthy sample per trip and second, and the brake counts that follow from the speeds.

Deliveries repeat samples, stamp some of them late and file some under a wrong vehicle.  Both operators reduce the
samples in grouped aggregations, so repeats collapse before they move, and no task needs all samples of a trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscore.functions.time import epoch_ntz, epoch_seconds_to_ntz, seconds_between
from tripscore.schemas import COUNT_COLUMNS, ENGINE_COLUMNS
from tripscore.session import work_path
from tripscore.sources.sinks import write_table

#: What the speed sensor reports when it has failed.
FAULT_VELOCITY = 655.35


def without_trip(samples: DataFrame) -> DataFrame:
    """The samples that belong to no trip, for quarantine."""
    return samples.where(F.col("trip_id").isNull())


def clean_samples(trip: DataFrame, drive: DataFrame) -> DataFrame:
    """One row per trip id and whole second of the speed and engine samples, each trip under a single vehicle.

    The vehicle is the one whose samples cover the most seconds of the trip, the lowest on a tie.  Each value is the
    usable one received last, then the highest; null, NaN, infinite values and the speed sensor's fault reading are not
    usable.  Samples without a trip id or time are left out.
    """
    keyed = F.col("trip_id").isNotNull() & F.col("datetime").isNotNull()
    trip, drive = trip.where(keyed), drive.where(keyed)

    values = ["velocity", *ENGINE_COLUMNS]
    sides = [side.select("trip_id", "vehicle_id", _second(), *[_usable(c) if c in side.columns else F.lit(None).cast(_RANKED).alias(c) for c in values])
             for side in (trip, drive)]
    latest = sides[0].union(sides[1]).groupBy("trip_id", "second").agg(
        F.min("vehicle_id").alias("vehicle_id"), *[F.max(c)["value"].alias(c) for c in values])
    vehicle = F.when(F.col("owner").isNull(), F.col("vehicle_id")).otherwise(F.col("owner.vehicle_id")).alias("vehicle_id")
    return latest.join(_owners(trip, drive), "trip_id", "left").select(vehicle, "trip_id", epoch_seconds_to_ntz("second").alias("datetime"), *values)


def _owners(trip: DataFrame, drive: DataFrame) -> DataFrame:
    """The vehicle (``owner.vehicle_id``) of each trip whose samples are filed under several.

    These are few, and written to work tables so that Spark knows it: the samples of all trips then needn't move to be joined.
    """
    spark = trip.sparkSession
    filed = trip.select("trip_id", "vehicle_id", "datetime").union(drive.select("trip_id", "vehicle_id", "datetime"))
    several = write_table(filed.groupBy("trip_id").agg(F.min("vehicle_id").alias("low"), F.max("vehicle_id").alias("high"), F.count_if(F.col("vehicle_id").isNull()).alias("none"))
                          .where("low < high or none > 0").select("trip_id"), work_path(spark, "trips-of-several-vehicles"))
    covered = (filed.join(several, "trip_id", "left_semi").select("trip_id", "vehicle_id", _second()).distinct()
               .groupBy("trip_id", "vehicle_id").agg(F.count("*").alias("seconds")))
    owners = covered.groupBy("trip_id").agg(F.min(F.struct(-F.col("seconds"), "vehicle_id")).alias("owner"))
    return write_table(owners, work_path(spark, "trip-owners"))


_RANKED = "struct<received_at: timestamp_ntz, value: double>"


def _second() -> Column:
    return F.floor(seconds_between(epoch_ntz(), "datetime")).alias("second")


def _usable(name: str) -> Column:
    """The value with its arrival, so that the latest is the greatest; null if it can't be used."""
    value = F.col(name)
    usable = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    if name == "velocity":
        usable &= value != FAULT_VELOCITY
    # adding 0.0 turns a negative zero into the positive one that equals it
    return F.when(usable, F.struct("received_at", (value + 0.0).alias("value"))).cast(_RANKED).alias(name)


def brake_counts(samples: DataFrame, strict: float = 10.0, loose: float = 3.0) -> DataFrame:
    """Braking and accelerating of each trip, counted from its cleaned samples, in the columns of the brake-count export.

    A step leads from one speed to the next of the trip; its change in km/h per second is rounded to six decimals.  Hard ones
    change by ``strict`` or ``loose`` at least.  Steps are counted within each day of a trip first, then those between its
    days are added, so that even an endless trip is spread over tasks.  Trips without a speed are left out.
    """
    speeds = samples.where("velocity is not null").select("vehicle_id", "trip_id", F.to_date("datetime").alias("day"), F.struct("datetime", "velocity").alias("at"))
    trip_day = ["vehicle_id", "trip_id", "day"]
    steps = speeds.withColumn("before", F.lag("at").over(Window.partitionBy(*trip_day).orderBy("at")))
    days = steps.groupBy(*trip_day).agg(F.min("at").alias("first"), F.max("at").alias("last"),
                                        *[F.sum(count).alias(name) for name, count in _counts("before", "at", strict, loose).items()])
    over_night = days.withColumn("before", F.lag("last").over(Window.partitionBy("vehicle_id", "trip_id").orderBy("day")))
    return over_night.groupBy("vehicle_id", "trip_id").agg(
        *[F.sum(F.col(name) + count).alias(name) for name, count in _counts("before", "first", strict, loose).items()])


def _counts(before: str, after: str, strict: float, loose: float) -> dict[str, Column]:
    """What the step between two samples adds to each count; 0 if there is no sample before."""
    seconds = seconds_between(f"{before}.datetime", f"{after}.datetime")
    change = F.round((F.col(f"{after}.velocity") - F.col(f"{before}.velocity")) / seconds, 6)
    one = F.lit(1.0)
    rules = [(change <= -strict, one), (change <= -loose, one), (change < 0, one), (change < 0, seconds),
             (change > 0, one), (change >= strict, one), (change >= loose, one), (change > 0, seconds)]
    return {name: F.when(rule, what).otherwise(0.0) for name, (rule, what) in zip(COUNT_COLUMNS, rules)}
