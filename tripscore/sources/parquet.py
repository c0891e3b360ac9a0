"""Parquet sources read against declared schemas.

The file footer is checked column by column against the declared type
before any data is read, so a wrong file fails fast with a message that
names the column.  Timestamp columns also accept epoch seconds (integer or
floating point) and zoned timestamps; both are converted to the same UTC
wall-clock TIMESTAMP_NTZ.  Only the declared columns are selected, so the
scan still prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscore.functions.time import epoch_seconds_to_ntz
from tripscore.schemas import DRIVE_SCHEMA, TRIP_SCHEMA, WEATHER_SCHEMA


class SchemaMismatchError(ValueError):
    """A source column is missing or has a type the declared schema rejects."""


_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMBERS = _INTEGERS + (T.FloatType, T.DoubleType, T.DecimalType)


def _convert(field: T.StructField, actual: T.DataType, path: str):
    """Expression turning the stored column into the declared type."""
    name, want = field.name, field.dataType
    col = F.col(f"`{name}`")
    if actual == want:
        return col
    if isinstance(want, T.TimestampNTZType):
        if isinstance(actual, T.TimestampType):
            # Zoned instant -> session wall clock -> UTC wall clock.
            return F.convert_timezone(None, F.lit("UTC"), col.cast("timestamp_ntz"))
        if isinstance(actual, _INTEGERS):
            return epoch_seconds_to_ntz(col)
        if isinstance(actual, (T.FloatType, T.DoubleType, T.DecimalType)):
            return F.timestamp_add("MICROSECOND", F.round(col.cast("double") * 1e6).cast("long"),
                                   epoch_seconds_to_ntz(F.lit(0)))
    elif isinstance(want, T.LongType) and isinstance(actual, _INTEGERS):
        return col.cast("long")
    elif isinstance(want, T.DoubleType) and isinstance(actual, _NUMBERS):
        return col.cast("double")
    raise SchemaMismatchError(
        f"column '{name}' of {path} has type {actual.simpleString()}, "
        f"declared {want.simpleString()}")


def read_declared_parquet(spark: SparkSession, path: str, schema: T.StructType,
                          optional: tuple[str, ...] = ()) -> DataFrame:
    """Read ``path`` as ``schema``: declared columns only, checked types.

    Columns listed in ``optional`` may be absent from the files and read as
    NULL; any other missing column is an error naming it.
    """
    stored = spark.read.parquet(path)
    actual = {f.name: f.dataType for f in stored.schema.fields}
    exprs = []
    for field in schema.fields:
        if field.name not in actual:
            if field.name in optional:
                exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise SchemaMismatchError(f"column '{field.name}' is missing from {path}")
        exprs.append(_convert(field, actual[field.name], path).alias(field.name))
    return stored.select(*exprs)


def read_trip(spark: SparkSession, path: str) -> DataFrame:
    """Speed samples: vehicle_id, trip_id, datetime, velocity, received_at."""
    return read_declared_parquet(spark, path, TRIP_SCHEMA, optional=("received_at",))


def read_drive(spark: SparkSession, path: str) -> DataFrame:
    """Engine samples: keys, five engine readings, received_at."""
    return read_declared_parquet(spark, path, DRIVE_SCHEMA, optional=("received_at",))


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Hourly station observations."""
    return read_declared_parquet(spark, path, WEATHER_SCHEMA)
