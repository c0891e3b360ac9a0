"""Readers and writers for the telemetry sources and job outputs."""

from tripscore.sources.parquet import (
    SchemaMismatchError,
    read_declared_parquet,
    read_drive,
    read_trip,
    read_weather,
)
from tripscore.sources.csv import read_accel, read_accel_csv, write_accel_csv

__all__ = [
    "SchemaMismatchError",
    "read_declared_parquet",
    "read_drive",
    "read_trip",
    "read_weather",
    "read_accel",
    "read_accel_csv",
    "write_accel_csv",
]
