"""Loading the source tables of a data folder with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripscore.session import configure
from tripscore.sources.csv import read_accel
from tripscore.sources.parquet import read_drive, read_trip, read_weather
from tripscore.sources.parquet import read_declared_parquet
from tripscore.schemas import SCORE_REQUESTS_SCHEMA, TRIP_STATION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass
class Sources:
    """The telemetry sources of one data folder, read lazily.

    ``accel_path`` points at the brake-count export when it does not sit in
    the folder as ``accel.parquet``; a path ending in ``.csv`` (or a folder
    named like one) is read as the CSV export with a header.
    """

    spark: SparkSession
    data_dir: str
    accel_path: str | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    def trip(self) -> DataFrame:
        return read_trip(self.spark, table_path(self.data_dir, "trip"))

    def drive(self) -> DataFrame:
        return read_drive(self.spark, table_path(self.data_dir, "drive"))

    def accel(self) -> DataFrame:
        return read_accel(self.spark, self.accel_path or table_path(self.data_dir, "accel"))

    def weather(self) -> DataFrame:
        return read_weather(self.spark, table_path(self.data_dir, "weather"))

    def trip_station(self) -> DataFrame:
        return read_declared_parquet(self.spark, table_path(self.data_dir, "trip_station"), TRIP_STATION_SCHEMA)

    def score_requests(self) -> DataFrame:
        return read_declared_parquet(self.spark, table_path(self.data_dir, "score_requests"),
                                     SCORE_REQUESTS_SCHEMA)
