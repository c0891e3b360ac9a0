"""Jobs that clean the raw samples and derive the brake counts that the export lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscore.operators.cleaning import brake_counts, clean_samples, without_trip
from tripscore.plans.tables import Sources
from tripscore.session import work_path
from tripscore.sources.sinks import write_table


def cleaned_telemetry(spark: SparkSession, data_dir: str, output_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """One sample per trip and second, written as a table; samples without a trip id go to ``trip`` and ``drive`` in the quarantine folder."""
    src = Sources(spark, data_dir)
    trip, drive = src.trip(), src.drive()
    quarantine = quarantine_path or work_path(spark, "samples-without-trip")
    for side, samples in {"trip": trip, "drive": drive}.items():
        write_table(without_trip(samples), f"{quarantine}/{side}")
    return write_table(clean_samples(trip, drive), output_path or work_path(spark, "clean-telemetry"))


def sampled_brake_counts(spark: SparkSession, data_dir: str, strict: float = 10.0, loose: float = 3.0, output_path: str | None = None) -> DataFrame:
    """Brake counts of every trip with a speed, from its samples; the written table can stand in for the export as ``accel_path``."""
    src = Sources(spark, data_dir)
    return write_table(brake_counts(clean_samples(src.trip(), src.drive()), strict, loose), output_path or work_path(spark, "sampled-brake-counts"))
