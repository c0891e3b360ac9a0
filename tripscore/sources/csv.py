"""The per-trip brake and acceleration counts, delivered as a CSV export.

CSV is read with a declared schema and no type inference, so trip ids that
look numeric (``00123``, ``12e3``) stay text.  The header decides which
columns a file carries; the six optional count columns may be absent and
then read as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscore.schemas import ACCEL_SCHEMA, COUNT_COLUMNS, OPTIONAL_COUNT_COLUMNS
from tripscore.sources.parquet import read_declared_parquet


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Column names and the files that begin with them, for each different header of the export.

    Every file's first line is found in one pass; the result has a row per header.
    """
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    # names come as URLs; decoding would turn a plus sign into a space
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list(name)).alias("files")).orderBy("header").collect()
    return [([column.strip().strip('"') for column in row["header"].split(",")], row["files"]) for row in found]


def read_accel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the brake-count export at ``path`` (file or folder of CSV parts).

    The parts of a folder may differ in their columns and in the order of these.
    """
    parts = [_read_parts(spark, header, files) for header, files in _files_by_header(spark, path)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], ACCEL_SCHEMA)


def _read_parts(spark: SparkSession, header: list[str], files: list[str]) -> DataFrame:
    missing = [c for c in ["trip_id"] + COUNT_COLUMNS[:2] if c not in header]
    if missing:
        raise ValueError(f"column '{missing[0]}' is missing from the header of {files[0]}")
    present = T.StructType([
        T.StructField(name, T.StringType() if name == "trip_id" else T.DoubleType())
        for name in header
    ])
    raw = (spark.read.schema(present)
           .option("header", "true")
           .option("mode", "FAILFAST")
           .option("enforceSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .csv(files))
    return raw.select(*[F.col(field.name) if field.name in header else F.lit(None).cast("double").alias(field.name)
                        for field in ACCEL_SCHEMA.fields])


def write_accel_csv(df: DataFrame, path: str) -> None:
    """Write brake counts as CSV with a header; NULL becomes an empty field."""
    (df.select(*[c for c in ACCEL_SCHEMA.fieldNames() if c in df.columns])
       .write.mode("errorifexists")
       .option("header", "true")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_accel(spark: SparkSession, path: str) -> DataFrame:
    """Brake counts from a CSV export (a name with ``csv``) or a Parquet copy (any other, or one ending in ``.parquet``)."""
    name = path.rstrip("/").lower().rsplit("/", 1)[-1]
    if "csv" in name and not name.endswith(".parquet"):
        return read_accel_csv(spark, path)
    return read_declared_parquet(spark, path, ACCEL_SCHEMA, optional=tuple(OPTIONAL_COUNT_COLUMNS))
