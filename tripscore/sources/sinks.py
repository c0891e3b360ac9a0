"""Writing job outputs to shared storage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for.

    Uses dynamic partition overwrite, so other partitions stay as they are;
    rewriting the same rows twice leaves the table unchanged.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines (one object per line) under ``path``."""
    df.write.mode(mode).json(path)


def has_data(spark, path: str, source: str = "parquet") -> bool:
    """Whether files of that kind lie at ``path``; any error but their absence is raised."""
    try:
        spark.read.format(source).load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
