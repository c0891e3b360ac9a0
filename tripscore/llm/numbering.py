"""Consecutive numbers for the rows of a large table in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripscore.session import work_path

#: ``monotonically_increasing_id`` counts the rows of a task in its lower 33 bits.
_TASK_BITS = 33


def number_rows(rows: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over all rows in the order of the columns ``order``.

    One range shuffle sorts the rows over many tasks.  They are then stored, so that the ranges can't
    change, and each task's rows are counted; what is broadcast is one offset for each task.  Rows that
    tie in ``order`` get different numbers; a value shared by very many rows spreads over tasks only if
    ``order`` goes on with a column that tells them apart.
    """
    path = work_path(rows.sparkSession, "numbered")
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_task", F.shiftright("_place", _TASK_BITS))
    counts = {r["_task"]: r["count"] for r in placed.groupBy("_task").count().collect()}
    offsets, total = [], 0
    for task in sorted(counts):
        offsets.append((task, total))
        total += counts[task]
    offsets = rows.sparkSession.createDataFrame(offsets, "_task long, _offset long")
    return (placed.join(F.broadcast(offsets), "_task")
            .withColumn(name, F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << _TASK_BITS) - 1)))
            .drop("_task", "_place", "_offset"))
