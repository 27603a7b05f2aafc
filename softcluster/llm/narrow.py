"""Narrow tables between the steps of a job: many rows at most, each of a few numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

#: Rows of a few numbers each that one task sorts or joins within a second or so.
ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """How many partitions so many rows of a narrow table need."""
    return max(1, -(-rows // ROWS_PER_TASK))


def keep(table: DataFrame, most_rows: int | None = None) -> tuple[DataFrame, int]:
    """``table`` from a checkpoint, and its number of rows, which are counted as they are written.

    It comes in as many partitions as its rows need.  Steps that follow then
    write few shuffle files, and none if it fits into one partition, whatever
    number of shuffle partitions the session uses.  Give ``most_rows`` where
    that many are known never to be exceeded: the checkpoint has few files, too.
    """
    if most_rows is not None:
        table = table.coalesce(tasks_for(most_rows))
    counted = Observation()
    kept = table.observe(counted, F.count(F.lit(1)).alias("rows")).checkpoint()
    rows = counted.get["rows"]
    return kept.coalesce(tasks_for(rows)), rows
