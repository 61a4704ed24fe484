"""Gapless row numbers within groups of any size.

Numbering a group with one window puts the group in one task.  Here each group is cut into cells
small enough for a task: rows are numbered inside their cell, and a prefix sum over the cells' row
counts gives the number at which each cell starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it again, which drops its lineage."""
    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Mark a stored table for broadcast if its row count allows it; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def cell_starts(cells: DataFrame, group: list[str], order: list[str], cell: str) -> DataFrame:
    """Add ``start``: rows of the group in cells before this one, by ``order`` and then ``cell``.

    ``cells`` has one row per (group, order, cell) with its row count ``rows``.  The prefix sum has two
    levels, so that no window holds more than the cells of one ``order`` value or one row for each value.
    """
    before = Window.partitionBy(*group, *order).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    started = cells.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    if not order:
        return started
    earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = (cells.groupBy(*group, *order).agg(F.sum("rows").alias("_rows"))
              .withColumn("_earlier", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows"))
    return started.join(totals, [*group, *order]).withColumn("start", F.col("start") + F.col("_earlier")).drop("_earlier")
