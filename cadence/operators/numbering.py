"""Row numbers without gaps, for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import work_dir

_ROW = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], name: str, first: int = 1) -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on (from ``first``) in the given order; with an empty ``order`` rows are numbered where they
    are, without moving them.

    Rows are sorted in ranges and numbered within each; a prefix sum over the ranges' row counts gives each range its start.
    These starts, one per task that wrote rows, are broadcast, so numbering never shuffles the stored rows.
    The sorted rows are stored before they are counted, so a lost task can't change numbers that were read.
    """
    path, place = work_dir(df.sparkSession, "numbered"), F.monotonically_increasing_id()
    ranges = F.shiftrightunsigned(place, 33).cast("int").alias("_range")
    placed = df.orderBy(*order) if order else df
    placed.select("*", ranges, place.bitwiseAND(_ROW).alias("_row")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + first).alias("_start"))
    return rows.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + F.col("_row")).alias(name))
