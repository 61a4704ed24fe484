"""Totals of a stream, counted in parts that add up when they are read.

Each micro-batch stores its own totals in ``first=<n>/last=<n>``, and a batch repeated after a failure replaces them.
Nothing waits for late rows and no row is too late: whenever it comes, it is in its batch's totals.  From time to time
all earlier batches are added up into ``first=0/last=<n>``, from where readers go on; so what they read is the size of
the result and of a few batches.  Folders that such a sum covers are no longer read and may be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_up(rows: DataFrame, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """One row per key; ``totals`` names for each column how parts join: ``sum``, ``min`` or ``max``."""
    return rows.groupBy(*keys).agg(*(getattr(F, how)(name).alias(name) for name, how in totals.items()))


def _parts(spark: SparkSession, path: str, until: int | None = None) -> DataFrame:
    """The latest sum and the batches after it.  With ``until``, the batches up to that one and sums of fewer."""
    rows = spark.read.parquet(path)
    first, last = F.col("first"), F.col("last")
    sums, single = first == 0, first == last
    if until is not None:
        sums, single = sums & (last < until), single & (last <= until)
    covered = rows.filter(sums).agg(F.max("last")).first()[0]
    if covered is not None:
        single = ((first == 0) & (last == covered)) | (single & (first > covered))
    return rows.filter(single).drop("first", "last")


def totals_writer(path: str, keys: list[str], totals: dict[str, str], sum_every: int = 64):
    """A ``foreachBatch`` function that adds each batch's totals to ``path``, and sums up after ``sum_every`` batches."""
    if sum_every < 2:
        raise ValueError("sum_every must be 2 or more")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % sum_every == 0:
            earlier = add_up(_parts(batch.sparkSession, path, batch_id - 1), keys, totals)
            earlier.write.mode("overwrite").parquet(f"{path}/first=0/last={batch_id - 1}")
        add_up(batch, keys, totals).write.mode("overwrite").parquet(f"{path}/first={batch_id}/last={batch_id}")
    return write


def read_totals(spark: SparkSession, path: str, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """The totals of all batches so far."""
    return add_up(_parts(spark, path), keys, totals)
