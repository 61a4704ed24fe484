"""Stored tables that are read and updated by key.

Rows are dealt into slices by a hash of the partition key, one folder for each.  A lookup opens its key's slice only, and
there the Parquet Bloom filters on the key's columns pass over row groups that don't hold it.  An update replaces the slices
of the keys it brings and leaves all other files as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE = "slice"


@dataclass(frozen=True)
class KeyedTable:
    """A table under ``path`` with one row for each value of ``partition_by`` and ``cluster_by`` together.

    ``slices`` is fixed once the table is stored; a slice should be small enough to be rewritten for one update.
    """

    path: str
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    slices: int = 64

    def _slice(self, *key: Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.slices)).cast("int")

    def _write(self, rows: DataFrame) -> None:
        columns = [*self.partition_by, *self.cluster_by]
        # A slice with a very frequent key is spread over several files.
        dealt = rows.withColumn(SLICE, self._slice(*map(F.col, self.partition_by))).hint("rebalance", SLICE)
        writer = dealt.sortWithinPartitions(SLICE, *columns).write.mode("overwrite").partitionBy(SLICE)
        for column in columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def store(self, rows: DataFrame) -> None:
        """Write a new table; it must not exist yet."""
        rows.limit(0).write.parquet(self.path)
        self._write(rows)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(SLICE)

    def find(self, spark: SparkSession, **key) -> DataFrame:
        """The rows of one key in clustering order.  All of ``partition_by`` must be given; more columns narrow the search."""
        rows = spark.read.parquet(self.path)
        given = {name: F.lit(value).cast(rows.schema[name].dataType) for name, value in key.items()}
        own = F.col(SLICE) == self._slice(*(given[name] for name in self.partition_by))
        return rows.filter(reduce(Column.__and__, (F.col(name) == value for name, value in given.items()), own)).drop(SLICE).orderBy(*self.cluster_by)

    def merge(self, incoming: DataFrame) -> None:
        """Add rows, each in place of the row with its key.  ``incoming`` has one row for each key."""
        columns = [*self.partition_by, *self.cluster_by]
        place = self._slice(*map(F.col, self.partition_by))
        touched = [row[0] for row in incoming.select(place).distinct().collect()]
        if not touched:
            return
        stored = incoming.sparkSession.read.parquet(self.path).filter(F.col(SLICE).isin(touched)).drop(SLICE)
        new = incoming.select(*(F.col(name).alias(f"_new_{name}") for name in columns))
        same = reduce(Column.__and__, (stored[name].eqNullSafe(new[f"_new_{name}"]) for name in columns))
        self._write(stored.join(new, same, "left_anti").unionByName(incoming.select(*stored.columns)))
