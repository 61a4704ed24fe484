"""Table lifecycle in the session catalog: create, drop, register, append, replace, upsert.

Tables are Parquet (or JSON for tables registered over existing files).  Loads bind
columns by position like ``INSERT ... SELECT`` and cast every value strictly to the
target column type, so a value that does not fit fails the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.functions.casts import cast_field
from cadence.schemas import ddl

LOAD_MODES = ("append", "insert-delete")


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a namespace if absent, optionally placing its tables under ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, name: str, schema: StructType, if_not_exists: bool = False,
                 fmt: str = "parquet") -> None:
    """Create an empty typed table; without ``if_not_exists`` an existing table is an error."""
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{_q(name)} ({ddl(schema)}) USING {fmt}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")


def create_external_table(spark: SparkSession, name: str, schema: StructType, location: str,
                          fmt: str = "json", options: dict | None = None) -> None:
    """Register a typed table over files that already exist at ``location``."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} ({ddl(schema)}) USING {fmt}{opts} LOCATION '{location}'")


def create_table_as(spark: SparkSession, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Store a query result as a new table and return the stored table."""
    df.write.format(fmt).saveAsTable(name)
    return spark.table(name)


def align_to_table(spark: SparkSession, df: DataFrame, table: str,
                   columns: list[str] | None = None) -> DataFrame:
    """Arrange ``df`` as the rows of ``table``: by position, or into the named ``columns``
    (others NULL), with each value strictly cast to its column's type (columns that
    already have the type pass through untouched)."""
    target = spark.table(table).schema
    if columns is None:
        if len(df.columns) != len(target.fields):
            raise ValueError(f"{table} has {len(target.fields)} columns, the query {len(df.columns)}")
        source = dict(zip([f.name for f in target.fields], df.columns))
    else:
        if len(columns) != len(df.columns):
            raise ValueError("column list and query differ in length")
        source = dict(zip(columns, df.columns))
    return df.select(*[
        (cast_field(df, source[f.name], f.dataType, f"{table}.{f.name}") if f.name in source
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields])


def insert_select(spark: SparkSession, df: DataFrame, table: str, columns: list[str] | None = None,
                  overwrite: bool = False) -> None:
    """``INSERT [OVERWRITE] INTO table [(columns)] SELECT ...`` with strict casts."""
    align_to_table(spark, df, table, columns).write.insertInto(table, overwrite=overwrite)


def stage_replace(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Empty a staging table and load ``df`` into it, in one overwrite."""
    insert_select(spark, df, table, overwrite=True)


def load_fact(spark: SparkSession, df: DataFrame, table: str, append_only: bool = True) -> None:
    """Append fact rows; with ``append_only=False`` the table is emptied first."""
    insert_select(spark, df, table, overwrite=not append_only)


def load_dimension(spark: SparkSession, df: DataFrame, table: str, insert_type: str) -> None:
    """``'append'`` adds rows; ``'insert-delete'`` replaces all rows.  Other modes are
    rejected before anything is written."""
    if insert_type not in LOAD_MODES:
        raise ValueError(f"unknown load mode {insert_type!r}; expected one of {LOAD_MODES}")
    insert_select(spark, df, table, overwrite=insert_type == "insert-delete")


def upsert_by_key(existing: DataFrame, incoming: DataFrame, keys: list[str],
                  incoming_order: list | None = None) -> DataFrame:
    """Merge ``incoming`` into ``existing`` by key: an incoming row replaces the existing
    row with its key, other existing rows stay, new keys are added.

    ``incoming_order`` ranks incoming rows that share a key (first wins); only the
    incoming batch is ranked.  Existing rows are removed with a null-safe anti join on
    the incoming keys, which adaptive execution broadcasts when the batch is small, so
    the large existing table is neither sorted nor shuffled by a window.
    """
    order = list(incoming_order or []) or [F.col(c) for c in incoming.columns if c not in keys]
    ranked = incoming.select(*existing.columns).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    winners = ranked.where(F.col("_rank") == 1).drop("_rank")
    incoming_keys = winners.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [existing[k].eqNullSafe(incoming_keys[f"_key_{k}"]) for k in keys])
    return existing.join(incoming_keys, cond, "left_anti").unionByName(winners)


def clustered(df: DataFrame, cluster_by: list[str], sort_by: list[str], split_keys: bool = False) -> DataFrame:
    """Rows dealt out by ``cluster_by`` and ordered by it and ``sort_by`` within each output file.

    A key's rows share one file.  With ``split_keys`` a key may span consecutive files, for keys
    whose rows could be too many for one task.  Parquet min/max statistics let a reader of one key skip other files.
    """
    order = [F.col(c) for c in cluster_by + sort_by]
    return df.repartitionByRange(*(order if split_keys else order[:len(cluster_by)])).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, cluster_by: list[str], sort_by: list[str], split_keys: bool = False,
                    fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Store the rows of :func:`clustered`."""
    clustered(df, cluster_by, sort_by, split_keys).write.format(fmt).mode(mode).save(path)


def write_clustered_table(spark: SparkSession, df: DataFrame, table: str, cluster_by: list[str],
                          sort_by: list[str], buckets: int) -> DataFrame:
    """A catalog table bucketed by ``cluster_by`` and sorted by ``sort_by`` in each bucket,
    so joins and aggregations on the partition key need no shuffle."""
    (df.write.format("parquet").bucketBy(buckets, *cluster_by)
       .sortBy(*(cluster_by + sort_by)).saveAsTable(table))
    return spark.table(table)
