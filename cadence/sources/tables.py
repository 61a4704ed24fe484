"""Readers for Parquet tables kept one per file or folder under a common directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A table registered in the session catalog, by database and name."""
    return spark.table(f"`{database}`.`{table}`")
