"""Shared plumbing for jobs: session preparation, input tables and scratch namespaces."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadence.session import configure, work_dir
from cadence.sinks.tables import create_database, create_table_as
from cadence.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Configure the session and load the named Parquet tables of ``data_dir``."""
    configure(spark)
    return [read_table(spark, data_dir, n) for n in names]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables(spark, data_dir, name)[0]


def scratch_database(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new namespace whose tables live in a fresh folder under the shared checkpoint root.

    Returns ``(database, folder)``.
    """
    folder = work_dir(spark, name)
    database = f"cadence_{name}_{uuid.uuid4().hex[:10]}"
    create_database(spark, database, f"{folder}/{database}.db")
    return database, folder


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a new scratch namespace and return the stored table.

    Used where the result must be written (a fact or dimension table) and where
    generated values such as identity keys must stay fixed for every later reader.
    """
    database, _ = scratch_database(spark, name)
    return create_table_as(spark, f"{database}.{name}", df)
