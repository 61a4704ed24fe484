"""Sorting, top-k and ordered key slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending sort with NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tie_break`` ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition, never a full sort.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def ordered_key_slice(df: DataFrame, key: dict, cluster_by: list[str], columns: list[str]) -> DataFrame:
    """One key's rows in clustering order: equality filters on the key, then a sort
    on the clustering columns, then the requested columns."""
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond).orderBy(*[F.col(c).asc() for c in cluster_by]).select(*columns)
