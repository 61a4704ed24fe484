"""Row filters.  All are built-in ``Column`` predicates, so Catalyst pushes them into the scan
where the source allows it; only :func:`filter_callable` runs Python per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def filter_song_plays(events: DataFrame, page_column: str = "page") -> DataFrame:
    """Song plays: rows whose page is exactly ``NextSong``."""
    return events.where(F.col(page_column) == "NextSong")


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor the empty string."""
    return df.where(F.col(column) != "")


def filter_consent(df: DataFrame, column: str = "shareWithResearchAsOfDate",
                   keep_null: bool = False) -> DataFrame:
    """Rows whose consent date is set and not 0.

    A date of 0 is an explicit refusal.  By default NULL (never answered) also means no
    consent; ``keep_null=True`` keeps it, removing only explicit refusals.
    """
    c = F.col(column)
    return df.where(~c.eqNullSafe(0)) if keep_null else df.where(c.isNotNull() & (c != 0))


def filter_key_equals(df: DataFrame, **key) -> DataFrame:
    """Rows matching every ``column=value`` pair (a full or partial key)."""
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows with a missing value in ``column``."""
    return df.where(F.col(column).isNull())


def filter_callable(df: DataFrame, predicate: Callable[[Row], bool]) -> DataFrame:
    """Filter with an arbitrary Python predicate over the whole row.

    This is the extension point for user code; it runs row by row in Python, so
    library jobs use the built-in predicates above instead.
    """
    check = F.udf(lambda row: bool(predicate(row)), "boolean")
    return df.where(check(F.struct(*[F.col(c) for c in df.columns])))
