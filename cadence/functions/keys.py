"""Generated keys: MD5 play ids and surrogate identity values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_play_id(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session id in decimal digits followed by the start time
    as ``yyyy-MM-dd HH:mm:ss``.  NULL when the session id is NULL (``concat`` propagates it)."""
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    ts = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(sid.cast("string"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss")))


def identity_key(df: DataFrame, name: str) -> DataFrame:
    """Prepend a unique ``bigint`` column starting at 1.

    Values are unique but not consecutive; they are assigned per partition with no
    shuffle and no single-task numbering pass, so the cost does not grow with a
    global ordering.  Which row receives which value is unspecified.
    """
    return df.select((F.monotonically_increasing_id() + 1).alias(name), *df.columns)
