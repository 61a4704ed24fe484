"""Subscription level over time: the uninterrupted periods each user spends at one level.

A user's events, ordered by time, form runs of equal ``level`` (``free`` / ``paid``);
a new run starts whenever the level differs from the previous event's.  Events at the
same instant are ordered by level so the runs are deterministic.

One user may produce a large share of all events, so a single window over each
user's events would sort that share in one task.  Runs are therefore found in two
steps: first inside each (user, minute), where a window only ever holds one minute of
one user's events and a busy user's minutes spread over many tasks; then adjacent
minute-level runs of equal level are merged per user.  The second window holds one row
per active minute (plus level changes) of a user, at most about half a million a year,
which grows with the time span, not with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets in which runs are first found, in epoch milliseconds (one minute).
BUCKET_MS = 60_000


def _run_numbers(df: DataFrame, partition: list[str], order: list[str], name: str) -> DataFrame:
    """Number the runs of equal ``level`` within each partition, in the given order, from 1."""
    ordered = Window.partitionBy(*partition).orderBy(*order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = df.withColumn(
        "_starts", (~F.col("level").eqNullSafe(F.lag("level").over(ordered))).cast("long"))
    return starts.withColumn(name, F.sum("_starts").over(running)).drop("_starts")


def user_level_timeline(log_events: DataFrame) -> DataFrame:
    """Per user, each maximal run of events at one level, in time order.

    Columns: user_id, run_number (1 for the user's first run), level, first_ts and
    last_ts (epoch ms of the run's first and last event) and events (log rows in the run,
    repeated deliveries included).  Events without a user id (logged-out visitors) or
    without a level are left out.
    """
    events = (log_events
              .where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("level").isNotNull())
              .select(F.col("userId").alias("user_id"), "level", "ts",
                      F.floor(F.col("ts") / BUCKET_MS).alias("_bucket")))
    in_bucket = _run_numbers(events, ["user_id", "_bucket"], ["ts", "level"], "_local_run")
    pieces = in_bucket.groupBy("user_id", "_bucket", "_local_run", "level").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"))
    numbered = _run_numbers(pieces, ["user_id"], ["_bucket", "_local_run"], "run_number")
    return numbered.groupBy("user_id", "run_number", "level").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"))
