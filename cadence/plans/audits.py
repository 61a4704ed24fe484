"""Audits of the raw inputs: conflicting names, late and repeated log deliveries,
customers registered on several devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import date_in_text, epoch_ms_to_date


def artist_name_conflicts(song_catalog: DataFrame) -> DataFrame:
    """Artist ids carrying two or more distinct (non-null) names, names sorted by code point."""
    pairs = song_catalog.select("artist_id", "artist_name").where(F.col("artist_name").isNotNull()).distinct()
    per_id = pairs.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("artist_name")).alias("names"))
    return per_id.where(F.col("name_count") >= 2)


def late_log_rows(log_events: DataFrame) -> DataFrame:
    """Per daily file: rows, rows whose event date precedes the file's date, and the
    largest delay in whole days (0 when none is late)."""
    dated = log_events.select(
        "source_file",
        F.datediff(date_in_text("source_file"), epoch_ms_to_date("ts")).alias("_days_late"))
    return dated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_days_late") > 0).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("_days_late") > 0, F.col("_days_late"))), F.lit(0)).cast("int")
        .alias("max_days_late"))


EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
]


def duplicate_log_rows(log_events: DataFrame) -> DataFrame:
    """Events delivered more than once (all columns but the file equal, NULLs equal),
    with the number of copies and of distinct files holding them.

    Most events come once.  So rows are first counted by a hash, and only those that share theirs are compared in full.
    """
    hashed = log_events.withColumn("_hash", F.xxhash64(*EVENT_COLUMNS))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    per_event = hashed.join(shared, "_hash", "left_semi").groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
    return per_event.where(F.col("copies") > 1).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "page", "copies", "files")


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """Emails registered with two or more distinct device serial numbers."""
    per_email = customers.groupBy("email").agg(
        F.count_distinct("serialNumber").alias("serial_count"), F.count(F.lit(1)).alias("row_count"))
    return per_email.where(F.col("serial_count") >= 2)
