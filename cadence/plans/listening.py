"""Reports on how people listen: what leads to a play, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import epoch_ms_to_timestamp
from cadence.operators.filters import filter_song_plays


def session_funnel(events: DataFrame) -> DataFrame:
    """Per session and user, the share of song plays that directly follow a Home page or another play.

    An event delivered again, alike but for its file, counts once.  A session's events stand in the order of time,
    position and page; its first one follows nothing.  Sessions without plays have a null share.
    """
    once = events.drop("source_file").distinct()
    in_order = Window.partitionBy("sessionId", "userId").orderBy("ts", "itemInSession", "page")
    follows = F.coalesce(F.lag("page").over(in_order).isin("Home", "NextSong"), F.lit(False))
    play = F.col("page") == "NextSong"
    counts = once.select("sessionId", "userId", play.alias("play"), (play & follows).alias("following")).groupBy(
        F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        F.count_if("play").alias("plays"), F.count_if("following").alias("following_plays"))
    return counts.withColumn("share", F.try_divide("following_plays", "plays"))


def listener_retention(events: DataFrame) -> DataFrame:
    """For each week's new listeners, how many play again in each week after: ``cohort_week`` (its Monday), ``weeks_later``,
    ``cohort_size`` and ``listeners``, with a row for every week until the last one with plays."""
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))).alias("week")
    active = filter_song_plays(events).filter(F.col("userId") != "").select("userId", week).distinct()
    joined = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = active.join(joined, "userId").groupBy("cohort_week", later).agg(F.count("*").alias("listeners"))
    sizes = counts.filter("weeks_later = 0").select("cohort_week", F.col("listeners").alias("cohort_size"))
    last = F.lit(active.agg(F.max("week")).first()[0]).cast("date")
    weeks = F.sequence(F.lit(0), (F.date_diff(last, "cohort_week") / 7).cast("int"))
    every = sizes.select("cohort_week", F.explode(weeks).alias("weeks_later"), "cohort_size")
    return every.join(counts, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_size", F.coalesce("listeners", F.lit(0)).alias("listeners"))
