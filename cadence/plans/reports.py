"""Analytics over the warehouse star and the event logs.

The star reports take plays already counted per song and period (see
``warehouse.songplay_counts``), join those counts to the dimensions and sum them up.  A key with
``n`` plays matching ``m`` dimension rows contributes ``n * m``, as joining every play would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import epoch_ms_to_date
from cadence.operators.filters import filter_song_plays
from cadence.operators.ordering import top_k


def top_songs(counts: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played (song_title, artist_name) pairs over the star schema.

    Unmatched plays drop out of the inner joins; an artist id with several name rows
    credits each play to every name.  Ties go to the smaller title, then name.
    """
    joined = (counts.join(songs.select("song_id", F.col("title").alias("song_title")), "song_id")
              .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id"))
    counted = joined.groupBy("song_title", "artist_name").agg(F.sum("plays").alias("play_count"))
    return top_k(counted, "play_count", k, ["song_title", "artist_name"])


def top_artists(counts: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played artist names; ids sharing a name pool, ties by name."""
    joined = counts.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    counted = joined.groupBy("artist_name").agg(F.sum("plays").alias("play_count"))
    return top_k(counted, "play_count", k, ["artist_name"])


def users_by_level(users: DataFrame) -> DataFrame:
    """Distinct user ids per level; a user at both levels counts under both."""
    return users.groupBy("level").agg(F.count_distinct("user_id").alias("user_count"))


def avg_duration_by_month(counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Mean duration of the matched songs of all plays per calendar month, years pooled,
    each play weighted once per matching song row that has a duration."""
    durations = songs.where("duration is not null").groupBy("song_id").agg(
        F.sum("duration").alias("_seconds"), F.count(F.lit(1)).alias("_rows"))
    return (counts.where("month is not null").join(durations, "song_id").groupBy("month")
            .agg((F.sum(F.col("plays") * F.col("_seconds")) / F.sum(F.col("plays") * F.col("_rows"))).alias("average_duration"))
            .orderBy("month"))


def plays_by_weekday(counts: DataFrame) -> DataFrame:
    """Fact rows per weekday (Sunday 0), unmatched plays included."""
    return counts.where("weekday is not null").groupBy("weekday").agg(F.sum("plays").alias("play_count")).orderBy("weekday")


def plays_by_hour(counts: DataFrame) -> DataFrame:
    """Fact rows per UTC hour of day."""
    return counts.groupBy("hour").agg(F.sum("plays").alias("play_count")).orderBy("hour")


def daily_active_users(log_events: DataFrame) -> DataFrame:
    """Per UTC day with a play: distinct non-empty user ids playing, and all play rows."""
    plays = filter_song_plays(log_events)
    return (plays.groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("active_users"),
                 F.count(F.lit(1)).alias("plays"))
            .orderBy("day"))


def level_change_users(log_events: DataFrame) -> DataFrame:
    """Users with plays at both the free and the paid level, with their play counts at each."""
    plays = filter_song_plays(log_events).where(F.col("userId") != "")
    per_user = plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.count_if(F.col("level") == "free").alias("free_plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"))
    return per_user.where((F.col("free_plays") > 0) & (F.col("paid_plays") > 0))


def unmatched_plays(log_events: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Played (song, artist) pairs that no catalogue row matches exactly, with play counts.

    Plays are first counted per pair (partial aggregation), so the anti join compares
    distinct pairs with distinct catalogue pairs rather than every play.
    """
    per_pair = filter_song_plays(log_events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    catalogue = song_catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    missing = per_pair.join(
        catalogue,
        (per_pair["song"] == catalogue["song"]) & (per_pair["artist"] == catalogue["artist"]),
        "left_anti")
    return missing.select("song", "artist", "plays")
