"""The hourly star schema: the variant loaded once an hour by the scheduled pipeline.

It differs from the warehouse star on purpose:

* staging keeps lower-case names, stores durations, coordinates, lengths and
  registrations as ``decimal(18,0)`` with the fraction dropped toward zero, and turns
  the blank user id of logged-out visitors into NULL;
* a play matches a catalogue row on title, artist name *and* whole-second duration;
* the fact key is an MD5 of session id and start second, shared by plays in one
  session-second;
* users come from plays only, and the time table has one row per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.casts import cast_field, text_to_int, truncate_to_whole
from cadence.functions.keys import hash_play_id
from cadence.functions.time import calendar_parts, epoch_ms_to_timestamp
from cadence.operators.filters import filter_song_plays


def staging_events(raw_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw log events in the hourly staging form (one row per log line), with the columns of ``keep`` as they are."""
    c = F.col
    return raw_events.select(
        c("artist"), c("auth"), c("firstName").alias("firstname"), c("gender"),
        cast_field(raw_events, "itemInSession", "int", "iteminsession").alias("iteminsession"),
        c("lastName").alias("lastname"),
        truncate_to_whole(c("length"), "length").alias("length"),
        c("level"), c("location"), c("method"), c("page"),
        truncate_to_whole(c("registration"), "registration").alias("registration"),
        cast_field(raw_events, "sessionId", "int", "sessionid").alias("sessionid"),
        c("song"),
        cast_field(raw_events, "status", "int", "status").alias("status"),
        cast_field(raw_events, "ts", "bigint", "ts").alias("ts"),
        c("userAgent").alias("useragent"),
        text_to_int(c("userId").cast("string"), "userid").alias("userid"),
        *keep,
    )


def staging_songs(raw_songs: DataFrame) -> DataFrame:
    """Raw song records in the hourly staging form."""
    c = F.col
    return raw_songs.select(
        cast_field(raw_songs, "num_songs", "int", "num_songs").alias("num_songs"),
        c("artist_id"), c("artist_name"),
        truncate_to_whole(c("artist_latitude"), "artist_latitude").alias("artist_latitude"),
        truncate_to_whole(c("artist_longitude"), "artist_longitude").alias("artist_longitude"),
        c("artist_location"), c("song_id"), c("title"),
        truncate_to_whole(c("duration"), "duration").alias("duration"),
        cast_field(raw_songs, "year", "int", "year").alias("year"),
    )


def songplays(events: DataFrame, songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows: each play left-joined to every catalogue row with equal title, artist
    name and whole-second duration, keyed by an MD5 play id.  ``keep`` names more columns of the events."""
    plays = filter_song_plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), "userid", "level", "song", "artist",
        "length", "sessionid", "location", "useragent", *keep)
    catalogue = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"), "song_id", "artist_id")
    joined = plays.join(
        catalogue,
        (plays["song"] == catalogue["_title"]) & (plays["artist"] == catalogue["_artist_name"])
        & (plays["length"] == catalogue["_duration"]),
        "left")
    return joined.select(
        hash_play_id("sessionid", "start_time").alias("playid"), "start_time", "userid", "level",
        F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"), "sessionid",
        "location", F.col("useragent").alias("user_agent"), *keep)


def users(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct user attribute rows of song plays, for each value of the columns in ``keep``."""
    return filter_song_plays(events).select(
        "userid", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"),
        "gender", "level", *keep).distinct()


def songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song rows with whole-second durations."""
    return staged_songs.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
        "year", "duration").distinct()


def artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist rows with whole-degree coordinates."""
    return staged_songs.select(
        F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude")).distinct()


def time(fact: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calendar parts of every fact row (no de-duplication); month and weekday as text."""
    parts = calendar_parts("start_time")
    return fact.select(
        "start_time", parts["hour"].alias("hour"), parts["day"].alias("day"),
        parts["week"].alias("week"), parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"), parts["weekday"].cast("string").alias("weekday"), *keep)
