"""The warehouse star schema: staging forms, one fact table and four dimensions.

Semantics kept on purpose:

* dimensions are whole-row ``DISTINCT`` (a user seen at two levels has two rows, an
  artist id listed under two names has two rows); keys are not enforced;
* a play matches every catalogue row with the same title and artist name, so a
  play can repeat, and an unmatched play keeps NULL song and artist ids;
* the time dimension covers every event second in the logs, not just plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.casts import cast_field, conform
from cadence.functions.keys import identity_key
from cadence.functions.time import calendar_parts, epoch_ms_to_timestamp
from cadence.operators.filters import filter_song_plays


def staging_events(raw_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw log events in the warehouse staging form: one row per log line, snake_case
    names, text unchanged, and a failure on any value that does not fit its type.
    Columns named in ``keep`` (such as the source file) are carried along at the end."""
    c = F.col

    def typed(name: str, dtype: str, label: str):
        return cast_field(raw_events, name, dtype, label).alias(label)

    return raw_events.select(
        c("artist"), c("auth"),
        c("firstName").alias("first_name"), c("gender"),
        typed("itemInSession", "int", "item_in_session"),
        c("lastName").alias("last_name"),
        typed("length", "double", "length"),
        c("level"), c("location"), c("method"), c("page"),
        typed("registration", "bigint", "registration"),
        typed("sessionId", "int", "session_id"),
        c("song"),
        typed("status", "int", "status"),
        typed("ts", "bigint", "ts"),
        c("userAgent").alias("user_agent"),
        typed("userId", "string", "user_id"),
        *[c(k) for k in keep],
    )


def staging_songs(raw_songs: DataFrame) -> DataFrame:
    """Raw song records in the warehouse staging form (all ten columns, typed)."""
    return conform(raw_songs, schemas.STAGING_SONGS, "staging_songs")


def songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows: every play left-joined to every catalogue row with the same title and
    artist name, with a unique ``songplay_id`` and ``start_time`` in whole seconds.

    The filter on page runs before the join.  The catalogue side is projected to four
    columns; adaptive execution broadcasts it when its measured size is small and
    otherwise sort-merge joins, splitting a hot song's partition if it is skewed.
    """
    plays = filter_song_plays(events).select(
        "ts", "user_id", "level", "song", "artist", "session_id", "location", "user_agent")
    catalogue = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
        "song_id", "artist_id")
    joined = plays.join(
        catalogue,
        (plays["song"] == catalogue["_title"]) & (plays["artist"] == catalogue["_artist_name"]),
        "left")
    facts = joined.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")
    return identity_key(facts, "songplay_id")


def songplay_counts(events: DataFrame, songs: DataFrame, *by: str) -> DataFrame:
    """Number of fact rows (``plays``) per ``song_id``, ``artist_id`` and calendar parts of the start time.

    Plays are counted per title and artist name before the join, which so takes one row per
    song and period instead of one per play.
    """
    parts = calendar_parts("start_time")
    counted = (filter_song_plays(events).select("song", "artist", epoch_ms_to_timestamp("ts").alias("start_time"))
               .groupBy("song", "artist", *[parts[p].alias(p) for p in by]).agg(F.count(F.lit(1)).alias("plays")))
    catalogue = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id")
    return counted.join(catalogue, ["song", "artist"], "left").select("song_id", "artist_id", *by, "plays")


def users(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) over all events."""
    return events.select("user_id", "first_name", "last_name", "gender", "level").distinct()


def songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of the catalogue."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist attribute rows of the catalogue."""
    return staged_songs.select(
        F.col("artist_id"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time(events: DataFrame) -> DataFrame:
    """Calendar parts of every distinct event second of all events."""
    seconds = events.select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return seconds.select("start_time", *[parts[k].alias(k) for k in
                                          ("hour", "day", "week", "month", "year", "weekday")])
