"""Query-shaped lookup tables built from the daily event CSV files.

Each table answers one lookup and holds one row per key.  When several lines share
a key, the line from the latest file wins (a later file is a later write); among
lines of the same file, the greatest text wins, so the result does not depend on
file listing order or partitioning.

Winners are picked with ``max(struct(file_name, ...))`` per key: a partial
aggregate that reduces every key map-side before the shuffle, so a key holding a
large share of the lines never gathers them all in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.casts import blank_to_null, text_to_epoch_long, text_to_float, text_to_int
from cadence.operators.filters import filter_nonempty
from cadence.operators.ordering import ordered_key_slice
from cadence.schemas import CONSOLIDATED_COLUMNS


def consolidate_events(raw: DataFrame) -> DataFrame:
    """Lines with an artist, reduced to the eleven lookup columns, text unchanged."""
    return filter_nonempty(raw, "artist").select(*CONSOLIDATED_COLUMNS)


def event_text_cast(raw: DataFrame) -> DataFrame:
    """All-text event lines typed: integer ids, 32-bit float lengths, epoch values parsed
    from decimal or scientific text, and blanks as NULL."""
    c = F.col
    return raw.select(
        blank_to_null(c("artist")).alias("artist"),
        blank_to_null(c("song")).alias("song_title"),
        text_to_int(c("sessionId"), "session_id").alias("session_id"),
        text_to_int(c("itemInSession"), "item_in_session").alias("item_in_session"),
        text_to_int(c("userId"), "user_id").alias("user_id"),
        blank_to_null(c("firstName")).alias("first_name"),
        blank_to_null(c("lastName")).alias("last_name"),
        blank_to_null(c("gender")).alias("gender"),
        blank_to_null(c("level")).alias("level"),
        blank_to_null(c("location")).alias("location"),
        blank_to_null(c("page")).alias("page"),
        text_to_int(c("status"), "status").alias("status"),
        text_to_float(c("length"), "song_length").alias("song_length"),
        text_to_epoch_long(c("ts"), "ts").alias("ts"),
        text_to_epoch_long(c("registration"), "registration").alias("registration"),
        blank_to_null(c("file_name")).alias("file_name"),
    )


def _all_not_null(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _plays(raw: DataFrame) -> DataFrame:
    return filter_nonempty(raw, "artist")


def session_item_table(raw: DataFrame) -> DataFrame:
    """``(session_id, item_in_session) -> artist, song_title, song_length``."""
    lines = _plays(raw).select(
        text_to_int("sessionId", "session_id").alias("session_id"),
        text_to_int("itemInSession", "item_in_session").alias("item_in_session"),
        "file_name", "song", "artist", "length")
    picked = (lines.where(_all_not_null(["session_id", "item_in_session"]))
              .groupBy("session_id", "item_in_session")
              .agg(F.max(F.struct("file_name", "song", "artist", "length")).alias("w")))
    return picked.select("session_id", "item_in_session", F.col("w.artist").alias("artist"),
                         F.col("w.song").alias("song_title"),
                         text_to_float(F.col("w.length"), "song_length").alias("song_length"))


def user_session_table(raw: DataFrame) -> DataFrame:
    """``((user_id, session_id), item_in_session) -> artist, song_title, user names``."""
    lines = _plays(raw).select(
        text_to_int("userId", "user_id").alias("user_id"),
        text_to_int("sessionId", "session_id").alias("session_id"),
        text_to_int("itemInSession", "item_in_session").alias("item_in_session"),
        "file_name", "song", "artist", "firstName", "lastName")
    picked = (lines.where(_all_not_null(["user_id", "session_id", "item_in_session"]))
              .groupBy("user_id", "session_id", "item_in_session")
              .agg(F.max(F.struct("file_name", "song", "artist", "firstName", "lastName")).alias("w")))
    return picked.select("user_id", "session_id", "item_in_session", F.col("w.artist").alias("artist"),
                         F.col("w.song").alias("song_title"), F.col("w.firstName").alias("user_first_name"),
                         F.col("w.lastName").alias("user_last_name"))


def song_user_lines(raw: DataFrame) -> DataFrame:
    """Play lines typed for the song-user table: ``song_title, user_id, file_name`` and names."""
    return (_plays(raw).select(
        F.col("song").alias("song_title"), text_to_int("userId", "user_id").alias("user_id"),
        "file_name", "firstName", "lastName").where(F.col("user_id").isNotNull()))


def _song_user_winners(lines: DataFrame) -> DataFrame:
    picked = (lines.groupBy("song_title", "user_id")
              .agg(F.max(F.struct("file_name", "firstName", "lastName")).alias("w")))
    return picked.select("song_title", "user_id", F.col("w.firstName").alias("user_first_name"),
                         F.col("w.lastName").alias("user_last_name"))


def song_user_table(raw: DataFrame) -> DataFrame:
    """``(song_title, user_id) -> user names``; repeat listens collapse to one row."""
    return _song_user_winners(song_user_lines(raw))


def lookup_session_item(table: DataFrame, session_id: int | None = None,
                        item_in_session: int | None = None) -> DataFrame:
    """``artist, song_title, song_length`` of one session position (at most one row).

    Without arguments the smallest session and its smallest item are looked up; the
    defaults are found with small aggregates joined back, not with a driver round trip.
    """
    if session_id is None:
        first_session = table.agg(F.min("session_id").alias("_s"))
        table_s = table.join(first_session, table["session_id"] == first_session["_s"], "left_semi")
    else:
        table_s = table.where(F.col("session_id") == F.lit(session_id))
    if item_in_session is None:
        first_item = table_s.agg(F.min("item_in_session").alias("_i"))
        row = table_s.join(first_item, table_s["item_in_session"] == first_item["_i"], "left_semi")
    else:
        row = table_s.where(F.col("item_in_session") == F.lit(item_in_session))
    return row.select("artist", "song_title", "song_length")


def lookup_session_playlist(table: DataFrame, user_id: int = 5001, session_id: int | None = None) -> DataFrame:
    """One user's songs in one session, in play order.  Without a session, the user's
    session with the most rows (smallest id on ties) is listed."""
    mine = table.where(F.col("user_id") == F.lit(user_id))
    if session_id is None:
        busiest = (mine.groupBy("session_id").count()
                   .orderBy(F.col("count").desc(), F.col("session_id").asc()).limit(1)
                   .select(F.col("session_id").alias("_s")))
        mine = mine.join(busiest, mine["session_id"] == busiest["_s"], "left_semi")
        return (mine.orderBy("item_in_session")
                .select("item_in_session", "artist", "song_title", "user_first_name", "user_last_name"))
    return ordered_key_slice(table, {"user_id": user_id, "session_id": session_id}, ["item_in_session"],
                             ["item_in_session", "artist", "song_title", "user_first_name", "user_last_name"])


def lookup_song_listeners(table: DataFrame, song_title: str | None = None) -> DataFrame:
    """Every user who listened to one title, ordered by user id.  Without a title, the
    title with the most listeners (smallest on ties) is listed."""
    if song_title is None:
        top = (table.groupBy("song_title").count()
               .orderBy(F.col("count").desc(), F.col("song_title").asc()).limit(1)
               .select(F.col("song_title").alias("_t")))
        rows = table.join(top, table["song_title"] == top["_t"], "left_semi")
        return rows.orderBy("user_id").select("user_id", "user_first_name", "user_last_name")
    return ordered_key_slice(table, {"song_title": song_title}, ["user_id"],
                             ["user_id", "user_first_name", "user_last_name"])

