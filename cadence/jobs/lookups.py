"""Keyed lookup-table jobs over the event CSV rows table (``event_csv_rows``).

Keyed tables are written clustered by their partition key and sorted by their
clustering key, then read back; lookups run against the stored tables, where the
key filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import table
from cadence.plans import lookups
from cadence.session import work_dir
from cadence.sinks.keyed import KeyedTable
from cadence.sinks.tables import write_clustered

# Partition key and clustering key of each lookup table, and whether one key can have very many rows.
LAYOUT = {
    "artist_songs": (["session_id"], ["item_in_session"], False),
    "artist_songs_users": (["user_id", "session_id"], ["item_in_session"], False),
    "user_songs": (["song_title"], ["user_id"], True),
}


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "event_csv_rows")


def store_keyed(spark: SparkSession, df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a lookup table with its clustering layout and return the stored table."""
    path = f"{folder or work_dir(spark, 'lookups')}/{name}"
    write_clustered(df, path, *LAYOUT[name])
    return spark.read.parquet(path)


def event_text_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-text event CSV rows with typed ids, lengths and epoch values."""
    return lookups.event_text_cast(_raw(spark, data_dir))


def session_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the (session, item) lookup table clustered by session and return it."""
    return store_keyed(spark, lookups.session_item_table(_raw(spark, data_dir)), "artist_songs")


def user_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ((user, session), item) lookup table clustered by user and session."""
    return store_keyed(spark, lookups.user_session_table(_raw(spark, data_dir)), "artist_songs_users")


def song_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the (song title, user) lookup table clustered by title and return it."""
    return store_keyed(spark, lookups.song_user_table(_raw(spark, data_dir)), "user_songs")


def clustered_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-item table stored grouped by session and sorted by item."""
    return session_item_table(spark, data_dir)


def lookup_session_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song at the first position of the smallest session."""
    return lookups.lookup_session_item(session_item_table(spark, data_dir))


def lookup_session_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest session of user 5001, in play order."""
    return lookups.lookup_session_playlist(user_session_table(spark, data_dir))


def lookup_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener of the title with the most listeners."""
    return lookups.lookup_song_listeners(song_user_table(spark, data_dir))


def lookup_upsert_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the song-user table of every file but the latest, then merge the latest file's lines into it by key.

    Only the slices of the titles played that day are written again.
    """
    raw = _raw(spark, data_dir)
    latest = raw.agg(F.max("file_name")).first()[0]
    table = KeyedTable(f"{work_dir(spark, 'upsert')}/user_songs", ("song_title",), ("user_id",))
    table.store(lookups.song_user_table(raw.where(F.col("file_name") < latest)))
    table.merge(lookups.song_user_table(raw.where(F.col("file_name") == latest)))
    return table.read(spark)


EVENT_TEXT_CAST_SQL = """
SELECT NULLIF(artist, '') AS artist, NULLIF(song, '') AS song_title,
       CAST(NULLIF(sessionId, '') AS INTEGER) AS session_id,
       CAST(NULLIF(itemInSession, '') AS INTEGER) AS item_in_session,
       CAST(NULLIF(userId, '') AS INTEGER) AS user_id, NULLIF(firstName, '') AS first_name,
       NULLIF(lastName, '') AS last_name, NULLIF(gender, '') AS gender, NULLIF(level, '') AS level,
       NULLIF(location, '') AS location, NULLIF(page, '') AS page, CAST(NULLIF(status, '') AS INTEGER) AS status,
       CAST(NULLIF(length, '') AS FLOAT) AS song_length,
       CAST(CAST(NULLIF(ts, '') AS DOUBLE) AS BIGINT) AS ts,
       CAST(CAST(NULLIF(registration, '') AS DOUBLE) AS BIGINT) AS registration,
       NULLIF(file_name, '') AS file_name
FROM event_csv_rows
"""

SESSION_ITEM_TABLE_SQL = """
SELECT session_id, item_in_session, artist, song AS song_title, CAST(NULLIF(length, '') AS FLOAT) AS song_length
FROM (SELECT CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
             artist, song, length,
             row_number() OVER (PARTITION BY CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)
                                ORDER BY file_name DESC, song DESC, artist DESC, length DESC) AS rn
      FROM event_csv_rows WHERE artist <> '' AND sessionId <> '' AND itemInSession <> '')
WHERE rn = 1
"""

USER_SESSION_TABLE_SQL = """
SELECT user_id, session_id, item_in_session, artist, song AS song_title,
       firstName AS user_first_name, lastName AS user_last_name
FROM (SELECT CAST(userId AS INTEGER) AS user_id, CAST(sessionId AS INTEGER) AS session_id,
             CAST(itemInSession AS INTEGER) AS item_in_session, artist, song, firstName, lastName,
             row_number() OVER (PARTITION BY CAST(userId AS INTEGER), CAST(sessionId AS INTEGER),
                                CAST(itemInSession AS INTEGER)
                                ORDER BY file_name DESC, song DESC, artist DESC, firstName DESC, lastName DESC) AS rn
      FROM event_csv_rows WHERE artist <> '' AND userId <> '' AND sessionId <> '' AND itemInSession <> '')
WHERE rn = 1
"""

SONG_USER_TABLE_SQL = """
SELECT song_title, user_id, firstName AS user_first_name, lastName AS user_last_name
FROM (SELECT song AS song_title, CAST(userId AS INTEGER) AS user_id, firstName, lastName,
             row_number() OVER (PARTITION BY song, CAST(userId AS INTEGER)
                                ORDER BY file_name DESC, firstName DESC, lastName DESC) AS rn
      FROM event_csv_rows WHERE artist <> '' AND userId <> '')
WHERE rn = 1
"""

CLUSTERED_TABLE_WRITE_SQL = SESSION_ITEM_TABLE_SQL
LOOKUP_UPSERT_DAY_SQL = SONG_USER_TABLE_SQL

LOOKUP_SESSION_ITEM_SQL = f"""
WITH t AS ({SESSION_ITEM_TABLE_SQL}),
s AS (SELECT MIN(session_id) AS s FROM t),
i AS (SELECT MIN(item_in_session) AS i FROM t WHERE session_id = (SELECT s FROM s))
SELECT artist, song_title, song_length FROM t
WHERE session_id = (SELECT s FROM s) AND item_in_session = (SELECT i FROM i)
"""

LOOKUP_SESSION_PLAYLIST_SQL = f"""
WITH t AS ({USER_SESSION_TABLE_SQL}),
s AS (SELECT session_id FROM t WHERE user_id = 5001 GROUP BY session_id
      ORDER BY COUNT(*) DESC, session_id ASC LIMIT 1)
SELECT item_in_session, artist, song_title, user_first_name, user_last_name FROM t
WHERE user_id = 5001 AND session_id = (SELECT session_id FROM s) ORDER BY item_in_session
"""

LOOKUP_SONG_LISTENERS_SQL = f"""
WITH t AS ({SONG_USER_TABLE_SQL}),
s AS (SELECT song_title FROM t GROUP BY song_title ORDER BY COUNT(*) DESC, song_title ASC LIMIT 1)
SELECT user_id, user_first_name, user_last_name FROM t
WHERE song_title = (SELECT song_title FROM s) ORDER BY user_id
"""
