"""Warehouse star schema and report jobs over a folder of Parquet tables.

Each ``*_SQL`` constant states the same result in plain SQL over the raw tables
(``log_events``, ``song_catalog``); the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.jobs.common import materialize, scratch_database, tables
from cadence.plans import reports, warehouse
from cadence.sinks.tables import create_table, stage_replace


def _star(spark: SparkSession, data_dir: str):
    log_events, song_catalog = tables(spark, data_dir, "log_events", "song_catalog")
    events = warehouse.staging_events(log_events)
    songs = warehouse.staging_songs(song_catalog)
    return events, songs


def _staged(spark: SparkSession, df: DataFrame, name: str, schema) -> DataFrame:
    database, _ = scratch_database(spark, name)
    table = f"{database}.{name}"
    create_table(spark, table, schema)
    stage_replace(spark, table, df)
    return spark.table(table)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every log row into a fresh warehouse staging table and return the table."""
    events, _ = _star(spark, data_dir)
    return _staged(spark, events, "staging_events", schemas.STAGING_EVENTS)


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every catalogue row into a fresh warehouse song staging table and return it."""
    _, songs = _star(spark, data_dir)
    return _staged(spark, songs, "staging_songs", schemas.STAGING_SONGS)


def songplays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse fact table and return it."""
    events, songs = _star(spark, data_dir)
    return materialize(spark, warehouse.songplays(events, songs), "songplays")


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse user dimension (all events) and return it."""
    events, _ = _star(spark, data_dir)
    return materialize(spark, warehouse.users(events), "users")


def songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse song dimension and return it."""
    _, songs = _star(spark, data_dir)
    return materialize(spark, warehouse.songs(songs), "songs")


def artists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse artist dimension and return it."""
    _, songs = _star(spark, data_dir)
    return materialize(spark, warehouse.artists(songs), "artists")


def time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse time dimension (every distinct event second) and return it."""
    events, _ = _star(spark, data_dir)
    return materialize(spark, warehouse.time(events), "time")


def top_songs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played songs with their artist names."""
    events, songs = _star(spark, data_dir)
    return reports.top_songs(warehouse.songplay_counts(events, songs), warehouse.songs(songs),
                             warehouse.artists(songs))


def top_artists_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played artist names."""
    events, songs = _star(spark, data_dir)
    return reports.top_artists(warehouse.songplay_counts(events, songs), warehouse.artists(songs))


def users_by_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per subscription level."""
    events, _ = _star(spark, data_dir)
    return reports.users_by_level(warehouse.users(events))


def avg_duration_by_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration of matched played songs per calendar month, years pooled."""
    events, songs = _star(spark, data_dir)
    return reports.avg_duration_by_month(warehouse.songplay_counts(events, songs, "month"), warehouse.songs(songs))


def plays_by_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per weekday (Sunday 0), unmatched plays included."""
    events, songs = _star(spark, data_dir)
    return reports.plays_by_weekday(warehouse.songplay_counts(events, songs, "weekday"))


def plays_by_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per UTC hour of day."""
    events, songs = _star(spark, data_dir)
    return reports.plays_by_hour(warehouse.songplay_counts(events, songs, "hour"))


def daily_active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners and plays per UTC day."""
    (log_events,) = tables(spark, data_dir, "log_events")
    return reports.daily_active_users(log_events)


def level_change_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with plays at both the free and the paid level."""
    (log_events,) = tables(spark, data_dir, "log_events")
    return reports.level_change_users(log_events)


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (song, artist) pairs that no catalogue record matches, with play counts."""
    log_events, song_catalog = tables(spark, data_dir, "log_events", "song_catalog")
    return reports.unmatched_plays(log_events, song_catalog)


# The warehouse star in SQL over the raw tables: fact rows keep only the columns the
# reports need; dimensions are whole-row DISTINCT.
STAR_SQL = """
WITH plays AS (SELECT * FROM log_events WHERE page = 'NextSong'),
fact AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, s.song_id, s.artist_id
  FROM plays p LEFT JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
            artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog),
seconds AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM log_events),
time AS (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(dayofmonth(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM seconds)
"""

STAGE_EVENTS_SQL = """
SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, length, level, location, method, page,
       CAST(trunc(registration) AS BIGINT) AS registration, CAST(sessionId AS INTEGER) AS session_id,
       song, CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent, userId AS user_id
FROM log_events
"""

STAGE_SONGS_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude, artist_longitude,
       artist_location, artist_name, song_id, title, duration, CAST(year AS INTEGER) AS year
FROM song_catalog
"""

WAREHOUSE_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_events
"""

WAREHOUSE_SONGS_SQL = STAR_SQL + "SELECT * FROM songs"
WAREHOUSE_ARTISTS_SQL = STAR_SQL + "SELECT * FROM artists"
WAREHOUSE_TIME_SQL = STAR_SQL + "SELECT * FROM time"

USERS_BY_LEVEL_SQL = """
SELECT level, COUNT(DISTINCT userId) AS user_count
FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM log_events) GROUP BY level
"""

PLAYS_BY_HOUR_SQL = STAR_SQL + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS play_count FROM fact GROUP BY 1 ORDER BY 1
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users, COUNT(*) AS plays
FROM log_events WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""

LEVEL_CHANGE_USERS_SQL = """
SELECT userId AS user_id, COUNT(*) FILTER (WHERE level = 'free') AS free_plays,
       COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM log_events WHERE page = 'NextSong' AND userId <> ''
GROUP BY userId HAVING free_plays > 0 AND paid_plays > 0
"""

UNMATCHED_PLAYS_SQL = """
SELECT p.song, p.artist, COUNT(*) AS plays
FROM log_events p
WHERE p.page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY p.song, p.artist
"""
