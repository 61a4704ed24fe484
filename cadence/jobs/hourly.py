"""Hourly star schema jobs and quality checks over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.jobs.common import materialize, scratch_database, tables
from cadence.operators.quality import check_no_nulls, check_row_counts, constraint_violations
from cadence.plans import hourly, pipelines
from cadence.sinks.tables import create_table, load_fact, stage_replace


def _staged(spark: SparkSession, data_dir: str):
    log_events, song_catalog = tables(spark, data_dir, "log_events", "song_catalog")
    return hourly.staging_events(log_events), hourly.staging_songs(song_catalog)


def _stage_table(spark: SparkSession, df: DataFrame, name: str, schema) -> DataFrame:
    database, _ = scratch_database(spark, f"hourly_{name}")
    table = f"{database}.{name}"
    create_table(spark, table, schema)
    stage_replace(spark, table, df)
    return spark.table(table)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every log row into a fresh hourly staging table and return the table."""
    events, _ = _staged(spark, data_dir)
    return _stage_table(spark, events, "staging_events", schemas.HOURLY_STAGING_EVENTS)


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every catalogue row into a fresh hourly song staging table and return it."""
    _, songs = _staged(spark, data_dir)
    return _stage_table(spark, songs, "staging_songs", schemas.HOURLY_STAGING_SONGS)


def songplays_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hourly fact rows to an empty fact table and return the table."""
    events, songs = _staged(spark, data_dir)
    database, _ = scratch_database(spark, "hourly_songplays")
    table = f"{database}.songplays"
    create_table(spark, table, schemas.HOURLY_SONGPLAYS)
    load_fact(spark, hourly.songplays(events, songs), table)
    return spark.table(table)


def users_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly user dimension (song plays only) and return it."""
    events, _ = _staged(spark, data_dir)
    return materialize(spark, hourly.users(events), "users")


def songs_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly song dimension (whole-second durations) and return it."""
    _, songs = _staged(spark, data_dir)
    return materialize(spark, hourly.songs(songs), "songs")


def artists_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly artist dimension (whole-degree coordinates) and return it."""
    _, songs = _staged(spark, data_dir)
    return materialize(spark, hourly.artists(songs), "artists")


def time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows of the fact table after one load into an empty fact table."""
    return materialize(spark, hourly.time(songplays_rows(spark, data_dir)), "time")


def _loaded_star(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, DataFrame]]:
    """Run one hourly load (without its own checks) into fresh tables."""
    log_events, song_catalog = tables(spark, data_dir, "log_events", "song_catalog")
    database, folder = scratch_database(spark, "hourly_star")
    pipelines.hourly_load(spark, log_events, song_catalog, database, checks=None)
    names = ["songplays", "users", "songs", "artists", "time"]
    return database, {n: spark.table(f"`{database}`.`{n}`") for n in names}


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipeline's four original tests on a freshly loaded hourly star, all reported.

    The job form (``pipelines.run_quality_tests`` with ``fail_fast=True``) stops at the
    first failure; this report runs every test so each expected/actual pair is visible.
    """
    database, _ = _loaded_star(spark, data_dir)
    return pipelines.run_quality_tests(spark, database, fail_fast=False)


def _star_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five hourly star tables as lazily computed frames (one load's contents)."""
    events, songs = _staged(spark, data_dir)
    fact = hourly.songplays(events, songs)
    return {"songplays": fact, "users": hourly.users(events), "songs": hourly.songs(songs),
            "artists": hourly.artists(songs), "time": hourly.time(fact)}


def null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of songplays.sessionid and users.level; fails when any is above 0."""
    star = _star_frames(spark, data_dir)
    return check_no_nulls(star, {"songplays": ["sessionid"], "users": ["level"]})


def row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the artist and song dimensions; fails when either is empty."""
    _, songs = _staged(spark, data_dir)
    return check_row_counts({"artists": hourly.artists(songs), "songs": hourly.songs(songs)})


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the hourly star's declared constraints; reports without failing.

    The fact is joined and stored once; each rule then reads the columns it needs.
    """
    star = _star_frames(spark, data_dir)
    fact = materialize(spark, star["songplays"], "songplays")
    return constraint_violations(star | {"songplays": fact, "time": hourly.time(fact)}, pipelines.HOURLY_CONSTRAINTS)


# Hourly star in SQL over the raw tables.  Truncation toward zero is trunc(); DuckDB's
# CAST(double AS DECIMAL) would round instead.
HOURLY_STAGING_SQL = """
WITH ev AS (
  SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
         lastName AS lastname, CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
         CAST(trunc(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionid,
         song, CAST(status AS INTEGER) AS status, ts, userAgent AS useragent,
         CAST(NULLIF(userId, '') AS INTEGER) AS userid
  FROM log_events),
so AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_name,
         CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
         CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude, artist_location, song_id, title,
         CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
  FROM song_catalog),
fact AS (
  SELECT md5(CAST(e.sessionid AS VARCHAR) || strftime(make_timestamp((e.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS playid,
         make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userid, e.level, s.song_id AS songid,
         s.artist_id AS artistid, e.sessionid, e.location, e.useragent AS user_agent
  FROM ev e LEFT JOIN so s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
  WHERE e.page = 'NextSong')
"""

HOURLY_STAGE_EVENTS_SQL = HOURLY_STAGING_SQL + "SELECT * FROM ev"
HOURLY_STAGE_SONGS_SQL = HOURLY_STAGING_SQL + "SELECT * FROM so"
HOURLY_SONGPLAYS_SQL = HOURLY_STAGING_SQL + "SELECT * FROM fact"
HOURLY_USERS_SQL = HOURLY_STAGING_SQL + """
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level FROM ev WHERE page = 'NextSong'
"""
HOURLY_SONGS_SQL = HOURLY_STAGING_SQL + """
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration FROM so
"""
HOURLY_ARTISTS_SQL = HOURLY_STAGING_SQL + """
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM so
"""
HOURLY_TIME_SQL = HOURLY_STAGING_SQL + """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(dayofmonth(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM fact
"""
QUALITY_CHECKS_SQL = HOURLY_STAGING_SQL + """
SELECT check_name, expected, actual, actual = expected AS passed FROM (
  SELECT 'songplays_null_sessionid' AS check_name, 0::BIGINT AS expected,
         (SELECT COUNT(*) FROM fact WHERE sessionid IS NULL) AS actual
  UNION ALL SELECT 'users_null_level', 0, (SELECT COUNT(*) FROM (
         SELECT DISTINCT userid, firstname, lastname, gender, level FROM ev WHERE page = 'NextSong') WHERE level IS NULL)
  UNION ALL SELECT 'artists_rows', 0, (SELECT COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name,
         artist_location, artist_latitude, artist_longitude FROM so))
  UNION ALL SELECT 'songs_rows', 0, (SELECT COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM so))
)
"""
NULL_CHECKS_SQL = HOURLY_STAGING_SQL + """
SELECT 'songplays' AS table_name, 'sessionid' AS column_name, COUNT(*) FILTER (WHERE sessionid IS NULL) AS null_count FROM fact
UNION ALL
SELECT 'users', 'level', COUNT(*) FILTER (WHERE level IS NULL)
FROM (SELECT DISTINCT userid, firstname, lastname, gender, level FROM ev WHERE page = 'NextSong')
"""
ROW_COUNT_CHECKS_SQL = HOURLY_STAGING_SQL + """
SELECT table_name, row_count, row_count > 0 AS passed FROM (
  SELECT 'artists' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
         artist_latitude, artist_longitude FROM so)) AS row_count
  UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM so)))
"""
