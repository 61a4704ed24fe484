"""Bike-share, audit, subscription and estimate jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.common import scratch_database, table, tables
from cadence.plans import approx, audits, bikeshare, listening, recommendations, subscriptions
from cadence.sinks.tables import create_table_as

NEW_YEAR_2026_MS = 1_767_225_600_000


def station_traffic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station traffic result and store it as a new table."""
    trips = table(spark, data_dir, "bike_trips")
    database, _ = scratch_database(spark, "bikeshare")
    return create_table_as(spark, f"{database}.station_traffic", bikeshare.station_traffic(trips))


def station_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose trips show more than one station name."""
    return bikeshare.station_name_changes(table(spark, data_dir, "bike_trips"))


def trip_duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose recorded duration differs from end minus start."""
    return bikeshare.trip_duration_mismatch(table(spark, data_dir, "bike_trips"))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile trip duration per departure station."""
    return bikeshare.trip_duration_quantiles(table(spark, data_dir, "bike_trips"))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary flow rank of every station over the trip graph."""
    trips, stations = tables(spark, data_dir, "bike_trips", "bike_stations")
    return bikeshare.station_flow_rank(trips, stations)


def station_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and clock hour."""
    return bikeshare.station_hourly_balance(table(spark, data_dir, "bike_trips"))


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue artist ids that carry more than one artist name."""
    return audits.artist_name_conflicts(table(spark, data_dir, "song_catalog"))


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily log file: rows, rows dated before the file, and the largest delay in days."""
    return audits.late_log_rows(table(spark, data_dir, "log_events"))


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events delivered more than once, with copy and file counts."""
    return audits.duplicate_log_rows(table(spark, data_dir, "log_events"))


def customer_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails registered with more than one device serial number."""
    return audits.customer_email_duplicates(table(spark, data_dir, "customer_landing"))


def user_level_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's uninterrupted periods at one subscription level, in time order."""
    return subscriptions.user_level_timeline(table(spark, data_dir, "log_events"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bikes were moved between two stations without a trip."""
    return bikeshare.bike_relocations(table(spark, data_dir, "bike_trips"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the share of song plays that directly follow a Home page or another play."""
    return listening.session_funnel(table(spark, data_dir, "log_events"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new listeners play again in each week after."""
    return listening.listener_retention(table(spark, data_dir, "log_events"))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs that each listener hasn't played yet, learned from plays before 2026."""
    return recommendations.recommend_songs(table(spark, data_dir, "log_events"), until_ms=NEW_YEAR_2026_MS)


def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per song title."""
    return approx.distinct_listeners(table(spark, data_dir, "log_events"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day over all events with a user id."""
    return approx.daily_active_users(table(spark, data_dir, "log_events"))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of songs played per session."""
    return approx.session_length_quantiles(table(spark, data_dir, "log_events"))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily played (song, artist) pairs with estimated play counts."""
    return approx.heavy_songs(table(spark, data_dir, "log_events"))


STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS station_id, COUNT(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, COUNT(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM n JOIN d ON n.station_id = d.station_id JOIN a ON n.station_id = a.station_id
"""

STATION_NAME_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT station_id, name FROM (
  SELECT from_station_id AS station_id, from_station_name AS name FROM bike_trips
  UNION ALL SELECT to_station_id, to_station_name FROM bike_trips) WHERE name IS NOT NULL)
SELECT station_id, COUNT(*) AS name_count, list_sort(list(name)) AS names
FROM p GROUP BY station_id HAVING COUNT(*) >= 2
"""

TRIP_DURATION_MISMATCH_SQL = """
SELECT trip_id, tripduration,
       CAST(CAST(epoch_us(end_time) - epoch_us(start_time) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(18,6))
         AS elapsed_seconds
FROM bike_trips
WHERE tripduration <> CAST(CAST(epoch_us(end_time) - epoch_us(start_time) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(18,6))
"""

ARTIST_NAME_CONFLICTS_SQL = """
SELECT artist_id, COUNT(*) AS name_count, list_sort(list(artist_name)) AS names
FROM (SELECT DISTINCT artist_id, artist_name FROM song_catalog WHERE artist_name IS NOT NULL)
GROUP BY artist_id HAVING COUNT(*) >= 2
"""

LATE_LOG_ROWS_SQL = """
SELECT source_file, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE d > 0) AS late_rows,
       CAST(COALESCE(MAX(d) FILTER (WHERE d > 0), 0) AS INTEGER) AS max_days_late
FROM (SELECT source_file,
             date_diff('day', CAST(make_timestamp(ts * 1000) AS DATE),
                       CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)) AS d
      FROM log_events)
GROUP BY source_file
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files
FROM log_events
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING COUNT(*) > 1
"""

CUSTOMER_EMAIL_DUPLICATES_SQL = """
SELECT email, COUNT(DISTINCT serialNumber) AS serial_count, COUNT(*) AS row_count
FROM customer_landing GROUP BY email HAVING COUNT(DISTINCT serialNumber) >= 2
"""

STATION_HOURLY_BALANCE_SQL = """
SELECT station_id, hour_start, SUM(d) AS departures, SUM(a) AS arrivals, SUM(a) - SUM(d) AS net_flow
FROM (SELECT from_station_id AS station_id, date_trunc('hour', start_time) AS hour_start, 1 AS d, 0 AS a FROM bike_trips
      UNION ALL
      SELECT to_station_id, date_trunc('hour', end_time), 0, 1 FROM bike_trips)
GROUP BY station_id, hour_start
"""

USER_LEVEL_TIMELINE_SQL = """
WITH e AS (SELECT userId AS user_id, level, ts FROM log_events
           WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL),
s AS (SELECT *, CASE WHEN level IS NOT DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, level)
                     THEN 0 ELSE 1 END AS starts FROM e),
r AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY ts, level
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_number FROM s)
SELECT user_id, CAST(run_number AS BIGINT) AS run_number, level, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       COUNT(*) AS events
FROM r GROUP BY user_id, run_number, level
"""

BIKE_RELOCATIONS_SQL = """
SELECT moved_from_id, moved_to_id, COUNT(*) AS moves
FROM (SELECT LAG(to_station_id) OVER (PARTITION BY bikeid ORDER BY start_time, trip_id) AS moved_from_id, from_station_id AS moved_to_id
      FROM bike_trips)
WHERE moved_from_id <> moved_to_id GROUP BY ALL
"""

SESSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE source_file FROM log_events),
f AS (SELECT sessionId, userId, page = 'NextSong' AS play,
             LAG(page) OVER (PARTITION BY sessionId, userId ORDER BY ts, itemInSession, page) IN ('Home', 'NextSong') AS follows FROM e)
SELECT sessionId AS session_id, userId AS user_id, COUNT(*) FILTER (WHERE play) AS plays,
       COUNT(*) FILTER (WHERE play AND follows) AS following_plays, following_plays / NULLIF(plays, 0) AS share
FROM f GROUP BY ALL
"""

LISTENER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM log_events WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT userId, MIN(week) AS cohort_week FROM a GROUP BY userId),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week),
w AS (SELECT cohort_week, cohort_size, CAST(UNNEST(range(0, (SELECT MAX(week) FROM a) - cohort_week + 1, 7)) AS INTEGER) AS days FROM s)
SELECT cohort_week, days // 7 AS weeks_later, cohort_size,
       (SELECT COUNT(*) FROM a JOIN c USING (userId) WHERE c.cohort_week = w.cohort_week AND a.week = w.cohort_week + w.days) AS listeners
FROM w
"""
