"""Warehouse star schema and reports against their SQL statements, on the tiny and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.jobs import warehouse as jobs
from conftest import assert_same_rows, duck

CASES = [
    (jobs.stage_events, jobs.STAGE_EVENTS_SQL, False),
    (jobs.stage_songs, jobs.STAGE_SONGS_SQL, False),
    (jobs.users_table, jobs.WAREHOUSE_USERS_SQL, False),
    (jobs.songs_table, jobs.WAREHOUSE_SONGS_SQL, False),
    (jobs.artists_table, jobs.WAREHOUSE_ARTISTS_SQL, False),
    (jobs.time_table, jobs.WAREHOUSE_TIME_SQL, False),
    (jobs.users_by_level_report, jobs.USERS_BY_LEVEL_SQL, False),
    (jobs.plays_by_hour_report, jobs.PLAYS_BY_HOUR_SQL, True),
    (jobs.daily_active_users_report, jobs.DAILY_ACTIVE_USERS_SQL, True),
    (jobs.level_change_users_report, jobs.LEVEL_CHANGE_USERS_SQL, False),
    (jobs.unmatched_plays_report, jobs.UNMATCHED_PLAYS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_songplays_rows_and_unique_ids(spark, odd_dir):
    fact = jobs.songplays_table(spark, odd_dir)
    con = duck(odd_dir)
    sql = jobs.STAR_SQL.replace("s.song_id, s.artist_id", "s.song_id, s.artist_id, p.userId AS user_id, "
                                "p.level, CAST(p.sessionId AS INTEGER) AS session_id, p.location, "
                                "p.userAgent AS user_agent") + "SELECT * FROM fact"
    cols = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    assert_same_rows(fact, con, sql, columns=cols)
    ids = fact.agg(F.count("songplay_id").alias("n"), F.count_distinct("songplay_id").alias("d"),
                   F.min("songplay_id").alias("lo")).first()
    assert ids["n"] == ids["d"] == fact.count()
    assert ids["lo"] >= 1


def test_stage_events_fails_on_unfit_value(spark):
    from cadence.plans.warehouse import staging_events
    from cadence.schemas import RAW_LOG_EVENT
    row = {f.name: None for f in RAW_LOG_EVENT.fields}
    row.update(ts=1, itemInSession=2 ** 40, userId="7")  # made up: an item number too large for int
    df = spark.createDataFrame([row], RAW_LOG_EVENT)
    with pytest.raises(Exception, match="item_in_session"):
        staging_events(df).collect()


def _play(song, artist, ts, page="NextSong"):
    return (song, artist, ts, page)


def test_star_reports_on_worked_examples(spark):
    """Made-up plays: a repeated one, one no record matches, one artist with two names, and equal counts."""
    from cadence.plans import reports, warehouse
    sunday, monday = 1_761_436_800_000, 1_761_523_200_000  # 2025-10-26 and 2025-10-27, 00:00 UTC
    november = 1_762_009_200_000  # 2025-11-01, 15:00 UTC
    events = spark.createDataFrame([
        _play("Tide", "Ann", sunday), _play("Tide", "Ann", sunday), _play("Tide", "Ann", november),
        _play("Moss", "Bo", monday), _play("Moss", "Bo", monday), _play("Lost", "Cy", monday), _play("Tide", "Ann", monday, "Home"),
    ], "song string, artist string, ts long, page string")
    songs = spark.createDataFrame([
        ("s1", "Tide", "a1", "Ann", 100.0), ("s2", "Moss", "a2", "Bo", 40.0), ("s3", "Reed", "a2", "Bo feat. Di", 9.0),
    ], "song_id string, title string, artist_id string, artist_name string, duration double").selectExpr(
        "*", "0 year", "'' artist_location", "0D artist_latitude", "0D artist_longitude")

    def rows(df):
        return [tuple(r) for r in df.collect()]
    counts = warehouse.songplay_counts(events, songs)
    stars, names = warehouse.songs(songs), warehouse.artists(songs)
    assert rows(reports.top_songs(counts, stars, names)) == [("Tide", "Ann", 3), ("Moss", "Bo", 2), ("Moss", "Bo feat. Di", 2)]
    assert rows(reports.top_songs(counts, stars, names, 2)) == [("Tide", "Ann", 3), ("Moss", "Bo", 2)]
    assert rows(reports.top_artists(counts, names)) == [("Ann", 3), ("Bo", 2), ("Bo feat. Di", 2)]
    assert rows(reports.avg_duration_by_month(warehouse.songplay_counts(events, songs, "month"), stars)) == [(10, 70.0), (11, 100.0)]
    assert rows(reports.plays_by_weekday(warehouse.songplay_counts(events, songs, "weekday"))) == [(0, 2), (1, 3), (6, 1)]
    assert rows(reports.plays_by_hour(warehouse.songplay_counts(events, songs, "hour"))) == [(0, 5), (15, 1)]
