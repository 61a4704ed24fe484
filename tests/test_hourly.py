"""Hourly star schema, its loads and its quality checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.jobs import hourly as jobs
from cadence.plans import pipelines
from cadence.sinks.tables import load_dimension
from conftest import assert_same_rows, duck

CASES = [
    (jobs.stage_events, jobs.HOURLY_STAGE_EVENTS_SQL),
    (jobs.stage_songs, jobs.HOURLY_STAGE_SONGS_SQL),
    (jobs.songplays_rows, jobs.HOURLY_SONGPLAYS_SQL),
    (jobs.users_rows, jobs.HOURLY_USERS_SQL),
    (jobs.songs_rows, jobs.HOURLY_SONGS_SQL),
    (jobs.artists_rows, jobs.HOURLY_ARTISTS_SQL),
    (jobs.time_rows, jobs.HOURLY_TIME_SQL),
    (jobs.quality_checks, jobs.QUALITY_CHECKS_SQL),
    (jobs.null_checks, jobs.NULL_CHECKS_SQL),
    (jobs.row_count_checks, jobs.ROW_COUNT_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_truncation_toward_zero(spark):
    from cadence.functions.casts import truncate_to_whole
    df = spark.createDataFrame([(246.9,), (-0.75,), (None,), (-246.9,)], "v double")
    got = [r[0] for r in df.select(truncate_to_whole("v")).collect()]
    assert [None if g is None else int(g) for g in got] == [246, 0, None, -246]


def test_constraint_report_covers_every_rule(spark, tiny_dir):
    report = jobs.constraint_report(spark, tiny_dir)
    rows = {(r.table_name, r.column_name, r.rule): r.violations for r in report.collect()}
    assert rows[("songplays", "playid", "not_null")] == 0
    assert ("songplays", "playid", "max_length") in rows
    assert ("artists", "location", "max_length") in rows
    assert ("time", "start_time", "primary_key") in rows
    # the time table repeats start_time once per fact row, so its key is violated
    con = duck(tiny_dir)
    dupes = con.sql(jobs.HOURLY_STAGING_SQL + """
        SELECT COUNT(*) FROM (SELECT start_time FROM fact GROUP BY 1 HAVING COUNT(*) > 1)""").fetchall()[0][0]
    assert rows[("time", "start_time", "primary_key")] == dupes
    nulls = con.sql(jobs.HOURLY_STAGING_SQL + "SELECT COUNT(*) FROM fact WHERE userid IS NULL").fetchall()[0][0]
    assert rows[("songplays", "userid", "not_null")] == nulls


def test_hourly_load_twice_doubles_fact_and_time(spark, tiny_dir):
    from cadence.jobs.common import scratch_database, tables
    log_events, songs = tables(spark, tiny_dir, "log_events", "song_catalog")
    database, _ = scratch_database(spark, "hourly_twice")
    first = {r.table_name: r.row_count for r in pipelines.hourly_load(spark, log_events, songs, database).collect()}
    second = {r.table_name: r.row_count for r in pipelines.hourly_load(spark, log_events, songs, database).collect()}
    for name in ("staging_events", "staging_songs", "users", "songs", "artists"):
        assert second[name] == first[name]
    assert second["songplays"] == 2 * first["songplays"]
    assert second["time"] == 2 * first["time"]
    with pytest.raises(ValueError, match="unknown"):
        load_dimension(spark, spark.table(f"{database}.users"), f"{database}.users", "upsert")
    assert spark.table(f"{database}.users").count() == first["users"]
