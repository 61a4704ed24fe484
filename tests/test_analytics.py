"""Bike-share, audit, subscription and estimate jobs: exact ones against SQL, estimates against exact
counts within their stated error, the flow rank against a dense power iteration."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.jobs import analytics as jobs
from cadence.plans.audits import EVENT_COLUMNS, duplicate_log_rows
from cadence.plans.subscriptions import BUCKET_MS, user_level_timeline
from conftest import assert_same_rows, duck

CASES = [
    (jobs.station_traffic_table, jobs.STATION_TRAFFIC_SQL),
    (jobs.station_name_changes, jobs.STATION_NAME_CHANGES_SQL),
    (jobs.trip_duration_mismatch, jobs.TRIP_DURATION_MISMATCH_SQL),
    (jobs.artist_name_conflicts, jobs.ARTIST_NAME_CONFLICTS_SQL),
    (jobs.late_log_rows, jobs.LATE_LOG_ROWS_SQL),
    (jobs.duplicate_log_rows, jobs.DUPLICATE_LOG_ROWS_SQL),
    (jobs.customer_email_duplicates, jobs.CUSTOMER_EMAIL_DUPLICATES_SQL),
    (jobs.station_hourly_balance, jobs.STATION_HOURLY_BALANCE_SQL),
    (jobs.user_level_timeline, jobs.USER_LEVEL_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_only_events_that_share_a_hash_are_compared_in_full(spark):
    rows = spark.createDataFrame([(-0.0, "a"), (0.0, "b"), (None, "a"), (None, "a"), (1.0, "a")], "length double, source_file string")
    found = duplicate_log_rows(rows.select("*", *[F.lit("x").alias(name) for name in EVENT_COLUMNS if name != "length"]))
    assert sorted((r.copies, r.files) for r in found.collect()) == [(2, 1), (2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_listeners_within_error(spark, small_dir):
    got = {r.song: r.listeners for r in jobs.approx_distinct_listeners(spark, small_dir).collect()}
    exact = dict(duck(small_dir).sql("""
        SELECT song, COUNT(DISTINCT userId) FROM log_events
        WHERE page = 'NextSong' AND userId <> '' GROUP BY song""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert all(got[k] == v for k, v in exact.items() if v < 10)
    assert max(errors) <= 0.15
    assert np.mean([e <= 0.05 for e in errors]) >= 0.99


def test_daily_active_users_within_error(spark, small_dir):
    got = {r.day: r.active_users for r in jobs.approx_daily_active_users(spark, small_dir).collect()}
    exact = dict(duck(small_dir).sql("""
        SELECT CAST(make_timestamp(ts * 1000) AS DATE), COUNT(DISTINCT userId)
        FROM log_events WHERE userId <> '' GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - v) <= 0.02 * v for d, v in exact.items())


def test_session_length_quantiles_within_rank_error(spark, small_dir):
    counts = sorted(c for (c,) in duck(small_dir).sql("""
        SELECT COUNT(*) FILTER (WHERE page = 'NextSong') FROM log_events
        WHERE userId <> '' GROUP BY userId, sessionId""").fetchall())
    n = len(counts)
    for row in jobs.approx_session_length_quantiles(spark, small_dir).collect():
        lo = np.searchsorted(counts, row.plays, side="left")
        hi = np.searchsorted(counts, row.plays, side="right")
        target = row.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_songs_sketch_bounds(spark, small_dir):
    con = duck(small_dir)
    n = con.sql("SELECT COUNT(*) FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL").fetchall()[0][0]
    exact = {(s, a): c for s, a, c in con.sql("""
        SELECT song, artist, COUNT(*) FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL
        GROUP BY 1, 2""").fetchall()}
    got = {(r.song, r.artist): r.plays for r in jobs.approx_top_songs(spark, small_dir).collect()}
    for pair, c in exact.items():
        if c >= 0.005 * n:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.004 * n
        assert abs(est - exact[pair]) <= 0.001 * n


def test_trip_duration_quantiles_within_rank_error(spark, small_dir):
    rows = duck(small_dir).sql("SELECT from_station_id, CAST(tripduration AS DOUBLE) FROM bike_trips").fetchall()
    per_station = {}
    for sid, d in rows:
        per_station.setdefault(sid, []).append(d)
    got = {r.station_id: r for r in jobs.trip_duration_quantiles(spark, small_dir).collect()}
    assert set(got) == set(per_station)
    for sid, values in per_station.items():
        values.sort()
        n = len(values)
        for q, est in ((0.5, got[sid].median_duration), (0.9, got[sid].p90_duration)):
            lo = np.searchsorted(values, est, side="left")
            hi = np.searchsorted(values, est, side="right")
            slack = 0.01 * n + 1
            assert lo - slack <= q * n <= hi + slack


def test_flow_rank_matches_dense_power_iteration(spark, tiny_dir):
    con = duck(tiny_dir)
    ids = sorted({i for (i,) in con.sql("""
        SELECT id FROM bike_stations UNION SELECT from_station_id FROM bike_trips
        UNION SELECT to_station_id FROM bike_trips""").fetchall()})
    pos = {i: k for k, i in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in con.sql("SELECT from_station_id, to_station_id, COUNT(*) FROM bike_trips GROUP BY 1, 2").fetchall():
        w[pos[a], pos[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (share @ w + dangling / n)
    got = {row.station_id: row.rank for row in jobs.station_flow_rank(spark, tiny_dir).collect()}
    assert set(got) == set(ids)
    for i in ids:
        assert abs(got[i] - r[pos[i]]) <= 1e-4 * r[pos[i]]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_level_timeline_on_built_rows(spark):
    width = BUCKET_MS
    rows = [
        # user 1: free across a bucket boundary, paid, free again inside one bucket
        ("1", "free", 10), ("1", "free", width + 5), ("1", "paid", width + 6), ("1", "paid", 3 * width),
        ("1", "free", 3 * width + 1), ("1", "free", 3 * width + 1),
        # user 2: two levels at the same instant order as free then paid; a repeated row
        ("2", "paid", 7), ("2", "free", 7), ("2", "paid", 8), ("2", "paid", 8),
        # left out: logged-out visitor, missing user, missing level
        ("", "free", 1), (None, "paid", 2), ("3", None, 4),
        # user 4: a single event
        ("4", "paid", 2 * width),
    ]
    df = spark.createDataFrame(rows, "userId string, level string, ts bigint")
    got = sorted(tuple(r) for r in user_level_timeline(df).select(
        "user_id", "run_number", "level", "first_ts", "last_ts", "events").collect())
    assert got == [
        ("1", 1, "free", 10, width + 5, 2),
        ("1", 2, "paid", width + 6, 3 * width, 2),
        ("1", 3, "free", 3 * width + 1, 3 * width + 1, 2),
        ("2", 1, "free", 7, 7, 1),
        ("2", 2, "paid", 7, 8, 3),
        ("4", 1, "paid", 2 * width, 2 * width, 1),
    ]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "", None]), st.sampled_from(["free", "paid", None]),
                          st.sampled_from([0, 1, BUCKET_MS - 1, BUCKET_MS, BUCKET_MS + 1, 3 * BUCKET_MS,
                                           3 * BUCKET_MS + 7, 10 * BUCKET_MS])),
                min_size=1, max_size=40))
def test_level_timeline_matches_sql_on_generated_rows(spark, rows):
    df = spark.createDataFrame(rows, "userId string, level string, ts bigint")
    con = duckdb.connect()
    con.register("generated", pd.DataFrame(rows, columns=["userId", "level", "ts"]).astype({"ts": "int64"}))
    con.execute("CREATE VIEW log_events AS SELECT * FROM generated")
    assert_same_rows(user_level_timeline(df), con, jobs.USER_LEVEL_TIMELINE_SQL)

