"""Listening and relocation reports against SQL and worked examples; recommendations against popular songs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.jobs import analytics as jobs
from cadence.operators.numbering import number_rows
from cadence.plans import bikeshare, listening
from conftest import assert_same_rows, duck

CASES = [
    (jobs.bike_relocations, jobs.BIKE_RELOCATIONS_SQL),
    (jobs.session_funnel, jobs.SESSION_FUNNEL_SQL),
    (jobs.listener_retention, jobs.LISTENER_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_a_play_follows_the_event_before_it(spark):
    pages = [(1, "Home"), (2, "NextSong"), (3, "NextSong"), (4, "About"), (5, "NextSong")]
    rows = [(9, "7", ts, 0, page, file) for ts, page in pages for file in ("a", "b")] + [(9, "8", 1, 0, "NextSong", "a"), (3, "", 1, 0, "Home", "a")]
    events = spark.createDataFrame(rows, "sessionId long, userId string, ts long, itemInSession long, page string, source_file string")
    found = sorted(map(tuple, listening.session_funnel(events).collect()))
    assert found == [(3, "", 0, 0, None), (9, "7", 3, 2, 2 / 3), (9, "8", 1, 0, 0.0)]


def test_a_bike_that_starts_elsewhere_was_moved(spark):
    trips = spark.createDataFrame([(1, 5, 10, 1, 2), (2, 5, 20, 2, 3), (3, 5, 30, 4, 3), (4, 5, 30, 4, 4), (5, 6, 5, 9, 9)],
                                  "trip_id long, bikeid long, start_time long, from_station_id long, to_station_id long")
    assert sorted(map(tuple, bikeshare.bike_relocations(trips).collect())) == [(3, 4, 2)]


def test_recommendations_are_new_and_meet_later_plays(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/log_events.parquet")
    found = jobs.song_recommendations(spark, small_dir).cache()
    plays = events.filter("page = 'NextSong' AND userId <> ''").select(F.col("userId").alias("user_id"), "artist", "song", "ts")
    before, after = (plays.filter(when).drop("ts").distinct() for when in (F.col("ts") < jobs.NEW_YEAR_2026_MS, F.col("ts") >= jobs.NEW_YEAR_2026_MS))
    assert found.join(before, ["user_id", "artist", "song"]).count() == 0
    ranks = found.groupBy("user_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"), F.count_distinct("artist", "song").alias("n"))
    assert [tuple(r) for r in ranks.select("ranks", "n").distinct().collect()] == [(list(range(1, 11)), 10)]
    assert ranks.count() == before.select("user_id").distinct().count()
    popular = before.groupBy("artist", "song").count().orderBy(F.desc("count")).limit(10).drop("count")
    assert found.join(after, ["user_id", "artist", "song"]).count() >= after.join(popular, ["artist", "song"], "left_semi").join(
        before, ["user_id", "artist", "song"], "left_anti").count() * 0.8


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).repartition(7).select((F.col("id") % 50).alias("k"), "id")
    numbered = number_rows(rows, [F.desc("k"), F.asc("id")], "n", first=3).orderBy("n").collect()
    assert [r.n for r in numbered] == list(range(3, 5003))
    assert [(r.k, r.id) for r in numbered] == sorted(((r.k, r.id) for r in numbered), key=lambda r: (-r[0], r[1]))
    assert number_rows(rows.limit(0), [F.asc("id")], "n").count() == 0


def test_numbering_without_an_order_leaves_rows_where_they_are(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")     # as for tables of unknown or large size
    try:
        numbered = number_rows(spark.range(100, numPartitions=4), [], "n")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(row.n for row in numbered.collect()) == list(range(1, 101))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
