"""Keyed lookup tables and lookups against their SQL statements."""

from __future__ import annotations

import pytest

from cadence.jobs import lookups as jobs
from cadence.sinks.tables import upsert_by_key
from conftest import assert_same_rows, duck

CASES = [
    (jobs.event_text_cast, jobs.EVENT_TEXT_CAST_SQL, False),
    (jobs.session_item_table, jobs.SESSION_ITEM_TABLE_SQL, False),
    (jobs.user_session_table, jobs.USER_SESSION_TABLE_SQL, False),
    (jobs.song_user_table, jobs.SONG_USER_TABLE_SQL, False),
    (jobs.lookup_session_item, jobs.LOOKUP_SESSION_ITEM_SQL, True),
    (jobs.lookup_session_playlist, jobs.LOOKUP_SESSION_PLAYLIST_SQL, True),
    (jobs.lookup_song_listeners, jobs.LOOKUP_SONG_LISTENERS_SQL, True),
    (jobs.lookup_upsert_day, jobs.LOOKUP_UPSERT_DAY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_clustered_layout_keeps_sessions_together_and_ordered(spark, tiny_dir):
    stored = jobs.clustered_table_write(spark, tiny_dir)
    rows = [(r.session_id, r.item_in_session) for r in stored.collect()]
    assert rows == sorted(rows)
    assert len(rows) == len(set(rows))


def test_scientific_text_to_bigint(spark):
    from cadence.functions.casts import text_to_epoch_long
    df = spark.createDataFrame([("1.75948E+12",), ("",), ("1759480000123",)], "t string")
    assert [r[0] for r in df.select(text_to_epoch_long("t")).collect()] == [1759480000000, None, 1759480000123]


def test_upsert_replaces_and_adds(spark):
    existing = spark.createDataFrame([("a", 1, "old"), ("b", 2, "keep")], "k string, u int, v string")
    incoming = spark.createDataFrame([("a", 1, "x"), ("a", 1, "z"), ("c", 3, "new")], "k string, u int, v string")
    from pyspark.sql import functions as F
    merged = upsert_by_key(existing, incoming, ["k", "u"], [F.col("v").desc()])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1, "z"), ("b", 2, "keep"), ("c", 3, "new")]


def test_explicit_keys_give_the_default_lookups(spark, tiny_dir):
    from cadence.plans import lookups
    table = jobs.user_session_table(spark, tiny_dir)
    user = table.groupBy("user_id").count().orderBy("count", "user_id", ascending=[False, True]).first().user_id
    busiest = (table.where(f"user_id = {user}").groupBy("session_id").count()
               .orderBy("count", "session_id", ascending=[False, True]).first().session_id)
    default = [tuple(r) for r in lookups.lookup_session_playlist(table, user).collect()]
    explicit = [tuple(r) for r in lookups.lookup_session_playlist(table, user, busiest).collect()]
    assert default == explicit and [r[0] for r in explicit] == sorted(r[0] for r in explicit)
    songs = jobs.song_user_table(spark, tiny_dir)
    listeners = lookups.lookup_song_listeners(songs)
    title = songs.groupBy("song_title").count().orderBy("count", "song_title", ascending=[False, True]).first()[0]
    assert [tuple(r) for r in lookups.lookup_song_listeners(songs, title).collect()] == \
        [tuple(r) for r in listeners.collect()]
    item = jobs.session_item_table(spark, tiny_dir)
    first = item.orderBy("session_id", "item_in_session").first()
    assert lookups.lookup_session_item(item, first.session_id, first.item_in_session).count() == 1
    assert lookups.lookup_session_item(item, -1, 0).count() == 0
