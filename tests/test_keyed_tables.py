"""Tables stored by key: updates touch the slices they change, lookups open one slice."""

from __future__ import annotations

from pathlib import Path

from cadence.session import work_dir
from cadence.sinks.keyed import KeyedTable

SCHEMA = "song string, user int, name string"


def _table(spark, rows):
    table = KeyedTable(work_dir(spark, "keyed"), ("song",), ("user",), slices=16)
    table.store(spark.createDataFrame(rows, SCHEMA))
    return table


def _files(table):
    return {path: path.stat().st_mtime_ns for path in Path(table.path.removeprefix("file:")).rglob("*.parquet")}


def test_an_update_leaves_other_slices_alone(spark):
    rows = [(f"song {i}", user, "old") for i in range(200) for user in (2, 1)] + [(None, 1, "old")]
    table = _table(spark, rows)
    before = _files(table)
    incoming = [("song 7", 1, "new"), ("song 7", 3, "new"), ("another", 1, "new"), (None, 1, "new")]
    table.merge(spark.createDataFrame(incoming, SCHEMA))
    expected = {row[:2]: row for row in rows} | {row[:2]: row for row in incoming}
    found = [tuple(row) for row in table.read(spark).collect()]
    assert sorted(found, key=str) == sorted(expected.values(), key=str)
    kept = {path for path, time in _files(table).items() if before.get(path) == time}
    assert len({path.parent for path in before} - {path.parent for path in kept}) <= 4
    table.merge(spark.createDataFrame([], SCHEMA))
    assert table.read(spark).count() == len(expected)


def test_a_lookup_reads_one_slice_by_its_key(spark):
    table = _table(spark, [(f"song {i}", user, str(i)) for i in range(200) for user in (2, 1)])
    before = _files(table)
    found = table.find(spark, song="song 9")
    assert [tuple(row) for row in found.collect()] == [("song 9", 1, "9"), ("song 9", 2, "9")]
    assert [row.user for row in table.find(spark, song="song 9", user=2).collect()] == [2]
    assert table.find(spark, song="none").count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(slice" in plan and "EqualTo(song,song 9)" in plan
    assert _files(table) == before
