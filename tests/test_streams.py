"""Streams over files that arrive between runs, in any order and very late.  All rows are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from cadence import schemas
from cadence.streaming import queries as streams
from cadence.streaming.sensor_pairs import read_sensor_pairs, sensor_pairs_stream
from cadence.streaming.totals import read_totals, totals_writer

MINUTE, DAY = 60_000, 86_400_000
START = 1_762_128_000_000


class Inbox:
    """A folder of daily JSON files, each one second younger than the one before."""

    def __init__(self, root, column="source_file"):
        self.root, self.column, self.files = root, column, 0
        root.mkdir()

    def land(self, *rows):
        self.files += 1
        folder = self.root / f"{self.column}={self.files:03d}"
        folder.mkdir()
        path = folder / "part.json"
        path.write_text("\n".join(map(json.dumps, rows)))
        os.utime(path, (1_700_000_000 + self.files,) * 2)


def event(ts, user="7", page="NextSong"):
    return {"userId": user, "page": page, "ts": START + ts, "sessionId": 1}


@pytest.mark.parametrize("files_a_batch", [1, 32])
def test_late_rows_count_whatever_the_batches(spark, tmp_path, files_a_batch):
    inbox, sinks = Inbox(tmp_path / "logs"), [str(tmp_path / name) for name in ("hours", "periods")]

    def run():
        for stream, sink in zip((streams.plays_per_hour_stream, streams.user_sessions_stream), sinks):
            stream(spark, str(inbox.root), sink, f"{sink}_checkpoint", max_files_per_trigger=files_a_batch)

    inbox.land(event(60 * DAY), event(60 * DAY, page="Home"), event(0, user=""))
    inbox.land(event(70 * DAY))
    run()
    # The first hour's plays come 60 days late; the one between two periods joins them.
    inbox.land(event(0), event(50 * MINUTE))
    inbox.land(event(25 * MINUTE), event(80 * MINUTE))
    run()
    run()
    hours = [((row.window_start.timestamp() * 1000 - START) / DAY, row.plays) for row in streams.read_plays_per_hour(spark, sinks[0]).collect()]
    assert sorted(hours) == [(0, 4), (1 / 24, 1), (60, 1), (70, 1)]
    periods = [((row.period_start.timestamp() * 1000 - START) / MINUTE, (row.period_end - row.period_start).seconds / 60, row.events, row.plays)
               for row in streams.read_user_sessions(spark, sinks[1]).collect()]
    assert sorted(periods) == [(0, 50, 3, 3), (80, 0, 1, 1), (60 * DAY / MINUTE, 0, 2, 1), (70 * DAY / MINUTE, 0, 1, 1)]


@pytest.mark.parametrize("sum_every", [2, 3, 64])
def test_totals_add_up_after_sums_and_repeated_batches(spark, tmp_path, sum_every):
    columns = {"keys": ["k"], "totals": {"n": "sum", "low": "min"}}
    write = totals_writer(str(tmp_path / "t"), **columns, sum_every=sum_every)
    for batch_id in range(7):
        batch = spark.createDataFrame([("a", 1, -batch_id), ("b", batch_id, 5), ("b", 1, 9)], "k string, n long, low long")
        write(batch, batch_id)
        write(batch, batch_id)
    assert sorted(map(tuple, read_totals(spark, str(tmp_path / "t"), **columns).collect())) == [("a", 7, -6), ("b", 28, 5)]


def test_pairs_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    people = [("ann", "s1", 5), ("ann", "s1", 5), ("bob", "s2", 5), ("cy", "s3", None), ("di", "s4", 5)]
    customers = spark.createDataFrame(
        [(name, f"{name}@x", "", "", serial, 1, 1, share, None, None) for name, serial, share in people], schemas.CUSTOMER)

    def step(serial, ts):
        return {"sensorReadingTime": START + ts, "serialNumber": serial, "distanceFromObject": 3}

    def reading(name, ts):
        return {"user": f"{name}@x", "timeStamp": START + ts, "x": 1.0, "y": 0.0, "z": -1.0}

    # di has no accelerometer reading, and cy didn't consent.
    steps = [[step("s1", 0), step("s2", 0)], [step("s3", 0), step("s4", 0)], [step("s1", 40 * DAY), step("s1", 40 * DAY)]]
    readings = [[reading("ann", 0)], [reading("cy", 0), reading("ann", 40 * DAY)], [reading("bob", 90 * DAY)]]

    def pairs(name, order):
        root = tmp_path / name
        root.mkdir()
        inboxes = {"steps": Inbox(root / "steps", "reading_day"), "readings": Inbox(root / "readings", "reading_day")}
        for side, files in order:
            for rows in files:
                inboxes[side].land(*rows)
            sensor_pairs_stream(spark, str(root / "steps"), str(root / "readings"), customers, str(root / "out"), str(root / "checkpoint"), 1)
        return sorted((r.serialNumber, r.user, (r.sensorReadingTime - START) // DAY) for r in read_sensor_pairs(spark, str(root / "out"), customers).collect())

    # Each pair appears once for each of ann's two records.  bob's device counts from bob's only reading on.
    expected = [("s1", "ann@x", 0)] * 2 + [("s1", "ann@x", 40)] * 4 + [("s2", "ann@x", 0)] * 2
    assert pairs("steps_first", [("steps", steps), ("readings", readings)]) == expected
    assert pairs("readings_first", [("readings", readings[::-1]), ("steps", steps[::-1])]) == expected
    assert pairs("mixed", [("steps", steps[:1]), ("readings", readings[1:]), ("steps", steps[1:]), ("readings", readings[:1])]) == expected


def test_play_ids_run_on_over_batches_and_restarts(spark, tmp_path):
    inbox, sink = Inbox(tmp_path / "logs"), str(tmp_path / "plays")
    songs = spark.createDataFrame([(1, "AR1", None, None, "", "Ada", "SO1", "One", 200.0, 0)], schemas.RAW_SONG)
    for day in range(3):
        inbox.land(*(event(day * DAY + second) for second in range(day * 2)), event(day * DAY, page="Home"))
        inbox.land(event(day * DAY))
        streams.songplays_stream(spark, str(inbox.root), songs, sink, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    assert sorted(row.songplay_id for row in streams.read_songplays(spark, sink).collect()) == list(range(1, 10))
