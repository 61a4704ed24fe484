"""Loads of the hourly star by date: order of runs, retries, failed runs and dates without a file."""

from __future__ import annotations

import json
from datetime import date

import pytest

from cadence.jobs.scheduled import load_dates
from cadence.session import work_dir

DAYS = [date(2025, 11, 3), date(2025, 11, 4), date(2025, 11, 6)]
SONGS = [{"num_songs": 1, "artist_id": "AR1", "artist_name": "Ada", "song_id": s, "title": "One", "duration": 200.4, "year": 0} for s in ("SO1", "SO2")]


def play(second, user="7", session=1, song="One", page="NextSong", level="free"):
    """A log line made up for the test; all fall on 3 November, whatever the file."""
    return {"artist": "Ada", "auth": "Logged In", "firstName": "Bo", "gender": "F", "itemInSession": 0, "lastName": "Li", "length": 200.9,
            "level": level, "location": "X", "method": "PUT", "page": page, "registration": 1.5e12, "sessionId": session, "song": song,
            "status": 200, "ts": 1762128000000 + 1000 * second, "userAgent": "a", "userId": user}


@pytest.fixture
def files(spark, tmp_path):
    days = [[play(1), play(1), play(2, "8", song="Other")], [play(1), play(5, page="Home")], [play(9, "9", level="paid")]]
    for day, lines in zip(DAYS, days):
        write(tmp_path, day, lines)
    (tmp_path / "songs.json").write_text("\n".join(map(json.dumps, SONGS)))
    return tmp_path


def write(root, day, lines):
    folder = root / "logs" / f"source_file={day}-events.json"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part.json").write_text("\n".join(map(json.dumps, lines)))


class Star:
    def __init__(self, spark, files):
        self.spark, self.files, self.place = spark, files, work_dir(spark, "scheduled")
        self.name = "cadence_" + self.place[-12:]

    def load(self, *days):
        return load_dates(self.spark, str(self.files / "logs"), str(self.files / "songs.json"), self.name, self.place, *days)

    def rows(self, table="songplays"):
        return sorted(map(str, self.spark.table(f"{self.name}.{table}").collect()))


def test_runs_give_the_same_rows_in_any_order(spark, files):
    forward, backward = Star(spark, files), Star(spark, files)
    for day in DAYS:
        forward.load(day)
    backward.load(DAYS[2])
    backward.load(DAYS[0], date(2025, 11, 5))
    backward.load(DAYS[1])
    backward.load(date(2025, 11, 5))
    for table in ("songplays", "time", "users", "songs", "artists"):
        assert forward.rows(table) == backward.rows(table)
    # Each play of "One" matches both catalogue rows; "Other" matches none.
    assert [r["count"] for r in spark.table(f"{forward.name}.songplays").groupBy("run_date").count().orderBy("run_date").collect()] == [5, 2, 2]
    assert len(forward.rows("time")) == 9
    assert len(forward.rows("users")) == 3


def test_a_run_opens_the_files_of_its_dates_only(spark, files):
    write(files, date(2025, 11, 7), [{"ts": "not a number"}])
    star = Star(spark, files)
    assert star.load(DAYS[0]).count() == 5
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        star.load(date(2025, 11, 7))
