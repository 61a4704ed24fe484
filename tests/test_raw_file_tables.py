"""Loads through JSON paths and tables over the lake's files; all lines are made up for the tests."""

from __future__ import annotations

import json

import pytest

from cadence import schemas
from cadence.jobs import files
from cadence.session import work_dir

KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page",
        "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
LINE = {"userId": "", "auth": "Guest", "more": 1, "ts": 5, "registration": 1540344794796.0, "length": 246.56954, "song": None, "sessionId": 7}


def _stage(spark, root, lines, keys=KEYS, written="$.{}"):
    (root / "logs").mkdir(exist_ok=True)
    (root / "logs" / "a.json").write_text("\n".join(lines))
    (root / "paths.json").write_text(json.dumps({"jsonpaths": [written.format(key) for key in keys]}, indent=1))
    place = work_dir(spark, "paths")
    return files.stage_events_by_paths(spark, str(root / "logs"), str(root / "paths.json"), "cadence_" + place[-12:], place)


@pytest.mark.parametrize("written", ["$.{}", "$['{}']"])
def test_paths_fill_columns_by_position(spark, tmp_path, written):
    row = _stage(spark, tmp_path, [json.dumps(LINE)], written=written).first().asDict()
    expected = dict.fromkeys(schemas.STAGING_EVENTS.fieldNames()) | {
        "user_id": "", "auth": "Guest", "ts": 5, "registration": 1540344794796, "length": 246.56954, "session_id": 7}
    assert row == expected
    swapped = ["auth", "artist", *KEYS[2:]]
    row = _stage(spark, tmp_path, [json.dumps(LINE)] * 2, swapped, written).first().asDict()
    assert row == expected | {"artist": "Guest", "auth": None}


@pytest.mark.parametrize("line", ['{"ts": 5', '{"ts": "soon"}', '{"status": 99999999999}'])
def test_a_bad_line_fails_the_load(spark, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED|INVALID|CAST"):
        _stage(spark, tmp_path, [json.dumps(LINE), line]).count()
