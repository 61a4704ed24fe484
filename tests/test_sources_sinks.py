"""Readers and writers: round trips through files written by the test itself."""

from __future__ import annotations

import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.__main__ import main as command_line
from cadence.jobs import files as file_jobs
from cadence.operators.filters import filter_callable
from cadence.sinks.tables import create_database, create_table, insert_select, load_dimension, load_fact
from cadence.sources.files import (
    scan_csv_directory, scan_json_auto, scan_json_backfill, scan_json_inferred, scan_json_paths,
    scan_json_strict,
)
from cadence.sources.tables import scan_catalog_table


def _write_lines(folder: str, name: str, lines: list[str]) -> str:
    import os
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_strict_json_folds_key_case_and_keeps_floats(spark):
    folder = _write_lines(tempfile.mkdtemp(prefix="run-"), "a.json", [
        '{"user": "a@example.com", "timeStamp": 1759706668749, "x": 7.13, "y": -0.0, "z": 1}',
        "",
        '{"USER": "b@example.com", "TIMESTAMP": 5, "x": null, "y": 2.5, "z": 3.25}',
    ])
    rows = scan_json_strict(spark, folder, schemas.ACCELEROMETER_LANDING_TABLE).orderBy("timestamp").collect()
    assert [r.user for r in rows] == ["b@example.com", "a@example.com"]
    assert rows[1].timestamp == 1759706668749
    assert rows[1].x == pytest.approx(7.13, rel=1e-6) and rows[0].x is None


def test_strict_json_fails_on_a_malformed_line(spark):
    folder = _write_lines(tempfile.mkdtemp(prefix="run-"), "a.json", ['{"user": "a", "timestamp": 1', '{"user": "b"}'])
    with pytest.raises(Exception):
        scan_json_strict(spark, folder, schemas.ACCELEROMETER_LANDING_TABLE).collect()


def test_registered_table_matches_keys_regardless_of_case(spark):
    folder = _write_lines(tempfile.mkdtemp(prefix="run-"), "a.json", [
        '{"user": "a@example.com", "timeStamp": 10, "x": 1.5, "y": 2, "z": 3}'])
    table = file_jobs.register_strict_json_table(spark, "cadence_test_lake", "accel", folder)
    row = table.first()
    assert (row.user, row.timestamp, row.x) == ("a@example.com", 10, 1.5)
    assert [f.dataType.simpleString() for f in table.schema.fields] == ["string", "bigint", "float", "float", "float"]


def test_json_paths_map_columns_by_position(spark):
    folder = _write_lines(tempfile.mkdtemp(prefix="run-"), "s.json", [
        '{"meta": {"id": "S1"}, "title": "Rain", "d": 200.5}',
        '{"meta": {"id": "S2"}, "title": "Night", "d": 100}',
    ])
    schema = schemas._schema(("song_id", schemas.S), ("title", schemas.S), ("duration", schemas.D))
    rows = scan_json_paths(spark, folder, ["$.meta.id", "$.title", "$.d"], schema).orderBy("song_id").collect()
    assert [tuple(r) for r in rows] == [("S1", "Rain", 200.5), ("S2", "Night", 100.0)]


def test_inferred_and_auto_json(spark):
    folder = _write_lines(tempfile.mkdtemp(prefix="run-"), "c.json", ['{"email": "a", "n": 1}', '{"email": "b"}'])
    inferred = scan_json_inferred(spark, folder)
    assert set(inferred.columns) == {"email", "n"}
    auto = scan_json_auto(spark, folder, schemas._schema(("email", schemas.S), ("n", schemas.L)))
    assert sorted((r.email, r.n) for r in auto.collect()) == [("a", 1), ("b", None)]


def test_backfill_reads_only_folders_in_range(spark, capsys):
    root = tempfile.mkdtemp(prefix="run-") + "/logs"
    df = spark.createDataFrame(
        [("a", "log_data/2025/12/2025-12-01-events.json"), ("b", "log_data/2025/12/2025-12-03-events.json"),
         ("c", "log_data/2025/12/2025-12-09-events.json")], "artist string, source_file string")
    df.write.partitionBy("source_file").json(root)
    got = scan_json_backfill(spark, root, schemas._schema(("artist", schemas.S)), date(2025, 12, 1), date(2025, 12, 7))
    assert sorted(r.artist for r in got.collect()) == ["a", "b"]
    got.explain()
    assert "PartitionFilters: [isnotnull(source_file" in capsys.readouterr().out


def test_tables_append_replace_and_catalog_read(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    create_database(spark, "cadence_test_tables", folder + "/db")
    create_table(spark, "cadence_test_tables.t", schemas._schema(("k", schemas.S), ("v", schemas.I)), if_not_exists=True)
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "x string, y string")
    load_fact(spark, rows, "cadence_test_tables.t")
    load_fact(spark, rows, "cadence_test_tables.t")
    assert scan_catalog_table(spark, "cadence_test_tables", "t").count() == 4
    load_dimension(spark, rows, "cadence_test_tables.t", "insert-delete")
    assert scan_catalog_table(spark, "cadence_test_tables", "t").count() == 2
    insert_select(spark, spark.createDataFrame([("7",)], "y string"), "cadence_test_tables.t", columns=["v"])
    assert sorted((r.k or "", r.v) for r in spark.table("cadence_test_tables.t").collect()) == [
        ("", 7), ("a", 1), ("b", 2)]
    with pytest.raises(Exception, match="cannot load"):
        load_fact(spark, spark.createDataFrame([("c", "x1")], "x string, y string"), "cadence_test_tables.t")


def test_filter_callable_runs_a_python_predicate(spark):
    df = spark.createDataFrame([(1, 0), (2, None), (3, 5)], "id int, consent long")
    kept = filter_callable(df, lambda row: not (row["consent"] == 0))
    assert sorted(r.id for r in kept.collect()) == [2, 3]


def test_consent_reading_of_nulls(spark):
    from cadence.operators.filters import filter_consent
    df = spark.createDataFrame([(1, 0), (2, None), (3, 5)], "id int, c long")
    assert sorted(r.id for r in filter_consent(df, "c").collect()) == [3]
    assert sorted(r.id for r in filter_consent(df, "c", keep_null=True).collect()) == [2, 3]


def test_calendar_helpers(spark):
    from cadence.functions.time import calendar_parts, epoch_ms_to_timestamp
    df = spark.createDataFrame([(1766966400999,)], "ts long")  # 2025-12-29 00:00:00.999 UTC, a Monday
    row = df.select(epoch_ms_to_timestamp("ts").alias("t")).select(
        "t", *[v.alias(k) for k, v in calendar_parts("t").items()]).first()
    assert (row.week, row.year, row.weekday, row.t.microsecond) == (1, 2025, 1, 0)


def test_external_table_over_existing_json(spark):
    from cadence.sinks.tables import create_external_table
    folder = _write_lines(tempfile.mkdtemp(prefix="run-"), "c.json", [
        '{"email": "a@example.com", "serialNumber": "s1", "registrationDate": 5}',
        '{"email": "b@example.com", "serialNumber": "s2"}'])
    create_database(spark, "cadence_test_external")
    schema = schemas._schema(("email", schemas.S), ("serialNumber", schemas.S), ("registrationDate", schemas.L))
    create_external_table(spark, "cadence_test_external.customers", schema, folder)
    rows = sorted(tuple(r) for r in spark.table("cadence_test_external.customers").collect())
    assert rows == [("a@example.com", "s1", 5), ("b@example.com", "s2", None)]


def test_bucketed_clustered_table_keeps_keys_in_one_bucket(spark):
    from cadence.sinks.tables import write_clustered_table
    folder = tempfile.mkdtemp(prefix="run-")
    create_database(spark, "cadence_test_buckets", folder + "/db")
    df = spark.createDataFrame([(s, i, f"t{s}-{i}") for s in range(20) for i in range(5)],
                               "session_id int, item_in_session int, title string")
    stored = write_clustered_table(spark, df, "cadence_test_buckets.items", ["session_id"], ["item_in_session"], 4)
    assert stored.count() == 100
    bucket = F.regexp_extract(F.input_file_name(), r"_(\d{5})(\.c\d+)?\.", 1)
    per_session = (stored.select("session_id", bucket.alias("b")).distinct()
                   .groupBy("session_id").count().collect())
    assert len(per_session) == 20 and all(r["count"] == 1 for r in per_session)
    assert stored.select(bucket.alias("b")).where("b != ''").distinct().count() > 1


def test_cast_text_columns_types_blanks_and_scientific_text(spark):
    from cadence.functions.casts import cast_text_columns
    df = spark.createDataFrame([("1.75948E+12", "246.56954", "", "x"), ("12", "", "3", "")],
                               "ts string, length string, n string, s string")
    schema = schemas._schema(("ts", schemas.L), ("length", schemas.F), ("n", schemas.I), ("s", schemas.S))
    rows = [tuple(r) for r in cast_text_columns(df, schema).collect()]
    assert rows[0][0] == 1759480000000 and rows[0][1] == pytest.approx(246.56954, rel=1e-6)
    assert rows[0][2] is None and rows[1] == (12, None, 3, "")
    bad = spark.createDataFrame([("12x",)], "n string")
    with pytest.raises(Exception, match="cannot load"):
        cast_text_columns(bad, schemas._schema(("n", schemas.I))).collect()


def test_command_line_keeps_existing_output(spark, tiny_dir):
    out = f"{tempfile.mkdtemp(prefix='run-')}/changes"
    command_line(["station_name_changes", tiny_dir, "--out", out])
    first = spark.read.parquet(out).count()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        command_line(["station_name_changes", tiny_dir, "--out", out])
    command_line(["station_name_changes", tiny_dir, "--out", out, "--overwrite"])
    assert spark.read.parquet(out).count() == first



def test_a_session_shares_one_file_in_item_order(spark, tmp_path):
    from cadence.sinks.tables import write_clustered
    rows = spark.range(20_000).selectExpr("id % 97 session_id", "id item_in_session").repartition(8)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_clustered(rows, str(tmp_path / "items"), ["session_id"], ["item_in_session"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    files = [pq.read_table(f).to_pylist() for f in sorted((tmp_path / "items").glob("*.parquet"))]
    sessions = [{r["session_id"] for r in f} for f in files]
    assert len(files) >= 8
    assert sum(map(len, sessions)) == 97
    assert all(f == sorted(f, key=lambda r: (r["session_id"], r["item_in_session"])) for f in files)


def test_the_latest_csv_is_told_by_its_name_across_folders(spark, tmp_path):
    from cadence.sources.files import scan_csv_directory
    for name in ("a/2025-12-02.csv", "b/2025-12-01.csv"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("x\n1\n")
    assert sorted(r.file_name for r in scan_csv_directory(spark, str(tmp_path), ["x"]).collect()) == ["2025-12-01.csv", "2025-12-02.csv"]


def test_a_cut_off_log_line_stops_the_ingest(spark, tmp_path):
    """The broken lines are made up."""
    from cadence.streaming.ingest import ingest_logs
    for i, line in enumerate(('{"ts": 1, "page": "Ho', '{"ts": "abc"}')):
        day = tmp_path / f"logs{i}" / "source_file=2025-10-01-events.json"
        day.mkdir(parents=True)
        (day / "part.json").write_text(line + "\n")
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            ingest_logs(spark, str(day.parent), str(tmp_path / f"out{i}"), str(tmp_path / f"state{i}"))
