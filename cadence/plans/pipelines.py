"""End-to-end loads of the two star schemas into catalog tables.

``warehouse_etl`` resets its seven tables and fills them once.  ``hourly_load`` is
one run of the hourly pipeline: it creates tables only when absent, replaces the
staging tables, appends to the fact table, replaces the dimensions, rebuilds the
time table from the whole accumulated fact table, and then checks quality.  A
rerun over the same files therefore doubles the fact and time tables and leaves
the others unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators.quality import (
    Constraints, Expectation, check_expectations, check_no_nulls, check_row_counts,
)
from cadence.plans import hourly, warehouse
from cadence.sinks.tables import (
    LOAD_MODES, create_database, create_table, drop_table, insert_select, load_dimension,
    load_fact, stage_replace,
)

WAREHOUSE_TABLES = {
    "staging_events": schemas.STAGING_EVENTS, "staging_songs": schemas.STAGING_SONGS,
    "songplays": schemas.SONGPLAYS, "users": schemas.USERS, "songs": schemas.SONGS,
    "artists": schemas.ARTISTS, "time": schemas.TIME,
}

HOURLY_TABLES = {
    "staging_events": schemas.HOURLY_STAGING_EVENTS, "staging_songs": schemas.HOURLY_STAGING_SONGS,
    "songplays": schemas.HOURLY_SONGPLAYS, "users": schemas.HOURLY_USERS, "songs": schemas.HOURLY_SONGS,
    "artists": schemas.HOURLY_ARTISTS, "time": schemas.HOURLY_TIME,
}

# Declared constraints of the hourly star (NOT NULL, primary keys, 32-byte play ids,
# 256-byte text otherwise).
HOURLY_CONSTRAINTS = {
    "songplays": Constraints(not_null=("playid", "start_time", "userid"), primary_key=("playid",),
                             max_length={"playid": 32}),
    "users": Constraints(not_null=("userid",), primary_key=("userid",)),
    "songs": Constraints(not_null=("songid",), primary_key=("songid",)),
    "artists": Constraints(not_null=("artistid",)),
    "time": Constraints(not_null=("start_time",), primary_key=("start_time",)),
}


def row_counts(spark: SparkSession, database: str, names: list[str], label: str = "table_name") -> DataFrame:
    """One row per table with its current row count, read back from storage."""
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias(label), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def warehouse_etl(spark: SparkSession, raw_events: DataFrame, raw_songs: DataFrame, database: str,
                  location: str | None = None) -> DataFrame:
    """Reset the seven warehouse tables, stage both sources, fill fact and dimensions.

    Returns ``(table_name, row_count)`` for the seven tables, counted from storage.
    """
    create_database(spark, database, location)
    for name, schema in WAREHOUSE_TABLES.items():
        drop_table(spark, f"{database}.{name}")
        create_table(spark, f"{database}.{name}", schema)
    t = {name: f"{database}.{name}" for name in WAREHOUSE_TABLES}
    stage_replace(spark, t["staging_events"], warehouse.staging_events(raw_events))
    stage_replace(spark, t["staging_songs"], warehouse.staging_songs(raw_songs))
    events, songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])
    insert_select(spark, warehouse.songplays(events, songs), t["songplays"])
    insert_select(spark, warehouse.users(events), t["users"])
    insert_select(spark, warehouse.songs(songs), t["songs"])
    insert_select(spark, warehouse.artists(songs), t["artists"])
    insert_select(spark, warehouse.time(events), t["time"])
    return row_counts(spark, database, list(WAREHOUSE_TABLES))


def create_hourly_tables(spark: SparkSession, database: str, location: str | None = None) -> dict[str, str]:
    """Create the namespace and the seven hourly tables when absent; return their names."""
    create_database(spark, database, location)
    names = {}
    for name, schema in HOURLY_TABLES.items():
        names[name] = f"{database}.{name}"
        create_table(spark, names[name], schema, if_not_exists=True)
    return names


def default_hourly_checks(spark: SparkSession, database: str) -> None:
    """Fail unless songplays.sessionid and users.level have no NULLs and artists and songs are non-empty."""
    def table(name: str) -> DataFrame:
        return spark.table(f"`{database}`.`{name}`")

    check_no_nulls({"songplays": table("songplays"), "users": table("users")},
                   {"songplays": ["sessionid"], "users": ["level"]})
    check_row_counts({"artists": table("artists"), "songs": table("songs")})


def hourly_load(spark: SparkSession, raw_events: DataFrame, raw_songs: DataFrame, database: str,
                location: str | None = None, fact_mode: str = "append",
                dimension_mode: str = "insert-delete", checks=default_hourly_checks) -> DataFrame:
    """One hourly run; returns ``(table_name, row_count)`` for the seven tables afterwards."""
    if fact_mode not in ("append", "replace"):
        raise ValueError(f"unknown fact load mode {fact_mode!r}")
    if dimension_mode not in LOAD_MODES:
        raise ValueError(f"unknown dimension load mode {dimension_mode!r}")
    t = create_hourly_tables(spark, database, location)
    stage_replace(spark, t["staging_events"], hourly.staging_events(raw_events))
    stage_replace(spark, t["staging_songs"], hourly.staging_songs(raw_songs))
    events, songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])
    load_fact(spark, hourly.songplays(events, songs), t["songplays"], append_only=fact_mode == "append")
    load_dimension(spark, hourly.users(events), t["users"], dimension_mode)
    load_dimension(spark, hourly.songs(songs), t["songs"], dimension_mode)
    load_dimension(spark, hourly.artists(songs), t["artists"], dimension_mode)
    load_dimension(spark, hourly.time(spark.table(t["songplays"])), t["time"], "insert-delete")
    if checks is not None:
        checks(spark, database)
    return row_counts(spark, database, list(HOURLY_TABLES))


def original_quality_tests(database: str) -> list[Expectation]:
    """The pipeline's four original tests, with their original expectations: no NULL
    session ids, no NULL levels, and zero rows in artists and in songs (so any
    successful load fails the last two)."""
    return [
        Expectation("songplays_null_sessionid",
                    f"SELECT COUNT(*) FROM `{database}`.songplays WHERE sessionid IS NULL", 0),
        Expectation("users_null_level", f"SELECT COUNT(*) FROM `{database}`.users WHERE level IS NULL", 0),
        Expectation("artists_rows", f"SELECT COUNT(*) FROM `{database}`.artists", 0),
        Expectation("songs_rows", f"SELECT COUNT(*) FROM `{database}`.songs", 0),
    ]


def run_quality_tests(spark: SparkSession, database: str, fail_fast: bool = True) -> DataFrame:
    return check_expectations(spark, original_quality_tests(database), fail_fast=fail_fast)
