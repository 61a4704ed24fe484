"""The hourly star loaded by date: a scheduled run takes one day's log file, a backfill the files of a range.

Each date owns one partition of the fact, time and user tables.  A run writes its rows to a folder of its own, checks
them, and only then points its dates' partitions there.  So readers see a date as it was or as the run leaves it; a run
that fails changes nothing, one that is tried again replaces its dates, and the order of runs doesn't matter.  Runs of
different dates can't disturb each other.  Folders of replaced runs are left for the storage's own upkeep.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.time import date_in_text
from cadence.operators.filters import filter_song_plays
from cadence.operators.quality import DataQualityError
from cadence.plans import hourly
from cadence.session import configure
from cadence.sinks.tables import create_database, create_table, load_dimension, stage_replace
from cadence.sources.files import scan_json_auto, scan_json_backfill

RUN_DATE = "run_date"
BY_DATE = {"songplays": schemas.HOURLY_SONGPLAYS, "time": schemas.HOURLY_TIME, "user_rows": schemas.HOURLY_USERS}
CATALOGUE = {"staging_songs": schemas.HOURLY_STAGING_SONGS, "songs": schemas.HOURLY_SONGS, "artists": schemas.HOURLY_ARTISTS}


def create_dated_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create what is absent: tables partitioned by run date, the catalogue's tables, and ``users`` over all dates."""
    create_database(spark, database, f"{location}/{database}.db")
    for name, schema in BY_DATE.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({schemas.ddl(schema)}, `{RUN_DATE}` DATE) "
                  f"USING parquet PARTITIONED BY (`{RUN_DATE}`) LOCATION '{location}/{name}'")
    for name, schema in CATALOGUE.items():
        create_table(spark, f"{database}.{name}", schema, if_not_exists=True)
    columns = ", ".join(f"`{name}`" for name in schemas.HOURLY_USERS.fieldNames())
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`users` AS SELECT DISTINCT {columns} FROM `{database}`.`user_rows`")


def load_catalogue(spark: SparkSession, song_path: str, database: str) -> None:
    """Stage the whole song catalogue and replace the song and artist dimensions; an empty catalogue fails."""
    stage_replace(spark, f"{database}.staging_songs", hourly.staging_songs(scan_json_auto(spark, song_path, schemas.RAW_SONG)))
    songs = spark.table(f"{database}.staging_songs")
    if songs.isEmpty():
        raise DataQualityError("the song catalogue is empty")
    load_dimension(spark, hourly.songs(songs), f"{database}.songs", "insert-delete")
    load_dimension(spark, hourly.artists(songs), f"{database}.artists", "insert-delete")


def _write_by_date(df: DataFrame, path: str, required: str | None = None, dealt: bool = False) -> None:
    """Write ``df`` in folders by run date, rows of a date in as few files as their size allows.

    ``dealt`` says that rows come from files of one date each; they needn't be moved then.
    Nulls in ``required`` are counted while rows are written, and fail the load.
    """
    counted = Observation()
    if required:
        df = df.observe(counted, F.count_if(F.col(required).isNull()).alias("nulls"))
    (df if dealt else df.hint("rebalance", RUN_DATE)).write.partitionBy(RUN_DATE).parquet(path)
    if required and counted.get["nulls"]:
        raise DataQualityError(f"{counted.get['nulls']} null values in {required}")


def _publish(spark: SparkSession, table: str, places: dict[date, str], empty: set[date]) -> None:
    """Point the partitions of dates to their new folders, and take out those of dates without rows."""
    def part(day: date) -> str:
        return f"PARTITION (`{RUN_DATE}` = DATE '{day}')"

    known = {date.fromisoformat(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in sorted(known & set(places)):
        spark.sql(f"ALTER TABLE {table} {part(day)} SET LOCATION '{places[day]}'")
    new, gone = sorted(set(places) - known), sorted(known & empty)
    if new:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{part(day)} LOCATION '{places[day]}'" for day in new))
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(map(part, gone)))


def load_dates(spark: SparkSession, log_root: str, song_path: str, database: str, location: str,
               first: date, last: date | None = None) -> DataFrame:
    """Load the log files dated ``first`` to ``last`` (default: one day) and return the fact table.

    Only those files are read; their dates are the ones in their names, whatever the times of their events.  A date
    without a file has no rows afterwards.  The song catalogue is staged anew, so plays match it as it is now.  A null
    session id in the fact, a null level of a user or an empty catalogue fails the run.
    """
    configure(spark)
    last = last or first
    create_dated_tables(spark, database, location)
    load_catalogue(spark, song_path, database)
    run = f"{location}/runs/{first}-{last}-{uuid.uuid4().hex[:12]}"
    files = scan_json_backfill(spark, log_root, schemas.RAW_LOG_EVENT, first, last)
    staged = hourly.staging_events(files.withColumn(RUN_DATE, date_in_text("source_file")), (RUN_DATE,))
    staged.write.parquet(f"{run}/staging_events")
    events = spark.read.schema(staged.schema).parquet(f"{run}/staging_events")

    played = {row[0] for row in filter_song_plays(events).select(RUN_DATE).distinct().collect()}
    if played:
        facts = hourly.songplays(events, spark.table(f"{database}.staging_songs"), (RUN_DATE,))
        _write_by_date(facts, f"{run}/songplays", "sessionid")
        _write_by_date(hourly.users(events, (RUN_DATE,)), f"{run}/user_rows", "level")
        stored = spark.read.schema(facts.schema).parquet(f"{run}/songplays")
        _write_by_date(hourly.time(stored, (RUN_DATE,)), f"{run}/time", dealt=True)
    days = {first + timedelta(days=n) for n in range((last - first).days + 1)}
    for name in BY_DATE:
        _publish(spark, f"`{database}`.`{name}`", {day: f"{run}/{name}/{RUN_DATE}={day}" for day in played}, days - played)
    return spark.table(f"{database}.songplays")
