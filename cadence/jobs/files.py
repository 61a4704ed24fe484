"""End-to-end jobs over raw files: JSON logs and song records, lake landing zones,
daily event CSVs and trip CSVs.

Every job takes folder paths.  Daily files are expected as partition folders
(``<root>/source_file=<name>/`` or ``<root>/file_name=<name>/``); a date or month
filter on that column is applied before any file is opened.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.jobs.lookups import LAYOUT
from cadence.plans import lake, lookups, pipelines, warehouse
from cadence.plans.bikeshare import station_traffic
from cadence.session import configure
from cadence.sinks.files import sink_csv_quoted, sink_json
from cadence.sinks.tables import (
    clustered, create_database, create_table, drop_table, insert_select, stage_replace,
)
from cadence.sources.files import (
    scan_csv_directory, scan_csv_month, scan_csv_typed, scan_json_auto, scan_json_backfill, scan_json_paths,
)

# Lake zone folders, as (entity, zone).
ZONES = {
    "customer_landing": ("customer", "landing"),
    "accelerometer_landing": ("accelerometer", "landing"),
    "step_trainer_landing": ("step_trainer", "landing"),
    "customer_trusted": ("customer", "trusted"),
    "accelerometer_trusted": ("accelerometer", "trusted"),
    "customers_curated": ("customer", "curated"),
    "step_trainer_trusted": ("step_trainer", "trusted"),
    "machine_learning_curated": ("machine_learning", "curated"),
}


def zone_path(root: str, dataset: str) -> str:
    entity, zone = ZONES[dataset]
    return f"{root.rstrip('/')}/{entity}/{zone}"


def run_warehouse_etl(spark: SparkSession, log_path: str, song_path: str, database: str,
                      location: str | None = None) -> DataFrame:
    """Reset, stage and fill the warehouse star from JSON logs and song records.

    Logs are read with their declared schema; song records by matching keys to the
    staging column names.  Returns row counts of the seven tables.
    """
    configure(spark)
    events = scan_json_auto(spark, log_path, schemas.RAW_LOG_EVENT)
    songs = scan_json_auto(spark, song_path, schemas.RAW_SONG)
    return pipelines.warehouse_etl(spark, events, songs, database, location)


def run_hourly_load(spark: SparkSession, log_path: str, song_path: str, database: str,
                    location: str | None = None, **options) -> DataFrame:
    """One hourly load from JSON logs and song records (see ``pipelines.hourly_load``)."""
    configure(spark)
    events = scan_json_auto(spark, log_path, schemas.RAW_LOG_EVENT)
    songs = scan_json_auto(spark, song_path, schemas.RAW_SONG)
    return pipelines.hourly_load(spark, events, songs, database, location, **options)


def run_lake_curation(spark: SparkSession, root: str) -> DataFrame:
    """The five lake jobs in dependency order, each reading the zones it depends on and
    overwriting its own zone with JSON lines.  Returns row counts per dataset.

    Personal customer fields never reach the sensor zones; the training pairs keep the
    reading's ``user`` (an email), as the dataset is defined.
    """
    configure(spark)
    read = {
        "customer": lambda p: spark.read.schema(schemas.CUSTOMER).json(p, mode="FAILFAST"),
        "accelerometer": lambda p: spark.read.schema(schemas.ACCELEROMETER).json(p, mode="FAILFAST"),
        "step_trainer": lambda p: spark.read.schema(schemas.STEP_TRAINER).json(p, mode="FAILFAST"),
    }
    customers = read["customer"](zone_path(root, "customer_landing"))
    readings = read["accelerometer"](zone_path(root, "accelerometer_landing"))
    steps = read["step_trainer"](zone_path(root, "step_trainer_landing"))

    sink_json(lake.customer_trusted(customers), zone_path(root, "customer_trusted"), mode="overwrite")
    trusted = read["customer"](zone_path(root, "customer_trusted"))
    sink_json(lake.accelerometer_trusted(readings, trusted), zone_path(root, "accelerometer_trusted"),
              mode="overwrite")
    sink_json(lake.customers_curated(trusted, readings), zone_path(root, "customers_curated"), mode="overwrite")
    curated = read["customer"](zone_path(root, "customers_curated"))
    sink_json(lake.step_trainer_trusted(steps, curated), zone_path(root, "step_trainer_trusted"),
              mode="overwrite")
    step_trusted = read["step_trainer"](zone_path(root, "step_trainer_trusted"))
    accel_trusted = read["accelerometer"](zone_path(root, "accelerometer_trusted"))
    sink_json(lake.machine_learning_curated(step_trusted, accel_trusted),
              zone_path(root, "machine_learning_curated"), mode="overwrite")

    # Each zone was just written by this run as JSON lines (one record per line, newlines
    # inside strings escaped), so counting its lines counts its records without parsing them.
    counts = []
    for dataset in ("customer_trusted", "accelerometer_trusted", "customers_curated", "step_trainer_trusted",
                    "machine_learning_curated"):
        zone = spark.read.text(zone_path(root, dataset))
        counts.append(zone.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(dataset).alias("dataset"),
                                                                            "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def consolidate_event_files(spark: SparkSession, csv_root: str, out_path: str) -> DataFrame:
    """Merge every daily event CSV under ``csv_root`` into one quoted CSV file set of song
    plays with the eleven lookup columns, and return it read back as text."""
    configure(spark)
    raw = scan_csv_directory(spark, csv_root, schemas.EVENT_CSV_COLUMNS)
    sink_csv_quoted(lookups.consolidate_events(raw), out_path)
    return read_consolidated(spark, out_path)


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    """The consolidated play file set, every field as text."""
    df = (spark.read.schema(", ".join(f"`{c}` STRING" for c in schemas.CONSOLIDATED_COLUMNS))
          .option("header", True).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.CONSOLIDATED_COLUMNS])


def build_lookup_tables(spark: SparkSession, csv_root: str, database: str, location: str) -> DataFrame:
    """Consolidate the daily CSVs, then build the three keyed tables in ``database``.

    Tables are created when absent and their contents replaced, each stored ordered by
    its partition key and clustering key.  Returns row counts of the consolidated file
    set and the three tables.
    """
    configure(spark)
    consolidated = consolidate_event_files(spark, csv_root, f"{location}/consolidated")
    raw = scan_csv_directory(spark, csv_root, schemas.EVENT_CSV_COLUMNS)
    create_database(spark, database, f"{location}/{database}.db")
    built = {
        "artist_songs": lookups.session_item_table(raw),
        "artist_songs_users": lookups.user_session_table(raw),
        "user_songs": lookups.song_user_table(raw),
    }
    counts = [consolidated.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("consolidated").alias("table_name"), "row_count")]
    for name, df in built.items():
        table = f"{database}.{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` "
                  f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}) USING parquet")
        insert_select(spark, clustered(df, *LAYOUT[name]), table, overwrite=True)
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def bikeshare_load(spark: SparkSession, trips_root: str, stations_path: str, database: str,
                   location: str | None = None) -> DataFrame:
    """Drop and create the typed trips and stations tables, load every CSV (header skipped,
    columns by position, a malformed line fails), and store the station traffic table.
    Returns row counts of trips, stations and station_traffic."""
    configure(spark)
    create_database(spark, database, location)
    for name, schema in (("trips", schemas.TRIPS), ("stations", schemas.STATIONS)):
        drop_table(spark, f"{database}.{name}")
        create_table(spark, f"{database}.{name}", schema)
    insert_select(spark, scan_csv_typed(spark, trips_root, schemas.TRIPS), f"{database}.trips")
    insert_select(spark, scan_csv_typed(spark, stations_path, schemas.STATIONS), f"{database}.stations")
    drop_table(spark, f"{database}.station_traffic")
    station_traffic(spark.table(f"{database}.trips")).write.saveAsTable(f"{database}.station_traffic")
    return pipelines.row_counts(spark, database, ["trips", "stations", "station_traffic"])


def trips_month_load(spark: SparkSession, trips_root: str, database: str, year: int, month: int,
                     location: str | None = None) -> DataFrame:
    """Append one year/month file of trips (read from its own folder only) to the trips
    table, creating it if absent; returns that month's rows.  The table is partitioned by
    ``file_month``, and loading a month again replaces its partition."""
    configure(spark)
    create_database(spark, database, location)
    table, file_month = f"{database}.trips", f"{year:04d}-{month:02d}"
    month_rows = scan_csv_month(spark, trips_root, schemas.TRIPS, year, month).select(
        *schemas.TRIPS.fieldNames(), F.lit(file_month).alias("file_month"))
    if spark.catalog.tableExists(table):
        month_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
    else:
        month_rows.write.partitionBy("file_month").saveAsTable(table)
    return spark.table(table).where(F.col("file_month") == file_month).drop("file_month")


def log_backfill_range(spark: SparkSession, log_root: str, start: date, end: date) -> DataFrame:
    """Staged log rows, with their file, of every daily file dated ``start`` to ``end``.

    The date comes from the file's name, so late rows filed in the range are included
    and rows of those dates filed later are not.  Dates without a file are skipped;
    the filter on the partition column means other days' folders are never read.
    """
    configure(spark)
    in_range = scan_json_backfill(spark, log_root, schemas.RAW_LOG_EVENT, start, end, "source_file")
    return warehouse.staging_events(in_range, keep=("source_file",))


def register_strict_json_table(spark: SparkSession, database: str, name: str, location: str,
                               schema=schemas.ACCELEROMETER_LANDING_TABLE,
                               database_location: str | None = None) -> DataFrame:
    """Register ``database.name`` over existing JSON-lines files so that declared columns
    match keys regardless of case and a malformed line fails the read.

    A table that is already registered stays as it is.  JSON tables match keys case-sensitively, so the table is a view over a strict,
    case-folding parse of the files (see ``scan_json_strict``).
    """
    configure(spark)
    create_database(spark, database, database_location)
    cols = []
    for f in schema.fields:
        t = f.dataType.simpleString()
        v = f"m['{f.name.lower()}']"
        cols.append(f"CASE WHEN {v} IS NULL THEN CAST(NULL AS {t}) ELSE coalesce(try_cast({v} AS {t}), "
                    f"CAST(raise_error(concat('{f.name}: cannot load ', {v})) AS {t})) END AS `{f.name}`")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS
        SELECT {', '.join(cols)}
        FROM (SELECT transform_keys(from_json(value, 'map<string,string>', map('mode', 'FAILFAST')),
                                    (k, v) -> lower(k)) AS m
              FROM text.`{location}` WHERE trim(value) <> '')""")
    return spark.table(f"`{database}`.`{name}`")


def register_lake_tables(spark: SparkSession, root: str, database: str, database_location: str | None = None) -> dict[str, DataFrame]:
    """Register the sensor lake's declared tables over the JSON lines of their zones and return them by name."""
    return {name: register_strict_json_table(spark, database, name, zone_path(root, name), schema, database_location)
            for name, schema in schemas.LAKE_TABLES.items()}


def read_json_paths(spark: SparkSession, path: str) -> list[str]:
    """The paths in a file of the form ``{"jsonpaths": ["$.artist", "$['auth']", ...]}``."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)["jsonpaths"]


def stage_events_by_paths(spark: SparkSession, log_path: str, paths_file: str, database: str, location: str | None = None) -> DataFrame:
    """Empty the warehouse's event staging table and load the log files through a file of JSON paths.

    The first path fills the first column, and so on, whatever their names.  A key that a line lacks gives NULL; a malformed
    line, or a value that doesn't fit its column, fails the load.
    """
    configure(spark)
    table = f"{database}.staging_events"
    create_database(spark, database, location)
    create_table(spark, table, schemas.STAGING_EVENTS, if_not_exists=True)
    stage_replace(spark, table, scan_json_paths(spark, log_path, read_json_paths(spark, paths_file), schemas.STAGING_EVENTS))
    return spark.table(table)
