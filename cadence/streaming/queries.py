"""Continuous versions of the warehouse, lake and bike-share jobs.

All queries read file streams, keep their progress and state in a checkpoint folder,
and write through exactly-once sinks, so a query stopped at any point and restarted
with the same checkpoint neither loses nor repeats rows.  Each function starts its query with
the ``availableNow`` trigger (process what has arrived, then stop); a scheduler that
calls it periodically, or a ``processingTime`` trigger, keeps it continuous.

Counts are kept as totals of each batch that add up when read (see
:mod:`cadence.streaming.totals`), so rows count however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from cadence import schemas
from cadence.functions.time import epoch_ms_to_date, epoch_ms_to_timestamp, epoch_ms_to_timestamp_exact
from cadence.operators.filters import filter_song_plays
from cadence.operators.numbering import number_rows
from cadence.plans import lake, warehouse
from cadence.session import configure
from cadence.streaming.ingest import file_stream, run_available
from cadence.streaming.totals import read_totals, totals_writer
from cadence.streaming.update_log import batch_writer

LOG_EVENT_COLUMNS = schemas.RAW_LOG_EVENT.fieldNames()


def _start(writer, available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    if available_now:
        return run_available(writer.trigger(availableNow=True).start())
    return writer.trigger(processingTime=processing_time).start()


def _log_stream(spark: SparkSession, log_root: str, max_files: int | None) -> DataFrame:
    configure(spark)
    return file_stream(spark, log_root, schemas.RAW_LOG_EVENT, "json", "source_file", max_files)


def songplays_stream(spark: SparkSession, log_root: str, songs: DataFrame, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = 32, available_now: bool = True) -> StreamingQuery:
    """Append warehouse fact rows for newly arrived log files.

    The fixed song catalogue is joined to each micro-batch of plays (a stream-static
    left join); each batch is written to its own folder of the fact table.  ``songplay_id``
    runs from 1 without gaps, in no order within a batch: a batch goes on from the number of
    rows before it, which also holds when it is repeated.
    """
    events = warehouse.staging_events(_log_stream(spark, log_root, max_files_per_trigger))
    catalogue = warehouse.staging_songs(songs).select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"), "song_id", "artist_id")
    plays = filter_song_plays(events)
    joined = plays.join(catalogue, (plays["song"] == catalogue["_title"])
                        & (plays["artist"] == catalogue["_artist_name"]), "left")
    facts = joined.select(epoch_ms_to_timestamp("ts").alias("start_time"), "user_id", "level", "song_id",
                          "artist_id", "session_id", "location", "user_agent")
    write = batch_writer(sink)

    def write_with_ids(batch: DataFrame, batch_id: int) -> None:
        earlier = 0
        if batch_id:
            stored = batch.sparkSession.read.schema(f"{schemas.ddl(schemas.SONGPLAYS)}, batch_id BIGINT").parquet(sink)
            earlier = stored.filter(F.col("batch_id") < batch_id).count()
        numbered = number_rows(batch, [], "songplay_id", first=earlier + 1)
        write(numbered.select("songplay_id", *facts.columns), batch_id)

    writer = facts.writeStream.foreachBatch(write_with_ids).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_songplays(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id").select(*schemas.SONGPLAYS.fieldNames())


HOURLY_PLAYS = {"keys": ["window_start"], "totals": {"plays": "sum"}}
STATION_DEPARTURES = {"keys": ["station_id", "window_start"], "totals": {"departures": "sum"}}


def plays_per_hour_stream(spark: SparkSession, log_root: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = 32, available_now: bool = True) -> StreamingQuery:
    """Plays per event-time clock hour, however late they arrive."""
    plays = filter_song_plays(_log_stream(spark, log_root, max_files_per_trigger))
    ones = plays.select(F.date_trunc("hour", epoch_ms_to_timestamp("ts")).alias("window_start"), F.lit(1).alias("plays"))
    writer = ones.writeStream.foreachBatch(totals_writer(sink, **HOURLY_PLAYS)).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_plays_per_hour(spark: SparkSession, sink: str) -> DataFrame:
    counts = read_totals(spark, sink, **HOURLY_PLAYS)
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "plays")


def station_departures_stream(spark: SparkSession, trips_root: str, sink: str, checkpoint: str,
                              max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Departures per station and start-time clock hour; trips filed in any later month's file are counted."""
    configure(spark)
    trips = file_stream(spark, trips_root, schemas.TRIPS, "csv", "source_file", max_files_per_trigger,
                        header="true", timestampFormat="yyyy-MM-dd HH:mm:ss", escape='"')
    ones = trips.select(F.col("from_station_id").alias("station_id"),
                        F.date_trunc("hour", F.col("start_time").cast("timestamp")).alias("window_start"), F.lit(1).alias("departures"))
    writer = ones.writeStream.foreachBatch(totals_writer(sink, **STATION_DEPARTURES)).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_station_departures(spark: SparkSession, sink: str) -> DataFrame:
    return read_totals(spark, sink, **STATION_DEPARTURES)


def dedup_events_stream(spark: SparkSession, log_root: str, sink: str, checkpoint: str,
                        redelivery_days: int = 8, max_files_per_trigger: int | None = 32,
                        available_now: bool = True) -> StreamingQuery:
    """Load each log event once (all fields but the file equal, NULLs equal), with
    ``first_file``, the earliest file that delivered it.

    Each micro-batch is grouped on every field together with the events already loaded
    whose event date lies within ``redelivery_days`` of the batch, so rows move once; groups
    without a loaded event are new.  Only the loaded table's partitions for those dates are
    read.  The loaded table is partitioned by event date and is the seen-event state: a batch
    replayed after a failure finds its own rows and adds nothing, so progress in the checkpoint
    plus the table give exactly-once loads.
    """
    stream = _log_stream(spark, log_root, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        low = batch.agg(F.min(epoch_ms_to_date("ts"))).first()[0]
        if low is None:
            return
        rows = batch.select(*LOG_EVENT_COLUMNS, F.col("source_file").alias("first_file"), F.lit(False).alias("loaded"))
        try:
            loaded = spark.read.parquet(sink)
        except AnalysisException:
            loaded = None
        if loaded is not None:
            recent = loaded.where(F.col("event_date") >= F.date_sub(F.lit(low), redelivery_days))
            rows = rows.unionByName(recent.select(*LOG_EVENT_COLUMNS, "first_file", F.lit(True).alias("loaded")))
        events = rows.groupBy(*LOG_EVENT_COLUMNS).agg(F.min("first_file").alias("first_file"), F.bool_or("loaded").alias("loaded"))
        firsts = events.where(~F.col("loaded")).drop("loaded").withColumn("event_date", epoch_ms_to_date("ts"))
        firsts.write.mode("append").partitionBy("event_date").parquet(sink)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_dedup_events(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*LOG_EVENT_COLUMNS, "first_file")


PERIOD_GAP_MS = 30 * 60 * 1000
ACTIVITY = {"keys": ["user_id", "stretch"], "totals": {"start_ms": "min", "end_ms": "max", "events": "sum", "plays": "sum"}}


def user_sessions_stream(spark: SparkSession, log_root: str, sink: str, checkpoint: str, gap_ms: int = PERIOD_GAP_MS,
                         max_files_per_trigger: int | None = 32, available_now: bool = True) -> StreamingQuery:
    """Summarise each user's events in stretches of ``gap_ms``, from which activity periods are read.

    Two events in one stretch are less than the gap apart, so they always share a period, and a late one only adds to
    its stretch.
    """
    events = _log_stream(spark, log_root, max_files_per_trigger).where(F.col("userId") != "").select(
        F.col("userId").alias("user_id"), F.floor(F.col("ts") / gap_ms).alias("stretch"), F.col("ts").alias("start_ms"),
        F.col("ts").alias("end_ms"), F.lit(1).alias("events"), (F.col("page") == "NextSong").cast("int").alias("plays"))
    writer = events.writeStream.foreachBatch(totals_writer(sink, **ACTIVITY)).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_user_sessions(spark: SparkSession, sink: str, gap_ms: int = PERIOD_GAP_MS) -> DataFrame:
    """Activity periods of every user, separated by ``gap_ms`` (that of the stream) without an event."""
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    before = F.lag("end_ms").over(in_order)
    begins = F.when(F.col("start_ms") - before < gap_ms, 0).otherwise(1)
    stretches = read_totals(spark, sink, **ACTIVITY).withColumn("begins", begins)
    periods = stretches.withColumn("period", F.sum("begins").over(in_order)).groupBy("user_id", "period").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"), F.sum("plays").alias("plays"))
    return periods.select("user_id", epoch_ms_to_timestamp_exact("start_ms").alias("period_start"),
                          epoch_ms_to_timestamp_exact("end_ms").alias("period_end"), "events", "plays")
