"""Incremental file ingestion with Structured Streaming.

A file-source stream records which files it has processed in its checkpoint, and the
file sink commits each micro-batch's output atomically in its own log.  Running the
stream with ``availableNow`` processes exactly the files that arrived since the last
run and stops; a rerun with no new file adds nothing, and a run stopped part-way
resumes from the last committed batch without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from cadence import schemas
from cadence.plans import lake, warehouse
from cadence.session import configure


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "json",
                partition_column: str | None = None, max_files_per_trigger: int | None = None,
                **options) -> DataFrame:
    """A stream over the files arriving under ``path``.  With ``partition_column`` the
    folders are ``<path>/<column>=<value>/`` and the value becomes a column.  A line that
    does not fit the schema stops the stream."""
    full = schema
    if partition_column:
        full = StructType(list(schema.fields) + [StructField(partition_column, StringType(), True)])
    reader = spark.readStream.schema(full).format(fmt).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def incremental_file_ingest(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], dst: str,
                            checkpoint: str, fmt: str = "parquet", available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Transform newly arrived rows and append them to the file sink ``dst``.

    With ``available_now`` the call processes everything that has arrived and returns
    when done; otherwise it starts a continuing query (``processing_time`` trigger) and
    returns it running.
    """
    writer = (transform(stream).writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", dst))
    if available_now:
        return run_available(writer.trigger(availableNow=True).start())
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def ingest_logs(spark: SparkSession, log_root: str, dst: str, checkpoint: str,
                max_files_per_trigger: int | None = 8, **trigger) -> StreamingQuery:
    """Stage newly arrived daily log files (``<log_root>/source_file=<name>/``) in the
    warehouse staging form plus ``source_file``."""
    configure(spark)
    stream = file_stream(spark, log_root, schemas.RAW_LOG_EVENT, "json", "source_file", max_files_per_trigger)

    def stage(df: DataFrame) -> DataFrame:
        return warehouse.staging_events(df, keep=("source_file",))

    return incremental_file_ingest(stream, stage, dst, checkpoint, "parquet", **trigger)


def ingest_customer_trusted(spark: SparkSession, landing: str, trusted: str, checkpoint: str,
                            **trigger) -> StreamingQuery:
    """Move newly landed customer records that consent to research into the trusted zone."""
    configure(spark)
    stream = file_stream(spark, landing, schemas.CUSTOMER, "json", recursiveFileLookup="true")
    return incremental_file_ingest(stream, lake.customer_trusted, trusted, checkpoint, "json", **trigger)
