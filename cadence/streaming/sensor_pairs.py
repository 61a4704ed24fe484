"""Same-instant pairs of step-trainer and accelerometer readings, found as both arrive.

Both sides are stored by day of reading.  A micro-batch joins its new rows to the other side's rows of the same days, so
a pair is found by whichever reading comes second, however long after the first, and no batch reads the whole history.

A step reading counts once its device's owner has any accelerometer reading.  That one may still be to come, so pairs
are stored for all devices of consenting customers, and the owner's readings are looked up when pairs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType

from cadence import schemas
from cadence.operators.bags import COPIES, count_by_key, expand_copies, with_unit_copies
from cadence.plans import lake
from cadence.session import configure
from cadence.streaming.ingest import file_stream, run_available

DAY_MS = 24 * 60 * 60 * 1000


def _stored(spark: SparkSession, folder: str, columns: StructType) -> DataFrame:
    schema = StructType(list(columns.fields)).add(COPIES, LongType()).add("batch_id", IntegerType()).add("day", IntegerType())
    return spark.read.schema(schema).parquet(folder)


def _days(rows: DataFrame) -> list[int]:
    return [row.day for row in rows.select("day").distinct().collect()]


def sensor_pairs_stream(spark: SparkSession, steps_root: str, readings_root: str, customers: DataFrame, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = 32, available_now: bool = True) -> StreamingQuery:
    """Store the pairs of newly arrived readings under ``sink``; see :func:`read_sensor_pairs`.

    ``customers`` is fixed.  A batch repeated after a failure replaces what it had stored.
    """
    configure(spark)
    trusted = lake.customer_trusted(customers)
    devices = trusted.select("serialNumber").distinct()
    per_email = count_by_key(trusted.select(F.col("email").alias("user")), ["user"])
    steps = file_stream(spark, steps_root, schemas.STEP_TRAINER, "json", "reading_day", max_files_per_trigger)
    readings = file_stream(spark, readings_root, schemas.ACCELEROMETER, "json", "reading_day", max_files_per_trigger)
    both = (steps.drop("reading_day").withColumn("is_step", F.lit(True))
            .unionByName(readings.drop("reading_day").withColumn("is_step", F.lit(False)), allowMissingColumns=True))

    def store(rows: DataFrame, time: str, name: str, batch_id: int) -> None:
        by_day = rows.withColumn("day", F.floor(F.col(time) / DAY_MS).cast("int")).hint("rebalance", "day")
        by_day.write.mode("overwrite").partitionBy("day").parquet(f"{sink}/{name}/batch_id={batch_id}")

    def pair(batch: DataFrame, batch_id: int) -> None:
        store(with_unit_copies(batch.filter("is_step").join(devices, "serialNumber", "left_semi").select(*lake.STEP_COLUMNS)),
              "sensorReadingTime", "steps", batch_id)
        store(batch.filter("not is_step").join(per_email, "user").select(*lake.ACCELEROMETER_COLUMNS, COPIES), "timeStamp", "readings", batch_id)
        all_steps = _stored(batch.sparkSession, f"{sink}/steps", schemas.STEP_TRAINER)
        all_readings = _stored(batch.sparkSession, f"{sink}/readings", schemas.ACCELEROMETER)
        new_steps, new_readings = (rows.filter(F.col("batch_id") == batch_id) for rows in (all_steps, all_readings))
        known_readings = all_readings.filter((F.col("batch_id") <= batch_id) & F.col("day").isin(_days(new_steps)))
        known_steps = all_steps.filter((F.col("batch_id") < batch_id) & F.col("day").isin(_days(new_readings)))
        pairs = lake.sensor_pairs_weighted(new_steps, known_readings).unionByName(lake.sensor_pairs_weighted(known_steps, new_readings))
        pairs.write.mode("overwrite").parquet(f"{sink}/pairs/batch_id={batch_id}")

    writer = both.writeStream.foreachBatch(pair).option("checkpointLocation", checkpoint)
    if available_now:
        return run_available(writer.trigger(availableNow=True).start())
    return writer.trigger(processingTime="10 seconds").start()


def read_sensor_pairs(spark: SparkSession, sink: str, customers: DataFrame) -> DataFrame:
    """All pairs so far whose device belongs to a consenting customer with accelerometer readings.

    A pair appears once for each consenting record of the accelerometer reading's email.
    """
    readings = _stored(spark, f"{sink}/readings", schemas.ACCELEROMETER)
    curated = lake.customers_curated(lake.customer_trusted(customers), readings, semi=True).select("serialNumber").distinct()
    pairs = spark.read.parquet(f"{sink}/pairs").drop("batch_id").join(curated, "serialNumber", "left_semi")
    return expand_copies(pairs.select(*schemas.MACHINE_LEARNING.fieldNames(), COPIES))
