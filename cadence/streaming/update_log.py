"""A sink that keeps each micro-batch of a stream in a folder of its own, ``batch_id=<n>``.

A batch replayed after a failure rewrites only its own folder, so the result is the same however often it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write
