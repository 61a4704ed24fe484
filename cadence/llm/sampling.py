"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.numbering import small_side, stored


def sample_by_label(docs: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each non-null ``label``, with its ``_slot``.

    Rows fall into slots by a hash of ``doc_id``, and each slot gives its row of smallest hash, so the sample is spread
    over all rows and doesn't depend on partitioning.  Only ids and labels are read to choose it.
    """
    rows = (docs.filter(F.col(label).isNotNull()).withColumn("_hash", F.xxhash64("doc_id"))
            .withColumn("_slot", F.pmod("_hash", F.lit(most))))
    chosen = rows.groupBy(label, "_slot").agg(F.min("_hash").alias("_hash"))
    return rows.join(small_side(stored(chosen)), [label, "_slot", "_hash"]).drop("_hash")
