"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no ring or table is stored.
Walking through the shard counts at which the key would move, the last move below the wanted count is
its shard, so appending a shard moves only the rows that now belong to it (Lamping and Veach, 2014).
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.numbering import cell_starts, stored

#: Moves tried for every key; the few keys that need more get as many as there are shards.
_USUAL_MOVES = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of each key.

    A key is any column; null is a key like any other.  The random draw of a move is the 64-bit hash of
    the key and the shard it moves from, as the top 53 bits over 2^53.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    key = F.xxhash64(key)

    def move(state: Column, _: Column) -> Column:
        at, following = state["at"], state["following"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, following), 11) + 1).cast("double") / float(1 << 53)
        jump = F.least(F.floor((following + 1).cast("double") / draw), F.lit(shards).cast("long"))
        return F.when(following < shards, F.struct(following.alias("at"), jump.alias("following"))).otherwise(
            F.struct(at.alias("at"), following.alias("following")))

    begin = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("following"))
    usual = F.aggregate(F.array_repeat(F.lit(0), min(shards, _USUAL_MOVES)), begin, move)
    if shards > _USUAL_MOVES:
        rest = F.when(usual["following"] < shards, shards).otherwise(0)
        usual = F.aggregate(F.array_repeat(F.lit(0), rest), usual, move)
    return usual["at"].cast("int")


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: int = 24) -> DataFrame:
    """Add ``shard`` (an existing column of that name is replaced).  Every row is kept; equal keys share a shard."""
    return docs.withColumn("shard", jump_shard(F.col(key), shards))


def number_slots(docs: DataFrame, key: str = "doc_id", shard: str = "shard", rows_per_cell: int = 5_000) -> DataFrame:
    """Add ``slot``: the row's place in its shard, gapless from 0, by a hash of the key.

    Shards are numbered in cells of about ``rows_per_cell`` rows, so a shard may be of any size.
    """
    cells = 1 + docs.count() // (rows_per_cell * 8)
    placed = docs.withColumn("_hash", F.xxhash64(key, F.lit(1))).withColumn("_cell", F.pmod("_hash", F.lit(cells)))
    starts = cell_starts(stored(placed.groupBy(shard, "_cell").agg(F.count("*").alias("rows"))), [shard], [], "_cell")
    within = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy("_hash", key))
    return (placed.withColumn("_row", within).join(starts.drop("rows"), [shard, "_cell"])
            .withColumn("slot", F.col("start") + F.col("_row") - 1).drop("_hash", "_cell", "_row", "start"))
