"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  Its documents, ordered by size, are laid on a line, each
as long as the copies expected of it (target over source size).  With one random offset per source, a
document is taken once for every whole number its stretch crosses.  As neighbours on the line have
nearly equal sizes, the words taken differ from the target by about one document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.numbering import cell_starts, small_side, stored
from cadence.llm.text import word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to its ``source_size``.

    Sources in code point order (null last) take the ``weights`` in turn and share ``share`` times all
    words.  A target stops at ``most`` times its source's size, and what it leaves is shared by weight
    among the others.  Sources are sorted by the level at which they stop, so one pass finds them all.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    stops = Window.orderBy("_stop", "source")
    everywhere = Window.partitionBy()
    earlier, onward = stops.rowsBetween(Window.unboundedPreceding, -1), stops.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) * share
             - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))) / F.sum("_weight").over(onward)
    return (sizes.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * float(most))
            .withColumn("_stop", F.col("_most") / F.col("_weight")).withColumn("_level", level)
            .withColumn("_full", F.col("_stop") <= F.col("_level"))
            .withColumn("_shared", F.max(F.when(~F.col("_full"), F.col("_level"))).over(everywhere))
            .withColumn("target", F.when(F.col("_full"), F.col("_most")).otherwise(F.col("_shared") * F.col("_weight")))
            .drop("_weight", "_most", "_stop", "_level", "_full", "_shared"))


def copies_to_take(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                   seed: int = 17, rows_per_cell: int = 5_000) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    All rows are kept, those to be taken 0 times too.  A null text has size 0.  Documents of equal size
    are ordered by a hash of ``doc_id`` and text, so a rerun takes the same ones, also where ids are missing or
    repeated; of equal rows any is taken.  Columns of these names are replaced.
    """
    cells = 1 + docs.count() // rows_per_cell
    sized = (docs.withColumn("size", word_count(F.col("text")))
             .withColumn("_key", F.concat(F.when(F.col("source").isNull(), "").otherwise("="), F.coalesce("source", F.lit(""))))
             .withColumn("_hash", F.xxhash64("doc_id", "text", F.lit(seed))).withColumn("_cell", F.pmod("_hash", F.lit(cells))))
    counts = stored(sized.groupBy("_key", "size", "_cell").agg(F.count("*").alias("rows"), F.first("source").alias("source")))
    sources = counts.groupBy("_key").agg(F.first("source").alias("source"), F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = stored(source_targets(sources, weights, share, most).drop("source"))
    starts = cell_starts(counts.drop("source"), ["_key"], ["size"], "_cell").drop("rows").join(small_side(targets), "_key")
    within = F.row_number().over(Window.partitionBy("_key", "size", "_cell").orderBy("_hash", "doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.shiftrightunsigned(F.xxhash64("_key", F.lit(seed)), 11) / F.lit(float(1 << 53))
    place = F.col("start") + F.col("_row")
    crossed = F.floor(place * F.col("_expected") + offset) - F.floor((place - 1) * F.col("_expected") + offset)
    return (sized.withColumn("_row", within).drop("source_size", "target", "start").join(starts, ["_key", "size", "_cell"])
            .withColumn("_expected", expected)
            .withColumn("copies", F.least(crossed, F.ceil("_expected")).cast("int"))
            .drop("_key", "_hash", "_cell", "_row", "_expected", "start"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with the columns of ``docs``, whatever their names.

    A null text has no words to take: such documents are taken like others of size 0.  An empty table stays empty.
    """
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("_document"))
    repeated = copies_to_take(whole, **settings).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select("_document.*")
