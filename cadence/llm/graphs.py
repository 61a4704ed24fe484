"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.numbering import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex of ``edges`` (``a``, ``b``, both long): ``vertex``, ``root``.

    Alternating star operations (Kiveris and others, 2014): every vertex ties its larger neighbours, then
    its smaller ones, to the smallest vertex it knows, until no edge changes.  Edges stay in the shared
    checkpoint folder between rounds, and a vertex with very many neighbours is only ever reduced to a minimum.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = summary
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(small.filter("a != b").distinct())
