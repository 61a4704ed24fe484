"""Bike-share trips and stations: traffic, data audits, duration quantiles and station rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint_root


def _ts(c: str):
    """Trip times as session-zone timestamps (files may carry zone-less timestamps)."""
    return F.col(c).cast("timestamp")


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per (station id, departure name) for stations with both.

    Each side is counted per station id first (partial aggregates), the distinct
    (id, name) pairs of departing trips are taken once, and the three small results
    are joined; no trip row is joined to another.  A station renamed during the
    period gives two rows with equal counts.
    """
    departures = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures"))
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return (names.join(departures, "station_id").join(arrivals, "station_id")
            .select("station_id", "station_name", "num_departures", "num_arrivals"))


def station_name_changes(trips: DataFrame) -> DataFrame:
    """Stations whose trips show two or more distinct names (departure or arrival side),
    with the names sorted by code point."""
    pairs = (trips.select(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("name"))
             .unionByName(trips.select(F.col("to_station_id").alias("station_id"),
                                       F.col("to_station_name").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    per_station = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"))
    return per_station.where(F.col("name_count") >= 2)


def elapsed_seconds(start: str = "start_time", end: str = "end_time"):
    """End minus start in seconds, exact to the microsecond, as ``decimal(18,6)``."""
    micros = (F.unix_micros(_ts(end)) - F.unix_micros(_ts(start))).cast("decimal(20,0)")
    return (micros / F.lit(1000000).cast("decimal(7,0)")).cast("decimal(18,6)")


def trip_duration_mismatch(trips: DataFrame) -> DataFrame:
    """Trips whose recorded duration differs from end minus start."""
    with_elapsed = trips.select("trip_id", "tripduration", elapsed_seconds().alias("elapsed_seconds"))
    return with_elapsed.where(F.col("tripduration") != F.col("elapsed_seconds"))


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile trip duration per departure station.

    ``percentile_approx`` keeps a bounded summary per station and merges partial
    summaries across tasks, so a very busy station costs no more memory than a quiet
    one; its rank error is at most ``1 / accuracy``.
    """
    q = F.percentile_approx(F.col("tripduration").cast("double"), [0.5, 0.9], accuracy)
    per_station = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(q.alias("q"))
    return per_station.select("station_id", F.col("q")[0].alias("median_duration"),
                              F.col("q")[1].alias("p90_duration"))


def station_flow_rank(trips: DataFrame, stations: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-6, max_iterations: int = 500) -> DataFrame:
    """Stationary flow rank (PageRank with uniform teleport and dangling redistribution)
    over the weighted station-to-station trip graph.

    Nodes are all known stations plus every station seen on a trip.  The trips are
    reduced once to ``(src, dst, share of src's departures)``; each iteration joins the
    ranks to that edge table and sums contributions per destination.  Each iteration's
    ranks are checkpointed to the shared checkpoint folder, which keeps the plan a fixed
    size and lets a lost executor resume from the last iteration; one small aggregate per
    iteration returns the rank mass of stations without departures (spread evenly over
    all nodes next time) and the largest relative change, checked against ``tolerance``.
    """
    checkpoint_root(trips.sparkSession)
    ids = (stations.select(F.col("id").alias("id"))
           .unionByName(trips.select(F.col("from_station_id").alias("id")))
           .unionByName(trips.select(F.col("to_station_id").alias("id")))
           .where(F.col("id").isNotNull()).distinct())
    weights = trips.groupBy(F.col("from_station_id").alias("src"), F.col("to_station_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    edges = (weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .checkpoint())
    nodes = (ids.join(out.select(F.col("src").alias("id"), F.lit(False).alias("_has_out")), "id", "left")
             .select("id", F.col("_has_out").isNull().alias("dangling")).checkpoint())
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if("dangling").alias("d")).first()
    n = stats["n"]
    ranks = nodes.select("id", "dangling", F.lit(1.0 / n).alias("r"))
    dangling_mass = stats["d"] / n
    for _ in range(max_iterations):
        contrib = (edges.join(ranks.select(F.col("id").alias("src"), "r"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        ranks = (ranks.select("id", "dangling", F.col("r").alias("r_prev"))
                 .join(contrib, "id", "left")
                 .select("id", "dangling",
                         (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("r"), "r_prev")
                 .checkpoint())
        step = ranks.agg(F.max(F.abs(F.col("r") - F.col("r_prev")) / F.col("r")).alias("change"),
                         F.sum(F.when(F.col("dangling"), F.col("r")).otherwise(0.0)).alias("mass")).first()
        dangling_mass = step["mass"] or 0.0
        ranks = ranks.drop("r_prev")
        if step["change"] is not None and step["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    return ranks.select(F.col("id").alias("station_id"), F.col("r").alias("rank"))


def station_hourly_balance(trips: DataFrame) -> DataFrame:
    """Per station and clock hour: departures (by start time), arrivals (by end time) and
    the net flow, arrivals minus departures, for planning bike rebalancing.

    Departures and arrivals are stacked as signed rows and summed in one aggregate, a
    single shuffle with map-side partial sums and no join.
    """
    departures = trips.select(F.col("from_station_id").alias("station_id"),
                              F.date_trunc("hour", _ts("start_time")).alias("hour_start"),
                              F.lit(1).alias("d"), F.lit(0).alias("a"))
    arrivals = trips.select(F.col("to_station_id").alias("station_id"),
                            F.date_trunc("hour", _ts("end_time")).alias("hour_start"),
                            F.lit(0).alias("d"), F.lit(1).alias("a"))
    per_hour = departures.unionByName(arrivals).groupBy("station_id", "hour_start").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    return per_hour.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """How often bikes were moved between two stations without a trip: ``moved_from_id``, ``moved_to_id`` and ``moves``.

    A bike that starts a trip elsewhere than its trip before ended was moved in between.
    """
    before = F.lag("to_station_id").over(Window.partitionBy("bikeid").orderBy("start_time", "trip_id"))
    starts = trips.select(before.alias("moved_from_id"), F.col("from_station_id").alias("moved_to_id"))
    return starts.filter("moved_from_id <> moved_to_id").groupBy("moved_from_id", "moved_to_id").agg(F.count("*").alias("moves"))
