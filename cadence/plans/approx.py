"""Sketch-based estimates for reports at scale.

Every estimate is a mergeable summary computed partially in each task and merged
after the shuffle, so memory per group stays bounded however skewed the data is:

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which count exactly
  while a group holds few values and switch to a fixed-size estimate beyond that;
* quantiles use ``percentile_approx`` summaries with a stated rank error;
* heavy hitters use a frequent-items sketch (``approx_top_k``) with a stated count error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import epoch_ms_to_date
from cadence.operators.filters import filter_song_plays


def distinct_listeners(log_events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per song title (the set of titles is exact).

    ``lg_config_k=14`` gives a relative standard error of about 0.8%.
    """
    plays = filter_song_plays(log_events).where(F.col("userId") != "")
    return plays.groupBy("song").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k)).alias("listeners"))


def daily_active_users(log_events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct users per UTC day over all events with a user id.

    Days are few, so a large sketch (relative standard error about 0.4%) is cheap.
    """
    active = log_events.where(F.col("userId") != "")
    return active.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k)).alias("active_users"))


def session_length_quantiles(log_events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of songs played per session (sessions with no play count 0).

    Sessions are counted exactly with a partial aggregate; the quantile summary over
    the session counts has rank error at most ``1 / accuracy``.
    """
    sessions = (log_events.where(F.col("userId") != "")
                .groupBy("userId", "sessionId")
                .agg(F.count_if(F.col("page") == "NextSong").alias("plays")))
    summary = sessions.agg(F.percentile_approx("plays", list(quantiles), accuracy).alias("q"))
    return summary.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("q").alias("plays"))).alias("z")) \
        .select(F.col("z.quantile").alias("quantile"), F.col("z.plays").cast("bigint").alias("plays"))


def heavy_songs(log_events: DataFrame, support: float = 0.005, error: float = 0.0005,
                max_items_tracked: int = 100000) -> DataFrame:
    """(song, artist) pairs played in at least ``support`` of all plays, with estimated
    counts, from a frequent-items sketch and no exact per-pair count.

    Pairs are kept when their estimate reaches ``support - error`` of all plays; with
    the sketch's count error below ``error * N``, every pair at or above ``support`` is
    kept and none below ``support - 2 * error`` is.
    """
    plays = filter_song_plays(log_events).where(F.col("song").isNotNull())
    top = int(1.0 / (support - error)) + 1
    keyed = plays.select(F.to_json(F.array(F.col("song"), F.col("artist"))).alias("_pair"))
    summary = keyed.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k(_pair, {top}, {max_items_tracked})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.from_json(F.col("t.item"), "array<string>").alias("pair"), F.col("t.count").alias("plays"))
    return (items.where(F.col("plays") >= F.col("n") * (support - error))
            .select(F.col("pair")[0].alias("song"), F.col("pair")[1].alias("artist"),
                    F.col("plays").cast("bigint").alias("plays")))
