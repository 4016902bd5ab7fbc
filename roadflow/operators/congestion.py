"""Congestion episodes: runs of slow minutes on a road link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.models import minute_speeds
from roadflow.operators.sequences import running_totals


def congested_minutes(traj: DataFrame, road_links: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``link, minute, speed_ratio`` for minutes whose mean speed is below
    ``threshold`` times the link's free-flow speed."""
    ratio = F.col("speed") / F.col("free_flow_speed")
    return (
        minute_speeds(traj)
        .join(road_links.select("link", "free_flow_speed"), "link")
        .select("link", "minute", ratio.alias("speed_ratio"))
        .where(F.col("speed_ratio") < F.lit(threshold))
    )


def link_congestion_episodes(
    traj: DataFrame, road_links: DataFrame, threshold: float = 0.5, bucket_minutes: int = 60
) -> DataFrame:
    """Maximal runs of consecutive congested minutes per road link.

    One row per episode: ``link, start_minute, end_minute, minutes`` and
    ``min_speed_ratio`` (the slowest minute's mean speed over free flow).  A
    minute opens an episode when the minute before it is not congested, found
    by an equi-join on (link, minute - 1); each minute then takes the latest
    opening at or before it as its episode, a running maximum computed per
    (link, hour) with a carry across hours, so no task holds a whole link.
    """
    slow = congested_minutes(traj, road_links, threshold)
    before = slow.select("link", (F.col("minute") + 1).alias("minute"), F.lit(True).alias("_follows"))
    marked = slow.join(before, ["link", "minute"], "left").withColumn(
        "_opening", F.when(F.col("_follows").isNull(), F.col("minute"))
    )
    marked = marked.withColumn("_bucket", F.floor(F.col("minute") / F.lit(bucket_minutes)))
    runs = running_totals(marked, ["link"], "minute", "_bucket", maxes=["_opening"])
    return runs.groupBy("link", F.col("run__opening").alias("start_minute")).agg(
        F.max("minute").alias("end_minute"),
        F.count(F.lit(1)).alias("minutes"),
        F.min("speed_ratio").alias("min_speed_ratio"),
    )


def link_flow_rates(traj: DataFrame, road_links: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Traversals entering each road link per window, and the flow per lane-hour.

    One row per road link and window (``window_start`` in simulation seconds)
    with at least one complete traversal entering it: ``entries``,
    ``mean_seconds`` (mean crossing time of those traversals) and
    ``flow_per_lane_hour`` (entries scaled to an hour, divided by the lanes).
    Traversals are aggregated per (link, window) before they meet the network
    table.
    """
    from roadflow.operators.sequences import link_traversals

    window = (F.floor(F.col("entry_t") / F.lit(window_seconds)) * F.lit(window_seconds)).cast("bigint")
    per_window = (
        link_traversals(traj)
        .groupBy("link", window.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.avg((F.col("exit_t") - F.col("entry_t")).cast("double")).alias("mean_seconds"),
        )
    )
    per_hour = F.lit(3600.0 / window_seconds)
    return per_window.join(road_links.select("link", "number_of_lanes"), "link").select(
        "link",
        "window_start",
        "entries",
        "mean_seconds",
        (F.col("entries") * per_hour / F.col("number_of_lanes")).alias("flow_per_lane_hour"),
    )


def link_travel_time_reliability(traj: DataFrame, road_links: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How dependable the crossing time of each road link is.

    Per road link with complete traversals: ``traversals``, ``mean_seconds``,
    approximate ``p50_seconds`` and ``p95_seconds`` of the crossing time, the
    ``buffer_index`` ((p95 - mean) / mean, the extra time a traveller must
    allow to arrive on time 19 times in 20) and the ``planning_time_index``
    (p95 over the free-flow crossing time).  The quantiles come from Spark's
    mergeable quantile summary, so a busy link costs bounded memory per task;
    traversals are aggregated per link before they meet the network table.
    """
    from roadflow.operators.sequences import link_traversals

    seconds = (F.col("exit_t") - F.col("entry_t")).cast("double")
    per_link = (
        link_traversals(traj)
        .groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("traversals"),
            F.avg(seconds).alias("mean_seconds"),
            F.percentile_approx(seconds, [0.5, 0.95], accuracy).alias("_q"),
        )
    )
    free_flow = road_links.select("link", (F.col("length") / F.col("free_flow_speed")).alias("_ff"))
    p95 = F.col("_q")[1]
    return per_link.join(free_flow, "link").select(
        "link",
        "traversals",
        "mean_seconds",
        F.col("_q")[0].alias("p50_seconds"),
        p95.alias("p95_seconds"),
        ((p95 - F.col("mean_seconds")) / F.col("mean_seconds")).alias("buffer_index"),
        (p95 / F.col("_ff")).alias("planning_time_index"),
    )
