"""Trip, occupancy and speed summaries computed from trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.trajectories import on_real_link
from roadflow.schemas import STOPPED_MARKERS

ARRIVED, ABORTED, UNFINISHED = "arrived", "aborted", "unfinished"


def trip_summary(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """``vehicle_trip_outcomes`` plus ``first_t``, the vehicle's first row."""
    return _trip_aggregate(traj, stopped)


def vehicle_trip_outcomes(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """One summary per vehicle: origin, destination, departure, last sighting,
    distinct road links used and outcome (arrived, aborted or unfinished).

    All measures are mergeable aggregates, combined map-side before the shuffle
    on ``name``; the distinct link count first reduces to (name, link) pairs.
    """
    return _trip_aggregate(traj, stopped).drop("first_t")


def _trip_aggregate(traj: DataFrame, stopped) -> DataFrame:
    real = on_real_link(F.col("link"), stopped)
    first = F.min_by(F.struct("orig", "dest"), F.struct("t", "orig", "dest"))
    outcome = (
        F.when(F.max((F.col("link") == "trip_end").cast("int")) == 1, F.lit(ARRIVED))
        .when(F.max((F.col("link") == "trip_aborted").cast("int")) == 1, F.lit(ABORTED))
        .otherwise(F.lit(UNFINISHED))
    )
    return (
        traj.groupBy("name")
        .agg(
            first.alias("_od"),
            F.min(F.when(real, F.col("t"))).alias("departure_t"),
            F.max("t").alias("last_t"),
            F.count_distinct(F.when(real, F.col("link"))).alias("links"),
            outcome.alias("outcome"),
            F.min("t").alias("first_t"),
        )
        .select("name", "_od.orig", "_od.dest", "departure_t", "last_t", "links", "outcome", "first_t")
    )


def od_outcome_counts(trips: DataFrame) -> DataFrame:
    """Trips per origin-destination pair, split by outcome."""
    return trips.groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("outcome") == ARRIVED, 1)).alias("arrived"),
        F.count(F.when(F.col("outcome") == ABORTED, 1)).alias("aborted"),
        F.count(F.when(F.col("outcome") == UNFINISHED, 1)).alias("unfinished"),
    )


def link_occupancy_series(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """Distinct vehicles and samples per road link and simulation minute."""
    return (
        traj.where(on_real_link(F.col("link"), stopped))
        .groupBy("link", F.floor(F.col("t") / 60).cast("bigint").alias("minute"))
        .agg(F.count_distinct("name").alias("vehicles"), F.count(F.lit(1)).alias("samples"))
    )


def _known_speed(traj: DataFrame) -> DataFrame:
    return traj.where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))


def link_speed_index(traj: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per road link: samples, mean observed speed and its ratio to free flow.

    Trajectories are reduced to one row per link before they meet the network
    table, so the join only sees aggregated rows.
    """
    per_link = _known_speed(traj).groupBy("link").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("v").alias("mean_speed")
    )
    return road_links.select("link", "free_flow_speed").join(per_link, "link", "left").select(
        "link",
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        "mean_speed",
        "free_flow_speed",
        (F.col("mean_speed") / F.col("free_flow_speed")).alias("speed_index"),
    )


def speed_density_observations(traj: DataFrame, road_links: DataFrame) -> DataFrame:
    """Minute-level observations per road link: mean speed and vehicle density.

    Density is distinct vehicles per kilometre per lane.
    """
    per_minute = (
        _known_speed(traj)
        .groupBy("link", F.floor(F.col("t") / 60).cast("bigint").alias("minute"))
        .agg(F.avg("v").alias("speed"), F.count_distinct("name").alias("_vehicles"))
    )
    return per_minute.join(road_links.select("link", "length", "number_of_lanes"), "link").select(
        "link",
        "minute",
        "speed",
        (F.col("_vehicles") / (F.col("length") / 1000.0) / F.col("number_of_lanes")).alias("density"),
    )


def speed_density_fit(traj: DataFrame, road_links: DataFrame, min_observations: int = 3) -> DataFrame:
    """Least-squares line ``speed = intercept + slope * density`` per road link.

    Links with fewer than ``min_observations`` minutes, or one density only,
    give no row.  The fit uses Spark's regression aggregates, which merge
    per-task moments, so no link's observations are gathered in one place.
    """
    obs = speed_density_observations(traj, road_links)
    return (
        obs.groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.var_pop("density").alias("_var"),
            F.regr_intercept("speed", "density").alias("intercept"),
            F.regr_slope("speed", "density").alias("slope"),
        )
        .where((F.col("observations") >= min_observations) & (F.col("_var") > 0))
        .select("link", "observations", "intercept", "slope")
    )


def link_queue_lengths(traj: DataFrame, road_links: DataFrame, stopped_speed: float = 0.0) -> DataFrame:
    """Standing queues per road link and simulation minute.

    A sample is queued when its known speed is at most ``stopped_speed``.  For
    every (link, minute) with a queued sample: ``queued_vehicles`` (distinct
    vehicle ids), ``back_of_queue_metres`` (link length minus the smallest
    position of a queued sample, the distance from the link's end to the
    furthest-back stopped vehicle) and ``queue_share`` of the link length.
    Samples are reduced per (link, minute) before they meet the network table.
    """
    queued = traj.where(
        on_real_link(F.col("link")) & (F.col("v") <= F.lit(stopped_speed)) & ~F.isnan(F.col("v"))
    )
    per_minute = queued.groupBy("link", F.floor(F.col("t") / 60).cast("bigint").alias("minute")).agg(
        F.count_distinct("name").alias("queued_vehicles"), F.min("x").alias("_back_x")
    )
    back = F.col("length") - F.col("_back_x")
    return per_minute.join(road_links.select("link", "length"), "link").select(
        "link", "minute", "queued_vehicles", back.alias("back_of_queue_metres"),
        (back / F.col("length")).alias("queue_share"),
    )


def signal_group_delays(traj: DataFrame, road_links: DataFrame, stopped_speed: float = 0.0) -> DataFrame:
    """Speed and stopping on the approaches of each junction signal group per hour.

    A link's signal group serves it at its end node, the junction.  Per
    (junction, signal group, simulation hour): ``samples`` of road-link rows
    with a known speed, ``mean_speed`` and ``stopped_share`` (samples at most
    ``stopped_speed``).  Samples are reduced per (link, hour) before they meet
    the network table, and the roll-up to groups adds those partial sums.
    """
    known = _known_speed(traj).where(on_real_link(F.col("link")))
    per_link = known.groupBy("link", F.floor(F.col("t") / 3600).cast("bigint").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("v").alias("_sum_v"),
        F.count(F.when(F.col("v") <= F.lit(stopped_speed), 1)).alias("_stopped"),
    )
    groups = road_links.select("link", F.col("end_node").alias("junction"), "signal_group")
    return (
        per_link.join(groups, "link")
        .groupBy("junction", "signal_group", "hour")
        .agg(F.sum("_n").alias("samples"), F.sum("_sum_v").alias("_sum_v"), F.sum("_stopped").alias("_stopped"))
        .select(
            "junction", "signal_group", "hour", "samples",
            (F.col("_sum_v") / F.col("samples")).alias("mean_speed"),
            (F.col("_stopped") / F.col("samples")).alias("stopped_share"),
        )
    )
