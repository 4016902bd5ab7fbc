"""Routes that vehicles drove and the route choices per origin-destination pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators.sequences import neighbours, previous_row
from roadflow.operators.trajectories import on_real_link
from roadflow.operators.trips import ARRIVED, vehicle_trip_outcomes
from roadflow.schemas import STOPPED_MARKERS


def link_entries(traj: DataFrame, stopped=STOPPED_MARKERS, bucket_seconds: int = 3600) -> DataFrame:
    """Rows where a vehicle enters a road link: ``name, t, link, from_link``.

    Null links and markers are dropped; an entry is a road-link row whose
    previous road-link row of the same vehicle is on another link (or does not
    exist); ``from_link`` is the road link it came from (null on the
    vehicle's first link).  The previous row is found per (vehicle, hour of ``t``) with a
    bucket-edge repair, so a vehicle with a very long record never pins one
    task.  Copies of a (vehicle, ``t``) row collapse first, map-side in every
    task, so even a row copied very many times reaches one bucket only once.
    """
    rows = (
        traj.where(on_real_link(F.col("link"), stopped))
        .select("name", "t", "link")
        .dropDuplicates(["name", "t"])
        .withColumn("_bucket", F.floor(F.col("t") / F.lit(bucket_seconds)))
    )
    rows = previous_row(rows, ["name"], ["t"], "_bucket", ["link"])
    entered = ~F.col("prev_exists") | (F.col("prev_link") != F.col("link"))
    return rows.where(entered).select("name", "t", "link", F.col("prev_link").alias("from_link"))


def vehicle_link_paths(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """One row per vehicle: its trip summary and ``path``, the road links it
    drove in order with consecutive repeats collapsed.

    Only link entries are gathered per vehicle, so a path holds one element
    per link change, never one per recorded step; since ``t`` spans one day
    in steps of at least 5 s per vehicle, a path is bounded by 17,280
    entries however large the table grows.  A vehicle that never drove on a
    road link has an empty path.  ``path_links`` is the path's length.
    """
    paths = (
        link_entries(traj, stopped)
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct("t", "link"))).alias("_entries"))
        .select("name", F.transform("_entries", lambda e: e["link"]).alias("path"))
    )
    path = F.coalesce(F.col("path"), F.array().cast("array<string>"))
    return (
        vehicle_trip_outcomes(traj, stopped)
        .join(paths, "name", "left")
        .select(
            "name", "orig", "dest", "departure_t", "last_t", "outcome",
            F.size(path).alias("path_links"), path.alias("path"),
        )
    )


def od_route_choices(paths: DataFrame) -> DataFrame:
    """Route choice per origin-destination pair among trips that arrived.

    For each (``orig``, ``dest``, ``path``): the arrived trips that drove it,
    their share of the pair's arrived trips and their mean trip time in seconds
    (from the first road-link row to the last row, the arrival marker).  The
    aggregate combines map-side before the shuffle, so a busy pair costs one
    partial row per task; the share's window then runs over the few routes of
    each pair.
    """
    routes = (
        paths.where(F.col("outcome") == ARRIVED)
        .groupBy("orig", "dest", "path")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg((F.col("last_t") - F.col("departure_t")).cast("double")).alias("mean_trip_seconds"),
        )
    )
    pair = Window.partitionBy("orig", "dest")
    return routes.select(
        "orig", "dest", "path", "trips",
        (F.col("trips") / F.sum("trips").over(pair)).alias("share"),
        "mean_trip_seconds",
    )


def junction_turn_counts(traj: DataFrame, road_links: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """Turning movements per junction and simulation hour.

    A turn is a vehicle leaving one road link for the next road link it
    drives; it is counted in the hour (of ``t``) in which the vehicle enters
    the new link, at the junction where that link starts.  Per (junction,
    hour, from link, to link): ``turns`` and ``turn_share``, the share of all
    turns out of the from link in that hour (the turning ratio).  Turns are
    counted before they meet the network table, so the join only sees
    aggregated rows.
    """
    turns = (
        link_entries(traj, stopped)
        .where(F.col("from_link").isNotNull())
        .groupBy(F.floor(F.col("t") / 3600).cast("bigint").alias("hour"), "from_link", F.col("link").alias("to_link"))
        .agg(F.count(F.lit(1)).alias("turns"))
    )
    out_of = Window.partitionBy("hour", "from_link")
    starts = road_links.select(F.col("link").alias("to_link"), F.col("start_node").alias("junction"))
    return turns.join(starts, "to_link", "left").select(
        "junction", "hour", "from_link", "to_link", "turns",
        (F.col("turns") / F.sum("turns").over(out_of)).alias("turn_share"),
    )


def trip_delays(traj: DataFrame, road_links: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """Delay of every arrived trip against free flow along its own path.

    ``travel_seconds`` runs from the first road-link row to the arrival marker.
    ``free_flow_seconds`` sums length over free-flow speed for every link the
    vehicle entered (a link driven twice counts twice); it is null when a
    driven link is missing from ``road_links``.  ``delay_seconds`` is their
    difference and ``travel_time_index`` their ratio.  Entries meet the network
    table without a hint, so the planner broadcasts it only while its measured
    size is small and otherwise shuffles both sides on the link.
    """
    ff = road_links.select("link", (F.col("length") / F.col("free_flow_speed")).alias("_ff"))
    per_trip = (
        link_entries(traj, stopped)
        .join(ff, "link", "left")
        .groupBy("name")
        .agg(
            F.sum("_ff").alias("_ff_sum"),
            F.count(F.lit(1)).alias("entered_links"),
            F.count(F.when(F.col("_ff").isNull(), 1)).alias("_unknown"),
        )
    )
    trips = vehicle_trip_outcomes(traj, stopped).where(F.col("outcome") == ARRIVED)
    travel = (F.col("last_t") - F.col("departure_t")).cast("double")
    free_flow = F.when(F.col("_unknown") == 0, F.col("_ff_sum"))
    return (
        trips.join(per_trip, "name")
        .select(
            "name", "orig", "dest", "departure_t", F.col("last_t").alias("arrival_t"), "entered_links",
            travel.alias("travel_seconds"), free_flow.alias("free_flow_seconds"),
        )
        .withColumn("delay_seconds", F.col("travel_seconds") - F.col("free_flow_seconds"))
        .withColumn("travel_time_index", F.col("travel_seconds") / F.col("free_flow_seconds"))
    )


def od_travel_times(delays: DataFrame) -> DataFrame:
    """Travel-time matrix of arrived trips per origin, destination and departure hour.

    From ``trip_delays`` rows: ``trips``, mean, fastest and slowest travel
    seconds, and the mean travel-time index over the trips whose free-flow
    time is known.  One grouped aggregate, combined map-side, so a busy pair
    costs one partial row per task.
    """
    return (
        delays.groupBy("orig", "dest", F.floor(F.col("departure_t") / 3600).cast("bigint").alias("departure_hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("travel_seconds").alias("mean_travel_seconds"),
            F.min("travel_seconds").alias("min_travel_seconds"),
            F.max("travel_seconds").alias("max_travel_seconds"),
            F.avg("travel_time_index").alias("mean_travel_time_index"),
        )
    )


def trip_stops(
    traj: DataFrame, stopped_speed: float = 0.0, stopped=STOPPED_MARKERS, bucket_seconds: int = 3600
) -> DataFrame:
    """Stops per vehicle: ``name, stops, stopped_seconds``.

    Only road-link samples with a known speed are used.  A stop starts at a
    sample with speed at most ``stopped_speed`` whose previous sample was
    moving (or that is the vehicle's first); every stopped sample adds the
    time until the vehicle's next sample.  Neighbours come from (vehicle,
    hour) buckets with an edge repair, so no vehicle pins one task.  Copies of
    a (vehicle, ``t``) sample collapse first, map-side in every task.
    """
    rows = (
        traj.where(on_real_link(F.col("link"), stopped) & F.col("v").isNotNull() & ~F.isnan(F.col("v")))
        .select("name", "t", "v")
        .dropDuplicates(["name", "t"])
        .withColumn("_bucket", F.floor(F.col("t") / F.lit(bucket_seconds)))
    )
    rows = neighbours(rows, ["name"], ["t"], "_bucket", prev_values=["v"], next_values=["t"])
    is_stopped = F.col("v") <= F.lit(stopped_speed)
    starts = is_stopped & (~F.col("prev_exists") | (F.col("prev_v") > F.lit(stopped_speed)))
    waited = F.when(is_stopped & F.col("next_exists"), F.col("next_t") - F.col("t")).otherwise(F.lit(0))
    return rows.groupBy("name").agg(
        F.count(F.when(starts, 1)).alias("stops"),
        F.sum(waited).cast("bigint").alias("stopped_seconds"),
    )
