"""Trip, link-usage and road-network jobs over trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import closures, network, routes, sequences, trips
from roadflow.plans import common


def vehicle_trip_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per vehicle trip: origin, destination, departure, last sighting, links, outcome."""
    return trips.vehicle_trip_outcomes(common.trajectories(spark, tables_dir))


def od_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per origin-destination pair split into arrived, aborted and unfinished."""
    return trips.od_outcome_counts(trips.vehicle_trip_outcomes(common.trajectories(spark, tables_dir)))


def link_occupancy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles and samples per road link and simulation minute."""
    return trips.link_occupancy_series(common.trajectories(spark, tables_dir))


def link_speed_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean observed speed per road link against its free-flow speed."""
    return trips.link_speed_index(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def link_queue_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped vehicles and back-of-queue distance per road link and simulation minute."""
    return trips.link_queue_lengths(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def signal_group_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and stopped share on the links each junction signal group serves, per hour."""
    return trips.signal_group_delays(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def speed_density_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares speed-density line per road link from minute observations."""
    return trips.speed_density_fit(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def vehicle_link_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle trip's summary and the ordered road links it drove."""
    return routes.vehicle_link_paths(common.trajectories(spark, tables_dir))


def od_route_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes driven by arrived trips per origin-destination pair: trips, share, mean trip time."""
    return routes.od_route_choices(routes.vehicle_link_paths(common.trajectories(spark, tables_dir)))


def junction_turn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles turning from each road link to the next per junction and hour, with turning ratios."""
    return routes.junction_turn_counts(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def trip_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops and stopped seconds per vehicle from its ordered road-link samples."""
    return routes.trip_stops(common.trajectories(spark, tables_dir))


def trip_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived trips' travel time against the free-flow time of the links they drove."""
    return routes.trip_delays(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def od_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived trips' travel times per origin, destination and departure hour."""
    return routes.od_travel_times(
        routes.trip_delays(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))
    )


def link_traversal_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete traversals and mean crossing time per link, from trajectories."""
    return sequences.link_traversal_times(common.trajectories(spark, tables_dir))


def od_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of network nodes joined by a directed path, with its fewest hops."""
    return network.od_reachability(common.road_links(spark, tables_dir))


def free_flow_route_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest free-flow travel time between every connected pair of network nodes."""
    return network.free_flow_route_times(common.road_links(spark, tables_dir))


def observed_route_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest travel time between node pairs using observed mean link crossing times."""
    traversal = sequences.link_traversal_times(common.trajectories(spark, tables_dir))
    return network.observed_route_times(common.road_links(spark, tables_dir), traversal)


def link_congestion_episodes(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Runs of consecutive minutes in which a link's mean speed stays below
    ``threshold`` of its free-flow speed."""
    from roadflow.operators.congestion import link_congestion_episodes as episodes

    return episodes(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir), threshold)


def link_flow_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traversals entering each road link per 5-minute window and the flow per lane-hour."""
    from roadflow.operators.congestion import link_flow_rates as flow_rates

    return flow_rates(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def link_travel_time_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossing-time median, 95th percentile, buffer index and planning time index per road link."""
    from roadflow.operators.congestion import link_travel_time_reliability as reliability

    return reliability(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))


def link_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What closing each road link would cost: the quickest way round, and the trips that used it."""
    return closures.link_closure_impact(common.road_links(spark, tables_dir), common.trajectories(spark, tables_dir))
