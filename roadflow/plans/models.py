"""Model jobs over trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import models, trip_times
from roadflow.plans import common


def trip_abort_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of whether trips abort, from origin, destination and departure."""
    return models.trip_abort_predictions(common.trajectories(spark, tables_dir))


def link_speed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per link 1 to 3 minutes ahead, for held-out minutes and for those still to come."""
    return models.link_speed_forecast(common.trajectories(spark, tables_dir))


def trip_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel times predicted at departure, for held-out trips and the vehicles still under way."""
    return trip_times.trip_time_predictions(common.trajectories(spark, tables_dir), common.road_links(spark, tables_dir))
