"""Table loaders and default parameters shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import new_work_dir, table_path
from roadflow.sources.tables import (
    scan_raw_store,
    scan_road_links,
    scan_stats_changelog,
    scan_topic,
    scan_trajectories,
)

# Example report window (day-first, inclusive), compared as moments.
DEFAULT_RANGE = ("30/05/2024 12:00:00", "02/06/2024 12:00:00")
# Example report window compared as text, the way a string index orders it.
DEFAULT_TEXT_RANGE = ("01/06/2024 00:00:00", "26/06/2024 00:00:00")
# Wall time of simulation second 0 when trajectories are replayed.
DEFAULT_BASE_TIME = "2024-06-01 00:00:00"


def trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_trajectories(spark, table_path(tables_dir, "trajectories"))


def road_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_road_links(spark, table_path(tables_dir, "road_links"))


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_topic(spark, table_path(tables_dir, "position_messages"))


def raw_store(spark: SparkSession, tables_dir: str, keep_id: bool = False) -> DataFrame:
    return scan_raw_store(spark, table_path(tables_dir, "raw_positions"), keep_id=keep_id)


def changelog(spark: SparkSession, tables_dir: str, keep_id: bool = False) -> DataFrame:
    return scan_stats_changelog(spark, table_path(tables_dir, "link_stats_log"), keep_id=keep_id)


def work_dir(spark: SparkSession, job: str, given: str | None) -> str:
    return given.rstrip("/") if given else new_work_dir(spark, job)
