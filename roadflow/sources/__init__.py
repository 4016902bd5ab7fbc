"""Scans, topic sources and topic sinks."""

from roadflow.sources.tables import (
    read_declared,
    scan_raw_store,
    scan_road_links,
    scan_stats_changelog,
    scan_topic,
    scan_trajectories,
)
from roadflow.sources.topic import (
    kafka_options,
    land_topic,
    publish_topic,
    read_published,
    stream_topic,
)

__all__ = [
    "kafka_options",
    "land_topic",
    "publish_topic",
    "read_declared",
    "read_published",
    "scan_raw_store",
    "scan_road_links",
    "scan_stats_changelog",
    "scan_topic",
    "scan_trajectories",
    "stream_topic",
]
