"""Trajectory jobs: scan, filter, tick and publish recorded trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.timefmt import epoch_micros, parse_event_time
from roadflow.operators import events, stats, trajectories as tr
from roadflow.plans import common
from roadflow.sources.topic import publish_topic, read_published
from roadflow.schemas import DEFAULT_INTERVAL, DEFAULT_TOPIC, EVENT_FIELDS


def scan_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded trajectories read with the declared schema."""
    return common.trajectories(spark, tables_dir)


def drop_stopped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trajectory rows without stopped markers; null links and zero speeds are kept."""
    return tr.drop_stopped(common.trajectories(spark, tables_dir))


def slice_interval(spark: SparkSession, tables_dir: str, end: int = 28800, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Trajectory rows of the tick ending at ``end``: ``end - interval < t <= end``."""
    return tr.slice_interval(common.trajectories(spark, tables_dir), end, interval)


def time_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest ``t`` over every trajectory row."""
    return tr.time_horizon(common.trajectories(spark, tables_dir))


def offset_to_time(spark: SparkSession, tables_dir: str, base_time: str = common.DEFAULT_BASE_TIME) -> DataFrame:
    """Each trajectory row's wall time: the base time plus its seconds from the start."""
    return tr.offset_to_time(common.trajectories(spark, tables_dir), base_time)


def to_position_events(spark: SparkSession, tables_dir: str, base_time: str = common.DEFAULT_BASE_TIME) -> DataFrame:
    """Trajectory rows as named position events with time text and event time."""
    return tr.to_position_events(common.trajectories(spark, tables_dir), base_time)


def replay_ticks(spark: SparkSession, tables_dir: str, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Moving trajectory rows with their right-closed publishing tick below the horizon."""
    return tr.replay_ticks(common.trajectories(spark, tables_dir), interval).select("name", "t", "link", "tick")


def published_events(traj: DataFrame, base_time: str, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """The events the replay publishes, with their tick."""
    ticked = tr.replay_ticks(traj, interval)
    return ticked.select("tick", *tr.position_event_columns(base_time))


def tick_link_changelog(
    spark: SparkSession, tables_dir: str, base_time: str = common.DEFAULT_BASE_TIME, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """The changelog the replay would produce with one micro-batch per tick."""
    published = published_events(common.trajectories(spark, tables_dir), base_time, interval)
    return stats.running_changelog(published, "tick")


def trajectory_link_stats(
    spark: SparkSession, tables_dir: str, base_time: str = common.DEFAULT_BASE_TIME, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """End-to-end replay: publish as JSON, decode, and aggregate per link.

    The events really pass through the wire format (encode to UTF-8 JSON, then
    decode with the event schema), so speeds are narrowed as a consumer sees
    them; the topic itself is skipped because it would not change the rows.
    """
    published = published_events(common.trajectories(spark, tables_dir), base_time, interval)
    decoded = events.decode_events(events.to_messages(published), keep=())
    return stats.link_stats(decoded)


def publish_ticks(
    spark: SparkSession,
    tables_dir: str,
    target: str | None,
    fmt: str = "parquet",
    topic: str = DEFAULT_TOPIC,
    base_time: str = common.DEFAULT_BASE_TIME,
    interval: int = DEFAULT_INTERVAL,
    partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish the trajectories' ticks as messages, to a folder or a broker."""
    published = published_events(common.trajectories(spark, tables_dir), base_time, interval)
    messages = events.to_messages(published, keep=("tick",))
    publish_topic(messages, target, fmt, topic, partitions=partitions, order_by=["tick"], options=options, sent_after="tick")


def publish_positions(
    spark: SparkSession,
    tables_dir: str,
    base_time: str = common.DEFAULT_BASE_TIME,
    interval: int = DEFAULT_INTERVAL,
    work_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Replay trajectories as the position topic and read the topic back.

    Moving rows are cut into right-closed ticks below the horizon, rendered as
    events and published as one unkeyed UTF-8 JSON message each, in tick order:
    by offset within a topic partition, by append time across all of them.  The result is the published topic decoded,
    with each event's tick recovered from its time.
    """
    target = common.work_dir(spark, "publish_positions", work_dir) + "/topic"
    publish_ticks(spark, tables_dir, target, base_time=base_time, interval=interval, partitions=partitions)
    decoded = events.decode_events(read_published(spark, target), keep=())
    base = F.lit(base_time).cast("timestamp_ntz")
    t = (epoch_micros(parse_event_time(F.col("time"))) - epoch_micros(base)) / F.lit(1_000_000)
    return decoded.select(tr.tick_of(t, interval).alias("tick"), *EVENT_FIELDS)


def publish_topic_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish every stored raw event as a message and read the topic back decoded."""
    target = common.work_dir(spark, "publish_topic", work_dir) + "/topic"
    publish_topic(events.to_messages(common.raw_store(spark, tables_dir)), target)
    return events.flatten_payload(read_published(spark, target), keep=())
