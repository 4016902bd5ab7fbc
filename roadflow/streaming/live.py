"""Live tables over the topic: where vehicles are, and how fast traffic moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.timefmt import parse_event_time
from roadflow.operators.events import computed_once, flatten_payload
from roadflow.streaming.keyed import KeyedTable
from roadflow.streaming.sinks import foreach_batch, require_own_store

#: What makes one record of a vehicle later than another.
LATEST = ["event_time", "timestamp", "topic", "partition", "offset"]


def timed_events(messages: DataFrame) -> DataFrame:
    """Decoded events with a valid time, and their record metadata."""
    decoded = flatten_payload(messages, keep=("topic", "partition", "offset", "timestamp"))
    timed = decoded.withColumn("event_time", parse_event_time(F.col("time"))).drop("time")
    return computed_once(timed).where(F.col("event_time").isNotNull())


def vehicle_table(path: str) -> KeyedTable:
    """Where every vehicle was last seen: its record with the latest time, whenever it arrived."""
    return KeyedTable(path, ["name"], LATEST)


def track_vehicles(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``vehicle_table`` from a stream of topic records.

    Each batch adds one row for each vehicle that it has records of.  Records without a
    name or a valid time are left out.
    """
    require_own_store(messages.sparkSession, path, checkpoint)
    return foreach_batch(timed_events(messages).where(F.col("name").isNotNull()), vehicle_table(path), checkpoint, "append", trigger)


def link_window_speeds(events: DataFrame, road_links: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Records and mean speed per road link and window of event time, against free flow.

    Every record counts in its window, however late it arrives, so windows never close.  On
    a stream their state stays in the query's checkpoint; for long histories use the
    RocksDB state store.
    """
    known = events.where(F.col("speed").isNotNull() & ~F.isnan("speed")).join(road_links.select("link", "free_flow_speed"), "link")
    start = F.window("event_time", window)["start"].alias("window_start")
    mean = known.groupBy("link", start).agg(
        F.count(F.lit(1)).alias("records"), F.avg(F.col("speed").cast("double")).alias("mean_speed"), F.max("free_flow_speed").alias("_free")
    )
    return mean.select("link", "window_start", "records", "mean_speed", (F.col("mean_speed") / F.col("_free")).alias("speed_index"))


def speed_table(path: str) -> KeyedTable:
    """The latest figures of every road link and window."""
    return KeyedTable(path, ["link", "window_start"])


def track_link_speeds(
    messages: DataFrame, road_links: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Keep ``speed_table`` from a stream of topic records; each batch adds the windows that it changed."""
    require_own_store(messages.sparkSession, path, checkpoint)
    speeds = link_window_speeds(timed_events(messages), road_links)
    return foreach_batch(speeds, speed_table(path), checkpoint, "update", trigger, partitions=partitions)


def latest_speeds(spark: SparkSession, path: str, windows: int = 1) -> DataFrame:
    """Figures of the latest ``windows`` windows that any link has."""
    speeds = speed_table(path).read(spark)
    recent = speeds.select("window_start").distinct().orderBy(F.desc("window_start")).limit(windows)
    return speeds.join(F.broadcast(recent), "window_start", "left_semi")
