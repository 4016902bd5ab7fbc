"""Batch jobs over the stores and the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import approx, events, ranges, stats, store
from roadflow.operators.sequences import late_messages as _late_messages
from roadflow.plans import common
from roadflow.schemas import EVENT_FIELDS


# --- scans -------------------------------------------------------------------

def scan_raw_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw store with its event schema, ids hidden, ``event_time`` added."""
    return common.raw_store(spark, tables_dir)


def scan_stats_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics changelog with its schema, ids hidden, ``event_time`` added."""
    return common.changelog(spark, tables_dir)


def project_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics versions reduced to the four result fields."""
    return ranges.project_result(common.changelog(spark, tables_dir), "stats")


# --- per-link statistics of the raw store ------------------------------------

def link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean known speed and latest time per link of the raw store, in one aggregation."""
    return stats.link_stats(common.raw_store(spark, tables_dir))


def link_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per link of the raw store, null link as its own group."""
    return stats.link_count(common.raw_store(spark, tables_dir))


def link_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean known speed per link of the raw store."""
    return stats.link_avg_speed(common.raw_store(spark, tables_dir))


def link_latest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid event time per link of the raw store, compared as moments."""
    return stats.link_latest_time(common.raw_store(spark, tables_dir), stats.CHRONOLOGICAL)


def link_latest_time_lexical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest time text per link of the raw store, compared as text."""
    return stats.link_latest_time(common.raw_store(spark, tables_dir), stats.LEXICAL)


# --- range questions ---------------------------------------------------------

def filter_time_range(spark, tables_dir, start=common.DEFAULT_RANGE[0], end=common.DEFAULT_RANGE[1]):
    """Raw-store events whose valid time lies in the range, both ends included."""
    df = common.raw_store(spark, tables_dir)
    return ranges.filter_time_range(df, start, end, stats.CHRONOLOGICAL).select(*EVENT_FIELDS)


def filter_time_range_lexical(
    spark, tables_dir, start=common.DEFAULT_TEXT_RANGE[0], end=common.DEFAULT_TEXT_RANGE[1]
):
    """Raw-store events whose time text sorts inside the range."""
    df = common.raw_store(spark, tables_dir)
    return ranges.filter_time_range(df, start, end, stats.LEXICAL).select(*EVENT_FIELDS)


def least_busy_link(spark, tables_dir, start=common.DEFAULT_RANGE[0], end=common.DEFAULT_RANGE[1]):
    """The changelog version in the time range with the smallest running count."""
    return ranges.least_busy_link(common.changelog(spark, tables_dir), start, end, stats.CHRONOLOGICAL)


def least_busy_link_lexical(
    spark, tables_dir, start=common.DEFAULT_TEXT_RANGE[0], end=common.DEFAULT_TEXT_RANGE[1]
):
    """As ``least_busy_link`` with times compared as text."""
    return ranges.least_busy_link(common.changelog(spark, tables_dir), start, end, stats.LEXICAL)


def fastest_link(spark, tables_dir, start=common.DEFAULT_RANGE[0], end=common.DEFAULT_RANGE[1]):
    """The changelog version in the time range with the largest running mean speed."""
    return ranges.fastest_link(common.changelog(spark, tables_dir), start, end, stats.CHRONOLOGICAL)


def fastest_link_lexical(
    spark, tables_dir, start=common.DEFAULT_TEXT_RANGE[0], end=common.DEFAULT_TEXT_RANGE[1]
):
    """As ``fastest_link`` with times compared as text."""
    return ranges.fastest_link(common.changelog(spark, tables_dir), start, end, stats.LEXICAL)


def longest_trip(spark, tables_dir, start=common.DEFAULT_RANGE[0], end=common.DEFAULT_RANGE[1]):
    """The raw-store event in the time range that is furthest along its link."""
    return ranges.longest_trip(common.raw_store(spark, tables_dir), start, end, stats.CHRONOLOGICAL)


def longest_trip_lexical(
    spark, tables_dir, start=common.DEFAULT_TEXT_RANGE[0], end=common.DEFAULT_TEXT_RANGE[1]
):
    """As ``longest_trip`` with times compared as text."""
    return ranges.longest_trip(common.raw_store(spark, tables_dir), start, end, stats.LEXICAL)


def range_report(spark, tables_dir, start=common.DEFAULT_RANGE[0], end=common.DEFAULT_RANGE[1]):
    """The least busy link, fastest link and furthest position for one time range."""
    return ranges.range_report(
        common.changelog(spark, tables_dir), common.raw_store(spark, tables_dir), start, end, stats.CHRONOLOGICAL
    )


def range_report_lexical(
    spark, tables_dir, start=common.DEFAULT_TEXT_RANGE[0], end=common.DEFAULT_TEXT_RANGE[1]
):
    """As ``range_report`` with times compared as text."""
    return ranges.range_report(
        common.changelog(spark, tables_dir), common.raw_store(spark, tables_dir), start, end, stats.LEXICAL
    )


# --- store maintenance and reports ---------------------------------------------

def dedup_raw_store(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the deduplicated raw store as a new table and return it."""
    target = common.work_dir(spark, "dedup_raw_store", work_dir) + "/events"
    store.dedup_raw_store(common.raw_store(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def latest_link_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link, the changelog version with the latest valid time."""
    return store.latest_link_snapshot(common.changelog(spark, tables_dir, keep_id=True))


def changelog_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog versions whose running count fell below the previous version: ingest restarts."""
    return store.changelog_restarts(common.changelog(spark, tables_dir, keep_id=True))


def changelog_run_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest runs per link of the changelog, split at count restarts, with span and final counts."""
    return store.changelog_run_segments(common.changelog(spark, tables_dir))


def daily_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct vehicles per link and calendar day of the raw store."""
    return store.daily_link_counts(common.raw_store(spark, tables_dir))


def link_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and mean known speed per link and hour of day of the raw store."""
    return store.link_speed_profile(common.raw_store(spark, tables_dir))


def approx_distinct_vehicles_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and an estimate of distinct vehicles per link of the raw store."""
    return approx.approx_distinct_vehicles_per_link(common.raw_store(spark, tables_dir))


def approx_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known speeds and approximate median / 90th percentile speed per link of the raw store."""
    return approx.approx_speed_percentiles(common.raw_store(spark, tables_dir))


# --- raw store codec -----------------------------------------------------------

def parse_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-store time text beside its strict day-first reading."""
    return events.parse_time(common.raw_store(spark, tables_dir, keep_id=True))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw-store event as one JSON object text, nulls kept."""
    return events.encode_json(common.raw_store(spark, tables_dir, keep_id=True))


# --- landed topic ----------------------------------------------------------------

def flatten_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records decoded into the eight event fields plus partition and offset."""
    return events.flatten_payload(common.topic(spark, tables_dir))


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records decoded with the event schema, with partition, offset and a corrupt flag."""
    return events.decode_json(common.topic(spark, tables_dir))


def decode_json_dynamic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record and top-level JSON field, with the field's JSON type."""
    return events.decode_json_dynamic(common.topic(spark, tables_dir))


def replay_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with metadata, payload text and sorted top-level field names."""
    return events.replay_topic(common.topic(spark, tables_dir))


def format_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker timestamps of the topic as day-first UTC wall time text."""
    return events.format_time(common.topic(spark, tables_dir))


def topic_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-link statistics over the whole landed topic, every record counted."""
    return stats.link_stats(events.decode_events(common.topic(spark, tables_dir), keep=()))


def approx_event_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a valid time and median / 99th percentile delivery lag per topic partition."""
    return approx.approx_event_lag_quantiles(events.decode_events(common.topic(spark, tables_dir), keep=("partition", "timestamp")))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records older than an event time already seen at a smaller offset of their partition."""
    return _late_messages(events.decode_events(common.topic(spark, tables_dir)))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write failing records (raw value and reason) to a quarantine store; return them."""
    target = common.work_dir(spark, "quarantine", work_dir) + "/quarantine"
    _good, bad = events.split_bad_messages(common.topic(spark, tables_dir))
    bad.select("partition", "offset", "value", "reason").write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("partition", "offset", "reason")


