"""Per-link statistics: count, mean speed and latest time, as one aggregation.

``vcount`` counts observations (rows), not vehicles; ``vspeed`` is the mean of
the known speeds (NaN once a NaN is seen, null when none is known); ``time`` is
the latest event time.  In ``'lexical'`` order the latest time is the greatest
time text, the way a string maximum compares day-first text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.timefmt import format_event_time, parse_event_time
from roadflow.operators.sequences import running_totals

CHRONOLOGICAL = "chronological"
LEXICAL = "lexical"


def check_order(time_order: str) -> str:
    if time_order not in (CHRONOLOGICAL, LEXICAL):
        raise ValueError(f"time_order must be {CHRONOLOGICAL!r} or {LEXICAL!r}")
    return time_order


def _event_time(df: DataFrame) -> Column:
    if "event_time" in df.columns:
        return F.col("event_time")
    return parse_event_time(F.col("time"))


def link_stats_aggs(df: DataFrame, time_order: str = CHRONOLOGICAL) -> list[Column]:
    """The three measures as aggregate expressions over ``link, speed, time``."""
    check_order(time_order)
    if time_order == LEXICAL:
        latest = F.max("time")
    else:
        latest = format_event_time(F.max(_event_time(df)))
    return [
        F.count(F.lit(1)).alias("vcount"),
        F.avg(F.col("speed").cast("double")).alias("vspeed"),
        latest.alias("time"),
    ]


def link_stats(events: DataFrame, time_order: str = CHRONOLOGICAL) -> DataFrame:
    """One row per link value (null is a group): ``link, vcount, vspeed, time``.

    A plain grouped aggregate: Spark combines map-side before the shuffle on
    ``link``, so a hot link costs one partial row per task, not a hot reducer.
    Works on batch and streaming DataFrames alike.
    """
    return events.groupBy("link").agg(*link_stats_aggs(events, time_order))


def link_count(events: DataFrame) -> DataFrame:
    """``link, vcount``: rows per link, whatever their other fields."""
    return link_stats(events).select("link", "vcount")


def link_avg_speed(events: DataFrame) -> DataFrame:
    """``link, vspeed``: mean of known speeds per link."""
    return link_stats(events).select("link", "vspeed")


def link_latest_time(events: DataFrame, time_order: str = CHRONOLOGICAL) -> DataFrame:
    """``link, time``: latest event time per link, by moment or by text."""
    return link_stats(events, time_order).select("link", "time")


def running_changelog(
    events: DataFrame, step: str, time_order: str = CHRONOLOGICAL, bucket_width: int = 3600
) -> DataFrame:
    """The statistics changelog for events already cut into ordered steps.

    One row per ``step`` value and link with events in that step, holding the
    link's running statistics over all steps up to it.  Events are first
    reduced to one partial row per (step, link); running totals are then taken
    per (link, step bucket of ``bucket_width``) and carried across buckets from
    a one-row-per-bucket table, so no task holds all steps of a hot link.
    """
    check_order(time_order)
    if time_order == LEXICAL:
        latest = F.max("time")
    else:
        latest = F.max(_event_time(events))
    speed = F.col("speed").cast("double")
    per_step = events.groupBy(step, "link").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(speed).alias("_sum"),
        F.count(speed).alias("_known"),
        latest.alias("_latest"),
    )
    per_step = per_step.withColumn("_bucket", F.floor(F.col(step) / F.lit(bucket_width)))
    run = running_totals(
        per_step, ["link"], step, "_bucket", sums=["_n", "_sum", "_known"], maxes=["_latest"]
    )
    known = F.col("run__known")
    time_col = F.col("run__latest") if time_order == LEXICAL else format_event_time(F.col("run__latest"))
    return run.select(
        F.col(step),
        "link",
        F.col("run__n").cast("bigint").alias("vcount"),
        F.when(known > 0, F.col("run__sum") / known).alias("vspeed"),
        time_col.alias("time"),
    )
