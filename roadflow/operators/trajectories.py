"""Trajectory operators: stopped rows, ticks, horizon and position events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.timefmt import format_event_time, offset_to_time_col
from roadflow.schemas import DEFAULT_INTERVAL, STOPPED_MARKERS


def moving(link: Column, stopped=STOPPED_MARKERS) -> Column:
    """True unless ``link`` is a stopped marker; a null link counts as moving.

    Written as ``IS NULL OR NOT IN`` so Parquet receives it as a pushed filter.
    """
    return link.isNull() | ~link.isin(list(stopped))


def on_real_link(link: Column, stopped=STOPPED_MARKERS) -> Column:
    """True when ``link`` names a road link: not null and not a marker."""
    return link.isNotNull() & ~link.isin(list(stopped))


def drop_stopped(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """Remove rows whose link is a stopped marker; null links and zero speeds stay."""
    return traj.where(moving(F.col("link"), stopped))


def slice_interval(traj: DataFrame, end: int, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Rows of the tick ending at ``end``: ``end - interval < t <= end``."""
    if interval <= 0:
        raise ValueError("interval must be positive")
    return traj.where((F.col("t") > F.lit(end - interval)) & (F.col("t") <= F.lit(end)))


def time_horizon(traj: DataFrame) -> DataFrame:
    """One row: the largest ``t`` over every row, stopped rows included."""
    return traj.agg(F.max("t").alias("horizon"))


def tick_of(t: Column, interval: int = DEFAULT_INTERVAL) -> Column:
    """The right-closed tick holding ``t``: the smallest multiple of ``interval`` >= t."""
    return (F.ceil(t / F.lit(interval)) * F.lit(interval)).cast("bigint")


def replay_ticks(
    traj: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    stopped=STOPPED_MARKERS,
    include_tail: bool = False,
) -> DataFrame:
    """Assign every moving row to its publishing tick, as the replay sends them.

    Tick ``c`` covers ``(c - interval, c]`` and is sent while ``c`` is below the
    horizon (the largest ``t`` of all rows, markers included), so the last,
    unfinished tick is dropped unless ``include_tail``.  The horizon is a scalar
    subquery: one aggregate pass, then a filter, with no join.
    """
    if interval <= 0:
        raise ValueError("interval must be positive")
    ticked = drop_stopped(traj, stopped).withColumn("tick", tick_of(F.col("t"), interval))
    if include_tail:
        return ticked
    horizon = traj.select(F.max("t")).scalar()
    return ticked.where(F.col("tick") < horizon)


def offset_to_time(traj: DataFrame, base_time: str | _dt.datetime) -> DataFrame:
    """``name, t`` and ``event_time = base_time + t seconds`` (no zone)."""
    return traj.select("name", "t", offset_to_time_col(F.col("t"), base_time).alias("event_time"))


def position_event_columns(base_time: str | _dt.datetime) -> list[Column]:
    """Trajectory columns renamed to the eight event fields plus ``event_time``."""
    event_time = offset_to_time_col(F.col("t"), base_time)
    return [
        F.col("name"),
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        format_event_time(event_time).alias("time"),
        F.col("link"),
        F.col("x").cast("float").alias("position"),
        F.col("s").cast("float").alias("spacing"),
        F.col("v").cast("float").alias("speed"),
        event_time.alias("event_time"),
    ]


def to_position_events(traj: DataFrame, base_time: str | _dt.datetime) -> DataFrame:
    """Trajectory rows as named position events with time text and ``event_time``."""
    return traj.select(*position_event_columns(base_time))

