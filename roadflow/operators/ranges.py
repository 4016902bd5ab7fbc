"""Range questions over the stores: filter a time range, then take the top row.

Each question is a filter, a one-row ordered limit and a projection, which
Spark plans as ``TakeOrderedAndProject``: every task keeps its own best row and
only those rows meet, so there is no full sort and no shuffle of the data.
Ties are broken by time, then link, then the remaining fields, so the answer is
reproducible.  An empty range gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.ordering import largest_first, smallest_first
from roadflow.functions.timefmt import parse_event_time, parse_time_bound
from roadflow.operators.stats import CHRONOLOGICAL, LEXICAL, check_order
from roadflow.schemas import EVENT_FIELDS, STATS_FIELDS


def _event_time(df: DataFrame) -> Column:
    if "event_time" in df.columns:
        return F.col("event_time")
    return parse_event_time(F.col("time"))


def in_range(df: DataFrame, start: str, end: str, time_order: str = CHRONOLOGICAL) -> Column:
    """Predicate: the row's time lies in ``[start, end]``, both ends included.

    Chronological order compares moments of valid times; lexical order compares
    the raw text in code-point order, as a string index would, so other months'
    days can match and a start after the end matches nothing.
    """
    check_order(time_order)
    if time_order == LEXICAL:
        return (F.col("time") >= F.lit(start)) & (F.col("time") <= F.lit(end))
    lo, hi = parse_time_bound(start), parse_time_bound(end)
    cond = _event_time(df).between(lo, hi)
    if "event_date" in df.columns:
        # Implied by the time bounds; lets a store partitioned by event_date
        # skip whole folders, which Spark does not infer from event_time.
        cond = F.col("event_date").between(F.to_date(lo), F.to_date(hi)) & cond
    return cond


def filter_time_range(
    df: DataFrame, start: str, end: str, time_order: str = CHRONOLOGICAL
) -> DataFrame:
    """Rows whose time lies in ``[start, end]``; rows without a valid time never match."""
    return df.where(in_range(df, start, end, time_order))


def project_result(df: DataFrame, kind: str = "stats") -> DataFrame:
    """Keep the four statistics fields (``kind='stats'``) or the eight event fields."""
    if kind == "stats":
        return df.select(*STATS_FIELDS)
    if kind == "event":
        return df.select(*EVENT_FIELDS)
    raise ValueError("kind must be 'stats' or 'event'")


def _ties(df: DataFrame, fields) -> list[Column]:
    return [_event_time(df).asc_nulls_last(), F.col("time").asc_nulls_last()] + [
        F.col(f).asc_nulls_last() for f in fields if f != "time"
    ]


def least_busy_link(
    changelog: DataFrame, start: str, end: str, time_order: str = CHRONOLOGICAL
) -> DataFrame:
    """The statistics version in range with the smallest running ``vcount``.

    Versions are ranked as stored; the range is not re-aggregated, so early
    versions (small running counts) are favoured.
    """
    cand = filter_time_range(changelog, start, end, time_order)
    order = smallest_first(F.col("vcount")) + _ties(cand, STATS_FIELDS)
    return project_result(cand.orderBy(*order).limit(1), "stats")


def fastest_link(
    changelog: DataFrame, start: str, end: str, time_order: str = CHRONOLOGICAL
) -> DataFrame:
    """The statistics version in range with the largest running ``vspeed``.

    Any number beats NaN and NaN beats null.
    """
    cand = filter_time_range(changelog, start, end, time_order)
    order = largest_first(F.col("vspeed")) + _ties(cand, STATS_FIELDS)
    return project_result(cand.orderBy(*order).limit(1), "stats")


def longest_trip(
    events: DataFrame, start: str, end: str, time_order: str = CHRONOLOGICAL
) -> DataFrame:
    """The stored event in range that is furthest along its link.

    This is the single event with the largest ``position``; nothing is summed
    per vehicle.  Any number beats NaN and NaN beats null.
    """
    cand = filter_time_range(events, start, end, time_order)
    order = largest_first(F.col("position")) + _ties(cand, EVENT_FIELDS)
    return project_result(cand.orderBy(*order).limit(1), "event")


def range_report(
    changelog: DataFrame,
    events: DataFrame,
    start: str,
    end: str,
    time_order: str = CHRONOLOGICAL,
) -> DataFrame:
    """The three reader questions for one range, one row per answered question.

    Columns ``question, value, link, name, time``; ``name`` is only set for the
    furthest position.
    """
    least = least_busy_link(changelog, start, end, time_order).select(
        F.lit("least_busy_link").alias("question"),
        F.col("vcount").cast("double").alias("value"),
        "link",
        F.lit(None).cast("string").alias("name"),
        "time",
    )
    fastest = fastest_link(changelog, start, end, time_order).select(
        F.lit("fastest_link").alias("question"),
        F.col("vspeed").alias("value"),
        "link",
        F.lit(None).cast("string").alias("name"),
        "time",
    )
    furthest = longest_trip(events, start, end, time_order).select(
        F.lit("longest_trip").alias("question"),
        F.col("position").cast("double").alias("value"),
        "link",
        "name",
        "time",
    )
    return least.unionByName(fastest).unionByName(furthest)
