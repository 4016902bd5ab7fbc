"""Running per-link statistics over the decoded event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadflow.operators.stats import CHRONOLOGICAL, link_stats


def running_link_stats(events: DataFrame, time_order: str = CHRONOLOGICAL) -> DataFrame:
    """Cumulative ``vcount, vspeed, time`` per link since the query started.

    On a stream in update mode each micro-batch emits only the links it
    touched, with their values over everything seen so far.  There is no
    watermark, window or deduplication: late events always count and repeats
    count twice.  State is one row per link, kept in the query's checkpoint, so
    a restart continues the counts.
    """
    return link_stats(events, time_order)
