"""A small table of each hour's extremes, which answers range questions without scanning the stores.

For every question and hour it has the stored row that would answer the question for that
hour alone.  It is kept by streams over the stores: each new file is read once, and a late
row finds its hour whenever it comes.  A range is answered from the extremes of its whole
hours and the stored rows of the hours that its two ends cut.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.timefmt import parse_time_bound
from roadflow.operators.events import computed_once
from roadflow.operators.ranges import filter_time_range
from roadflow.streaming.keyed import KeyedTable
from roadflow.streaming.sinks import foreach_batch, require_own_store

TIME_FORMAT = "%d/%m/%Y %H:%M:%S"
RESULT = ("question", "value", "link", "name", "time")
#: Numbers come before NaN, and NaN before null; then the smaller rank, the earlier time, and the texts in order.
ORDER = ["kind", "rank", "event_time", "time", "link", "name"]


def _candidates(rows: DataFrame, question: str, value: str, largest: bool, name: Column) -> DataFrame:
    number = F.col(value).cast("double")
    kind = F.when(number.isNull(), 2).when(F.isnan(number), 1).otherwise(0)
    rank = F.when(kind == 0, -number if largest else number)
    return rows.select(F.lit(question).alias("question"), number.alias("value"), "link", name.alias("name"), "time", "event_time", kind.alias("kind"), rank.alias("rank"))


def changelog_candidates(rows: DataFrame) -> DataFrame:
    """Statistics versions as candidates for the least busy and the fastest link."""
    nobody = F.lit(None).cast("string")
    return _candidates(rows, "least_busy_link", "vcount", False, nobody).union(_candidates(rows, "fastest_link", "vspeed", True, nobody))


def event_candidates(rows: DataFrame) -> DataFrame:
    """Stored events as candidates for the furthest position."""
    return _candidates(rows, "longest_trip", "position", True, F.col("name"))


def best_of(candidates: DataFrame, *key: str) -> DataFrame:
    """The candidate that answers the question, for each ``key``."""
    fields = [c for c in candidates.columns if c not in key]
    return candidates.groupBy(*key).agg(F.min_by(F.struct(*fields), F.struct(*ORDER)).alias("r")).select(*key, "r.*")


def extremes_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["question", "hour_start"], ORDER, F.min_by)


def track_extremes(rows: DataFrame, candidates: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the extremes of a stream of stored rows; ``candidates`` is one of the two functions above.

    Each store has a table, ``path``, of its own.  Rows without a valid time are left out.
    """
    require_own_store(rows.sparkSession, path, checkpoint)
    into = F.minute("event_time") * 60 + F.second("event_time")
    timed = candidates(computed_once(rows).where(F.col("event_time").isNotNull())).withColumn("hour_start", F.timestamp_add("SECOND", -into, "event_time"))
    return foreach_batch(timed, extremes_table(path), checkpoint, "append", trigger)


def read_extremes(spark: SparkSession, *paths: str) -> DataFrame:
    """The extremes of all stores as one table."""
    tables = [t for t in (extremes_table(p).read(spark) for p in paths) if t is not None]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def split_range(start: str, end: str) -> tuple[tuple[str, str], list[tuple[str, str]]]:
    """Bounds of the hours that lie wholly in a range (the last one excluded), and the ranges left over at its ends.

    Times have whole seconds, so an hour is whole if its last second is in range.
    """
    parse_time_bound(start), parse_time_bound(end)
    low, high = (dt.datetime.strptime(t, TIME_FORMAT) for t in (start, end))
    hour, second = dt.timedelta(hours=1), dt.timedelta(seconds=1)
    floor = lambda t: t.replace(minute=0, second=0)
    first, last = floor(low + hour - second), floor(high + second)
    text = lambda *times: tuple(t.strftime(TIME_FORMAT) for t in times)
    if first >= last:
        return text(low, low), [text(low, high)]
    return text(first, last), [text(a, b) for a, b in ((low, first - second), (last, high)) if a <= b]


def answer_range(extremes: DataFrame, changelog: DataFrame, events: DataFrame, start: str, end: str) -> DataFrame:
    """The three range questions for ``start`` to ``end``, both included: as ``ranges.range_report``, from far fewer rows."""
    (first, last), ends = split_range(start, end)
    hour = F.col("hour_start")
    found = extremes.where((hour >= parse_time_bound(first)) & (hour < parse_time_bound(last))).drop("hour_start")
    for bounds in ends:
        found = found.unionByName(changelog_candidates(filter_time_range(changelog, *bounds)))
        found = found.unionByName(event_candidates(filter_time_range(events, *bounds)))
    return best_of(found, "question").select(*RESULT)
