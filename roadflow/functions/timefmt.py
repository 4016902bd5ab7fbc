"""Event time text: parse, render and shift, independent of the session zone.

Event times travel as day-first text ``dd/MM/yyyy HH:mm:ss`` with no zone.
They are read into ``TIMESTAMP_NTZ`` and rendered back from its fields, so the
session time zone (and its daylight-saving gaps) never moves a value.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.schemas import TIME_REGEX

# "$" would also match before a line break at the end.
_WHOLE_TEXT = r"\A" + TIME_REGEX + r"\z"
_EPOCH = "1970-01-01 00:00:00"


def _ntz_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_event_time(text: Column) -> Column:
    """Read day-first time text as ``TIMESTAMP_NTZ``; null unless exactly valid.

    Valid means exactly ``dd/MM/yyyy HH:mm:ss``: zero-padded, no surrounding
    spaces, and naming a real moment (no 31 June, no hour 24, no second 60).
    Nothing raises, whatever the text.
    """
    second = _field(text, 18, 2)
    stamp = F.try_make_timestamp_ntz(
        _field(text, 7, 4),
        _field(text, 4, 2),
        _field(text, 1, 2),
        _field(text, 12, 2),
        _field(text, 15, 2),
        second,
    )
    return F.when(text.rlike(_WHOLE_TEXT) & (second < 60), stamp)


def format_event_time(ts: Column) -> Column:
    """Render a ``TIMESTAMP_NTZ`` as zero-padded day-first 24-hour text."""

    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            pad(F.dayofmonth(ts), 2),
            F.lit("/"),
            pad(F.month(ts), 2),
            F.lit("/"),
            pad(F.year(ts), 4),
            F.lit(" "),
            pad(F.hour(ts), 2),
            F.lit(":"),
            pad(F.minute(ts), 2),
            F.lit(":"),
            pad(F.second(ts), 2),
        ),
    )


def offset_to_time_col(seconds: Column, base_time: str | _dt.datetime) -> Column:
    """``base_time`` (no zone) plus a whole number of seconds, as ``TIMESTAMP_NTZ``."""
    if isinstance(base_time, _dt.datetime):
        base_time = base_time.strftime("%Y-%m-%d %H:%M:%S")
    return F.timestamp_add("SECOND", seconds, _ntz_literal(base_time))


def utc_wall_time(ts: Column) -> Column:
    """The UTC wall time of an instant (``TIMESTAMP``) as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _ntz_literal(_EPOCH))


def epoch_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ``, read as UTC."""
    return F.timestamp_diff("MICROSECOND", _ntz_literal(_EPOCH), ntz)


_BOUND = re.compile(TIME_REGEX)


def parse_time_bound(text: str) -> Column:
    """A range bound given as day-first text, as a ``TIMESTAMP_NTZ`` literal.

    Bounds are checked on the driver, so a malformed bound fails fast instead of
    silently matching nothing.
    """
    if not _BOUND.fullmatch(text):
        raise ValueError(f"time bound {text!r} is not dd/MM/yyyy HH:mm:ss")
    moment = _dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    return _ntz_literal(moment.strftime("%Y-%m-%d %H:%M:%S"))
