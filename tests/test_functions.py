"""Column functions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadflow.functions import (
    decode_event_columns,
    format_event_time,
    largest_first,
    offset_to_time_col,
    parse_event_time,
)
from roadflow.operators.events import decode_json, encode_json, quarantine_reason
from roadflow.operators.trajectories import drop_stopped, replay_ticks
from roadflow.schemas import EVENT_FIELDS


def test_parse_event_time_is_strict(spark):
    texts = [
        "01/06/2024 00:00:00", "29/02/2024 23:59:59", "31/06/2024 01:02:03", "3/2/2024 01:02:03",
        " 01/06/2024 00:00:00", "01/06/2024 00:00:00 ", "2024-06-01T00:00:00", "01/06/2024 24:00:00",
        "01/06/2024 23:59:60", "junk", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "time string")
    got = [r.e for r in df.select(parse_event_time(F.col("time")).alias("e")).collect()]
    assert got == [dt.datetime(2024, 6, 1), dt.datetime(2024, 2, 29, 23, 59, 59)] + [None] * 9


def test_format_round_trips_and_ignores_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(0,), (86399,), (777600,)], "t long")
        out = df.select(
            format_event_time(offset_to_time_col(F.col("t"), "2024-03-10 02:00:00")).alias("s")
        ).collect()
        assert [r.s for r in out] == ["10/03/2024 02:00:00", "11/03/2024 01:59:59", "19/03/2024 02:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


# Payloads made up for the test, covering the malformed kinds a topic can carry.
PAYLOADS = [
    (b'{"name":7,"speed":3}', {"name": "7", "speed": 3.0}, False),
    (b'{"name":"a","speed":"fast"}', {"name": "a"}, True),
    (b'{"name":"a","speed":"1.5"}', {"name": "a"}, True),
    (b'{"name":"a","speed":"NaN"}', {"name": "a"}, True),
    (b'{"name":"a","speed":0.1,"z":1}', {"name": "a", "speed": 0.10000000149011612}, False),
    (b'{"name":"a","speed":NaN}', {"name": "a", "speed": math.nan}, False),
    (b'{"name":"a","position":true}', {"name": "a"}, True),
    (b'{"name":"a","link":{"x":1}}', {"name": "a", "link": '{"x":1}'}, False),
    (b"oops", {}, True),
    (b"[]", {}, True),
    (b"   ", {}, True),
    (b'\xff{"name":"a"}', {}, True),
    (b"", {}, False),
    (None, {}, False),
]


def test_decode_edge_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)], "offset long, value binary")
    got = {r.offset: r for r in decode_json(df.withColumn("partition", F.lit(0)), keep=("offset",)).collect()}
    for i, (_, fields, corrupt) in enumerate(PAYLOADS):
        row = got[i]
        assert row.corrupt == corrupt, i
        for f in EVENT_FIELDS:
            exp = fields.get(f)
            val = row[f]
            if isinstance(exp, float) and math.isnan(exp):
                assert math.isnan(val)
            else:
                assert val == exp, (i, f, val, exp)


def test_encode_then_decode_gives_stored_fields(spark):
    rows = [
        ("_1", "a\"b", "Ö", None, "31/05/2024 23:59:59", " L1 ", 1.5, float("nan"), None),
        ("_2", None, None, None, None, None, None, None, None),
        ("_3", "x", "y", "z", "t", "l", float("inf"), -0.0, 3.4028234663852886e38),
    ]
    schema = "_id string, name string, origin string, destination string, time string, link string, position float, spacing float, speed float"
    df = spark.createDataFrame(rows, schema)
    payload = encode_json(df)
    text = {r._id: r.payload for r in payload.collect()}
    assert '"spacing":NaN' in text["_1"] and '"destination":null' in text["_1"]
    back = payload.select("_id", *[c.alias(n) for n, c in decode_event_columns(F.encode("payload", "UTF-8")).items()])
    got = {r._id: r for r in back.collect()}
    for r in df.collect():
        for f in EVENT_FIELDS:
            a, b = r[f], got[r._id][f]
            assert (a is None and b is None) or a == b or (a != a and b != b), (r._id, f, a, b)


def test_quarantine_reason_order(spark):
    made_up = [
        None, b"", b"nope", b'{"name":"a"}',
        b'{"name":"a","origin":"o","destination":"d","time":"01/06/2024 00:00:00","link":"l","position":"x","spacing":1,"speed":2}',
        b'{"name":"a","origin":"o","destination":"d","time":"1/6/2024 00:00:00","link":"l","position":1,"spacing":1,"speed":NaN}',
        b'{"name":5,"origin":"o","destination":"d","time":"01/06/2024 00:00:00","link":null,"position":1,"spacing":1,"speed":NaN,"x":[1]}',
    ]
    df = spark.createDataFrame([(p,) for p in made_up], "value binary")
    got = [r.reason for r in quarantine_reason(df).collect()]
    assert got == ["empty", "empty", "not_json", "missing_field", "bad_type", "bad_time", None]


def test_largest_first_ranks_numbers_then_nan_then_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1.0,), (-5.0,)], "v double")
    got = [r.v for r in df.orderBy(*largest_first(F.col("v"))).collect()]
    assert got[:2] == [1.0, -5.0] and math.isnan(got[2]) and got[3] is None


def test_replay_ticks_right_closed_and_tail_dropped(spark):
    # Hand-worked rows: ticks 0, 5, 10 and 15 are sent; t=17 falls in the unsent tail.
    rows = [
        ("a", 0, "waiting_at_origin_node"), ("b", 0, "AB"), ("a", 3, "AB"), ("b", 5, "AB"),
        ("c", 5, "trip_aborted"), ("b", 7, "BC"), ("a", 10, "AB"), ("b", 15, "BC"),
        ("a", 17, "BC"), ("b", 20, "trip_end"), ("d", 12, None),
    ]
    df = spark.createDataFrame(rows, "name string, t long, link string")
    got = sorted((r.name, r.t, r.tick) for r in replay_ticks(df).collect())
    assert got == [("a", 3, 5), ("a", 10, 10), ("b", 0, 0), ("b", 5, 5), ("b", 7, 10), ("b", 15, 15), ("d", 12, 15)]
    assert drop_stopped(df).count() == 8
    with pytest.raises(ValueError):
        replay_ticks(df, interval=0)
