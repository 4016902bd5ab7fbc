"""Payloads and times that look right at first sight, and stores read back after an ingest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadflow.__main__ import main
from roadflow.functions.timefmt import parse_event_time, parse_time_bound
from roadflow.operators.approx import approx_distinct_vehicles_per_link
from roadflow.operators.events import decode_json, decode_json_dynamic, quarantine_reason, replay_topic
from roadflow.operators.ranges import least_busy_link, longest_trip
from roadflow.plans import ingest
from roadflow.sources.tables import scan_collection
from roadflow.streaming.sinks import print_batch

# Made-up payloads: each of the first group is not exactly one JSON object.
GOOD = '{"name":"1","origin":"a","destination":"b","time":"01/06/2024 00:00:00","link":"L","position":1.0,"spacing":2.0,"speed":3.0}'
BROKEN = [GOOD + " junk", GOOD + '{"a":1}', GOOD.replace('"', "'"), GOOD + ', "w":1', GOOD + '} {"x":' + GOOD, GOOD + "],[" + GOOD, f"[{GOOD}]", "null"]
FINE = [GOOD, f" {GOOD}\n", GOOD[:-1] + ',"extra":[NaN]}', GOOD[:-1] + ',"extra":{"a":"}{"}}', GOOD.replace("3.0", "NaN")]


def messages(spark, payloads):
    rows = [(bytearray(p.encode()), 0, i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long").withColumn("timestamp", F.current_timestamp())


def test_only_one_object_is_accepted(spark):
    rows = decode_json(messages(spark, BROKEN + FINE)).orderBy("offset").collect()
    assert [r.corrupt for r in rows] == [True] * len(BROKEN) + [False] * len(FINE)
    assert [r.name for r in rows] == [None] * len(BROKEN) + ["1"] * len(FINE)
    reasons = quarantine_reason(messages(spark, BROKEN + FINE)).orderBy("offset").collect()
    assert [r.reason for r in reasons] == ["not_json"] * len(BROKEN) + [None] * len(FINE)
    broken = messages(spark, BROKEN)
    assert decode_json_dynamic(broken).count() == 0
    assert replay_topic(broken).where("keys is not null").count() == 0


def test_special_float_beside_a_quoted_one(spark):
    (row,) = decode_json(messages(spark, [GOOD.replace("1.0", "NaN").replace("3.0", '"NaN"')])).collect()
    assert row.speed is None and row.corrupt and row.position != row.position


def test_times_end_where_the_text_ends(spark):
    texts = ["01/06/2024 00:00:00", "01/06/2024 00:00:00\n", "01/06/2024 00:00:00\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time(F.col("t")).alias("m")).collect()
    assert [r.m is not None for r in rows] == [True, False, False]
    with pytest.raises(ValueError):
        parse_time_bound(texts[1])


def test_empty_names_are_names(spark):
    rows = spark.createDataFrame([("x", ""), ("x", "a"), ("y", ""), ("z", None)], "link string, name string")
    found = {r.link: r.vehicles_est for r in approx_distinct_vehicles_per_link(rows).collect()}
    assert found == {"x": pytest.approx(2), "y": pytest.approx(1), "z": pytest.approx(0)}


def test_every_updated_row_is_printed(spark, capsys):
    print_batch(spark.range(60), 3)
    assert len(capsys.readouterr().out.splitlines()) == 61


def test_questions_over_stores_that_the_ingest_wrote(spark, sf0001, scratch):
    ingest.ingest_positions(spark, sf0001, scratch, slices=1)
    raw, log = (scan_collection(spark, f"{scratch}/store", name) for name in ("raw", "changelog"))
    start, end = "24/05/2024 00:00:00", "08/06/2024 23:59:59"
    assert least_busy_link(log, start, end).count() == 1
    assert longest_trip(raw, start, end).count() == 1
    bounded = raw.where("event_date = date '2024-06-01' and event_time > timestamp_ntz '2024-06-01 12:00:00'")
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "GreaterThan(event_time" in plan


def test_time_range_on_the_command_line(spark, tmp_path, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bounds = ["--start", "01/01/1999 00:00:00", "--end", "02/01/1999 00:00:00"]
    assert main(["run", "least_busy_link", folder, "--output", str(tmp_path / "none"), *bounds]) == 0
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0
    with pytest.raises(SystemExit):
        main(["run", "link_count", folder, *bounds])


def test_numbers_in_text_fields_stay_as_written(spark):
    from roadflow.operators.events import decode_json

    written = ["12.50", "1e3", "-0", "0.1234567890123456789012345", "7", "-1.5E-7"]
    payloads = [f'{{"name": {n}, "link":{n} ,"speed":{n}, "time":"a \\"name\\": 1.50, b"}}' for n in written]
    payloads += ['{"name": 01.5}', '{"name": 1.}', '{"name": [1.50]}']
    rows = spark.createDataFrame([(k, bytearray(p.encode())) for k, p in enumerate(payloads)], "offset int, value binary")
    found = decode_json(rows, keep=("offset",)).orderBy("offset").collect()
    assert [(r.name, r.link) for r in found[: len(written)]] == [(n, n) for n in written]
    assert {r.time for r in found[: len(written)]} == {'a "name": 1.50, b'}
    assert [r.speed for r in found[:2]] == [12.5, 1000.0]
    assert [r.corrupt for r in found] == [False] * len(written) + [True, True, False]
