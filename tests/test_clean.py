"""Clean observations against a plain statement of the rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadflow.operators.clean import quarantined, write_clean_positions
from roadflow.plans import common, ingest
from tests import topic_rules as rules

FIELDS = ("name", "event_time", "link", "origin", "destination", "position", "spacing", "speed", "partition", "offset")


def rule(record, links):
    """The record as a sound observation, or None."""
    fields, corrupt = rules.decode(record["value"])
    fields = {k: v.strip(" ") if isinstance(v, str) else v for k, v in fields.items()}
    small = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    time, link = rules.valid_time(fields["time"]), fields["link"]
    meant = [link] if link in links else [x for x in links if link is not None and small(x) == small(link)]
    if corrupt or not fields["name"] or time is None or len(meant) != 1:
        return None
    return record | fields | {"event_time": time, "link": meant[0]}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_observations_follow_the_rules(spark, name, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    links = {r.link for r in common.road_links(spark, folder).collect()}
    told, bad = {}, 0
    for r in rules.records(os.path.join(folder, "position_messages.parquet")):
        seen = rule(r, links)
        bad += seen is None
        if seen:
            order = tuple(seen[k] for k in ("timestamp", "topic", "partition", "offset"))
            key = seen["name"], seen["event_time"]
            told[key] = min(told.get(key, (order, seen)), (order, seen), key=lambda x: x[0])
    found = {(r.name, r.event_time): tuple(r) for r in ingest.clean_positions(spark, folder, scratch).collect()}
    assert found.keys() == told.keys() and len(told) > 1000
    for key, (_, row) in told.items():
        assert rules.isclose_rows(found[key], tuple(row[f] for f in FIELDS))
    aside = quarantined(spark.read.parquet(scratch + "/records"))
    assert aside.count() == bad


def test_links_are_named_exactly_or_uniquely(spark, scratch):
    roads = spark.createDataFrame([("Ab",), ("aB",), ("Cd",), ("É",)], "link string")
    told = {"Ab": "Ab", " aB  ": "aB", "ab": None, "CD": "Cd", "cd": "Cd", "é": None, "\tCd": None, "": None}
    payload = F.to_json(F.struct(F.col("id").cast("string").alias("name"), F.lit("01/06/2024 00:00:00").alias("time"), "link"))
    rows = spark.createDataFrame(list(enumerate(told)), "id long, link string")
    messages = rows.select(payload.cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"))
    write_clean_positions(messages.union(messages), roads, scratch)
    found = {r.offset: r.link for r in spark.read.parquet(scratch + "/observations").collect()}
    assert found == {i: link for i, link in enumerate(told.values()) if link}
    aside = quarantined(spark.read.parquet(scratch + "/records")).collect()
    assert {r.reason for r in aside} == {"unknown_link"} and len(aside) == 2 * 4 and all(r.value for r in aside)
