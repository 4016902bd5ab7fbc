"""Live tables and the one-pass ingest: any arrival order, replays and restarts give the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from roadflow.plans import common, ingest
from roadflow.streaming import live
from roadflow.streaming.consistent import CHANGELOG, CURRENT, RAW, ConsistentWriter, open_output
from roadflow.streaming.keyed import KeyedTable
from roadflow.streaming.pipeline import await_all
from roadflow.sources.topic import stream_topic
from tests import topic_rules as rules

FIELDS = ("name", "origin", "destination", "event_time", "link", "position", "spacing", "speed")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def decoded(folder):
    """Every record with its decoded fields and valid time."""
    out = []
    for r in rules.records(os.path.join(folder, "position_messages.parquet")):
        fields, _ = rules.decode(r["value"])
        out.append(r | fields | {"event_time": rules.valid_time(fields["time"])})
    return out


def seen_last(decoded):
    best = {}
    for r in decoded:
        if r["name"] is None or r["event_time"] is None:
            continue
        key = (r["event_time"], r["timestamp"], r["topic"], r["partition"], r["offset"])
        if r["name"] not in best or key > best[r["name"]][0]:
            best[r["name"]] = key, r
    return {name: tuple(r[f] for f in FIELDS) for name, (_, r) in best.items()}


def assert_same(found, told):
    assert found.keys() == told.keys()
    for key, row in told.items():
        assert rules.isclose_rows(found[key], row), (found[key], row)


def test_vehicles_are_where_they_were_seen_last(spark, folder, decoded, scratch):
    told = seen_last(decoded)
    found = ingest.current_vehicle_positions(spark, folder, scratch + "/whole")
    assert_same({r.name: tuple(r) for r in found.collect()}, told)
    found = ingest.current_vehicle_positions(spark, folder, scratch + "/restarted", slices=3)
    assert_same({r.name: tuple(r) for r in found.collect()}, told)


def test_late_batches_never_move_a_vehicle_back(spark, folder, decoded, scratch):
    """The latest records come first, and two batches are delivered again."""
    topic = common.topic(spark, folder)
    day = F.to_date("timestamp")
    days = [r[0] for r in topic.select(day).distinct().orderBy(F.desc("to_date(timestamp)")).collect()]
    table = live.vehicle_table(scratch)
    table.merge_every = 3
    for batch, d in [*enumerate(days), (len(days) - 2, days[-2]), (len(days) - 1, days[-1])]:
        table(live.timed_events(topic.where(day == d)).where(F.col("name").isNotNull()), batch)
    assert len(os.listdir(scratch)) < len(days)  # merged versions are gone
    assert_same({r.name: tuple(r) for r in table.read(spark).select(*FIELDS).collect()}, seen_last(decoded))


def test_a_batch_writes_only_the_keys_it_touches(spark, scratch):
    table = KeyedTable(scratch, ["k"], merge_every=2)
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    table(rows(("a", 1), ("b", 1), (None, 1)), 0)
    for _ in range(2):
        table(rows(("a", 2)), 1)  # also merges into a base; the second time from the version before it
    table(rows((None, 3)), 2)
    assert spark.read.parquet(scratch + "/version=2").count() == 1
    assert {tuple(r) for r in table.read(spark).collect()} == {("a", 2), ("b", 1), (None, 3)}
    assert {tuple(r) for r in table.read(spark, 1).collect()} == {("a", 2), ("b", 1), (None, 1)}
    assert KeyedTable(scratch + "/none", ["k"]).read(spark) is None


def test_link_speeds_per_window(spark, folder, decoded, scratch):
    free = {r.link: r.free_flow_speed for r in common.road_links(spark, folder).collect()}
    sums = {}
    for r in decoded:
        if r["event_time"] and r["link"] in free and r["speed"] is not None and not math.isnan(r["speed"]):
            t = r["event_time"]
            sums.setdefault((r["link"], t - dt.timedelta(minutes=t.minute % 5, seconds=t.second)), []).append(r["speed"])
    told = {k: (*k, len(v), sum(v) / len(v), sum(v) / len(v) / free[k[0]]) for k, v in sums.items()}
    for slices in (None, 3):
        found = ingest.live_link_speeds(spark, folder, f"{scratch}/{slices}", slices).collect()
        assert_same({tuple(r)[:2]: tuple(r) for r in found}, told)
    changed = spark.read.parquet(f"{scratch}/3/speeds/version=2").count()
    assert 0 < changed < len(told)
    latest = live.latest_speeds(spark, f"{scratch}/3/speeds").collect()
    assert {r.window_start for r in latest} == {max(k[1] for k in told)}


def test_answers_come_from_daily_runs(spark, folder, decoded, scratch):
    start, end = "29/05/2024 00:00:00", "03/06/2024 00:00:00"
    found = {r.question: r.value for r in ingest.answer_from_ingested_stores(spark, folder, start, end, scratch).collect()}
    lo, hi = rules.valid_time(start), rules.valid_time(end)
    versions, so_far = [], []
    for day in sorted({r["timestamp"].date() for r in decoded}):
        today = [r for r in decoded if r["timestamp"].date() == day]
        so_far += today
        links = {r["link"] for r in today}
        versions += [v for v in rules.link_stats(so_far) if v[0] in links]
    versions = [v for v in versions if v[3] and lo <= rules.valid_time(v[3]) <= hi]
    numbers = lambda values: [v for v in values if v is not None and not math.isnan(v)]
    assert found["least_busy_link"] == min(v[1] for v in versions)
    assert math.isclose(found["fastest_link"], max(numbers(v[2] for v in versions)), rel_tol=1e-9)
    assert found["longest_trip"] == max(numbers(r["position"] for r in decoded if r["event_time"] and lo <= r["event_time"] <= hi))


def test_readers_see_complete_batches_only(spark, scratch):
    schema = "name string, origin string, destination string, time string, link string, position float, spacing float, speed float, topic string, partition int, offset long, event_time timestamp_ntz"
    row = lambda link, speed, k: ("n", "o", "d", "t", link, 1.0, 1.0, speed, "t", 0, k, dt.datetime(2024, 6, 1, 0, 0, k))
    batches = [[row("A", 2.0, 0), row("B", None, 1)], [row("A", 4.0, 2), row(None, 1.0, 3)], []]
    writer = ConsistentWriter(scratch)
    with pytest.raises(FileNotFoundError):
        open_output(spark, scratch, RAW)
    writer(spark.createDataFrame(batches[0], schema), 0)
    writer.write_raw(spark.createDataFrame(batches[1], schema), 1)  # breaks off here
    writer.write_current(spark, 1)
    assert open_output(spark, scratch, RAW).count() == 2
    assert {tuple(r)[:3] for r in open_output(spark, scratch, CURRENT).collect()} == {("A", 1, 2.0), ("B", 1, None)}
    for k in (1, 1, 2):
        writer(spark.createDataFrame(batches[k], schema), k)
    assert open_output(spark, scratch, RAW).count() == 4
    assert {tuple(r) for r in open_output(spark, scratch, CURRENT).collect()} == {
        ("A", 2, 3.0, "01/06/2024 00:00:02"), ("B", 1, None, "01/06/2024 00:00:01"), (None, 1, 1.0, "01/06/2024 00:00:03")
    }
    log = open_output(spark, scratch, CHANGELOG).select("link", "vcount", "batch_id").collect()
    assert {tuple(r) for r in log} == {("A", 1, 0), ("B", 1, 0), ("A", 2, 1), (None, 1, 1)} and len(log) == 4


def test_topic_is_streamed_where_it_lies(spark, folder, scratch):
    ingest.append_raw(spark, folder, scratch)
    assert sorted(os.listdir(scratch)) == ["checkpoint", "store"]


def test_a_folder_is_streamed_file_by_file(spark, folder, scratch):
    topic = common.topic(spark, folder)
    topic.repartition(3).write.parquet(scratch + "/topic.parquet")
    seen = []
    query = stream_topic(spark, scratch + "/topic.parquet", max_files_per_trigger=1).writeStream.trigger(availableNow=True)
    await_all([query.option("checkpointLocation", scratch + "/ck").foreachBatch(lambda df, _: seen.append(df.count())).start()])
    assert len(seen) == 3 and sum(seen) == topic.count()
