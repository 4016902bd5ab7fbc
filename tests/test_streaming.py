"""Streaming jobs: changelog laws, restarts and idempotent batch writes."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadflow.plans import ingest, replay, reports
from roadflow.sources.topic import land_topic, stream_topic
from roadflow.streaming import sinks
from roadflow.streaming.pipeline import decoded_stream, start_ingest


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def final_stats(spark, folder):
    return {r.link: tuple(r) for r in reports.topic_link_stats(spark, folder).collect()}


def _same(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not (math.isnan(x) and math.isnan(y)) and not math.isclose(x, y, rel_tol=1e-9):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def test_changelog_laws(spark, folder, scratch, final_stats):
    log = ingest.append_stats_changelog(spark, folder, work_dir=scratch, slices=4).collect()
    assert {r.batch_id for r in log} == {0, 1, 2, 3}
    per_link = defaultdict(list)
    for r in log:
        per_link[r.link].append(r)
    assert set(per_link) == set(final_stats)
    for link, versions in per_link.items():
        versions.sort(key=lambda r: r.batch_id)
        counts = [v.vcount for v in versions]
        assert counts == sorted(set(counts)), link
        last = versions[-1]
        assert _same((last.link, last.vcount, last.vspeed, last.time), final_stats[link])


def test_ingest_and_resume_agree_with_batch(spark, folder, scratch, final_stats):
    whole = {r.link: r for r in ingest.ingest_positions(spark, folder, work_dir=scratch + "/a").collect()}
    resumed = {r.link: r for r in ingest.resume_ingest_after_stop(spark, folder, work_dir=scratch + "/b").collect()}
    assert set(whole) == set(resumed) == set(final_stats)
    for link, exp in final_stats.items():
        for got in (whole[link], resumed[link]):
            assert got.raw_rows == got.vcount
            assert _same((got.link, got.vcount, got.vspeed, got.time), exp)


def test_merge_state_and_lexical_running_stats(spark, folder, scratch, final_stats):
    state = {r.link: tuple(r) for r in ingest.merge_link_state(spark, folder, work_dir=scratch + "/m").collect()}
    assert set(state) == set(final_stats)
    for link, exp in final_stats.items():
        assert _same(state[link], exp)
    lexical = {r.link: r.time for r in ingest.running_link_stats_lexical(spark, folder, work_dir=scratch + "/l").collect()}
    decoded = reports.flatten_payload(spark, folder)
    exp_text = {r.link: r.t for r in decoded.groupBy("link").agg(F.max("time").alias("t")).collect()}
    assert lexical == exp_text


def test_batch_folder_writer_replay_adds_nothing(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    writer = sinks.BatchFolderWriter(scratch + "/store")
    writer(df, 0)
    writer(df, 1)
    writer(df, 1)
    stored = sinks.read_batches(spark, scratch + "/store")
    assert stored.count() == 4
    assert sorted(r.batch_id for r in stored.collect()) == [0, 0, 1, 1]


def test_link_state_merger_replay_leaves_table_unchanged(spark, scratch):
    merger = sinks.LinkStateMerger(scratch + "/state")
    b0 = spark.createDataFrame([("A", 1), (None, 2)], "link string, vcount bigint")
    b1 = spark.createDataFrame([("A", 5)], "link string, vcount bigint")
    merger(b0, 0)
    merger(b1, 1)
    first = sorted(map(tuple, sinks.read_link_state(spark, scratch + "/state").collect()), key=repr)
    merger(b1, 1)
    again = sorted(map(tuple, sinks.read_link_state(spark, scratch + "/state").collect()), key=repr)
    assert first == again == sorted([("A", 5), (None, 2)], key=repr)


def test_store_without_checkpoint_is_refused(spark, folder, scratch):
    land_topic(reports.common.topic(spark, folder), scratch + "/landing", 1)
    (spark.range(1).write.parquet(scratch + "/store/raw/batch_id=0"))
    with pytest.raises(RuntimeError):
        start_ingest(spark, scratch + "/landing", scratch + "/store", scratch + "/checkpoint")


def test_sinks_refuse_stores_of_another_checkpoint(spark, folder, scratch):
    sinks.LinkStateMerger(scratch + "/state")(spark.createDataFrame([("A", 1)], "link string, vcount bigint"), 5)
    land_topic(reports.common.topic(spark, folder), scratch + "/landing", 1)
    events = decoded_stream(stream_topic(spark, scratch + "/landing"))
    for start in (sinks.append_raw, sinks.append_stats_changelog, sinks.merge_link_state):
        with pytest.raises(RuntimeError, match="has no checkpoint"):
            start(events, scratch + "/state", scratch + "/new")


def test_unfinished_state_version_is_not_read(spark, scratch):
    merger = sinks.LinkStateMerger(scratch + "/state")
    merger(spark.createDataFrame([("A", 1)], "link string, vcount bigint"), 0)
    merger(spark.createDataFrame([("A", 2)], "link string, vcount bigint"), 1)
    os.rename(scratch + "/state/version=1/_SUCCESS", scratch + "/marker")
    assert [tuple(r) for r in sinks.read_link_state(spark, scratch + "/state").collect()] == [("A", 1)]


def test_published_ticks_are_ordered_within_partitions(spark, folder, scratch):
    replay.publish_positions(spark, folder, work_dir=scratch, partitions=3)
    topic = spark.read.parquet(scratch + "/topic")
    decoded = topic.select("partition", "offset", F.from_json(F.col("value").cast("string"), "time string")["time"].alias("time"))
    rows = decoded.collect()
    assert len(rows) > 0
    by_part = defaultdict(list)
    for r in rows:
        by_part[r.partition].append(r)
    import datetime as dt

    for part in by_part.values():
        part.sort(key=lambda r: r.offset)
        times = [dt.datetime.strptime(r.time, "%d/%m/%Y %H:%M:%S") for r in part]
        ticks = [math.ceil(((t - dt.datetime(2024, 6, 1)).total_seconds()) / 5) for t in times]
        assert ticks == sorted(ticks)


def test_stream_topic_copies_every_record(spark, folder, scratch):
    got = ingest.stream_topic_job(spark, folder, work_dir=scratch)
    src = reports.common.topic(spark, folder).select("value", "partition", "offset", "timestamp")
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_document_ids_are_deterministic_and_null_safe(spark):
    from roadflow.streaming.sinks import document_ids

    df = spark.createDataFrame([(0, 1, "a"), (0, 2, None), (1, 1, "a")], "partition int, offset long, link string")
    first = [r._id for r in document_ids(df, ["partition", "offset"]).orderBy("partition", "offset").collect()]
    again = [r._id for r in document_ids(df, ["partition", "offset"]).orderBy("partition", "offset").collect()]
    assert first == again and len(set(first)) == 3 and all(len(i) == 64 for i in first)
    per_batch = {r._id for r in document_ids(df.select("link"), ["link"], batch_id=3).collect()}
    assert len(per_batch) == 2


def test_scan_collection_reads_a_parquet_store(spark, folder, scratch):
    from roadflow.sources.tables import scan_collection

    raw = spark.read.parquet(os.path.join(folder, "raw_positions.parquet"))
    raw.write.parquet(scratch + "/store/raw")
    got = scan_collection(spark, scratch + "/store", "raw")
    assert got.count() == raw.count() and "event_time" in got.columns


def test_one_failing_output_fails_the_job(spark, folder, scratch):
    from roadflow.sources.topic import stream_topic
    from roadflow.streaming.pipeline import await_all, decoded_stream

    land_topic(reports.common.topic(spark, folder), scratch + "/landing", 1)

    def broken(_df, _batch_id):
        raise RuntimeError("store unavailable")

    good = sinks.append_raw(
        decoded_stream(stream_topic(spark, scratch + "/landing")), scratch + "/raw", scratch + "/ck/raw",
        {"availableNow": True},
    )
    bad = sinks.foreach_batch(
        decoded_stream(stream_topic(spark, scratch + "/landing")), broken, scratch + "/ck/bad", "append",
        {"availableNow": True},
    )
    with pytest.raises(Exception, match="store unavailable"):
        await_all([bad, good], bounded=True)
    assert not good.isActive and not bad.isActive


def test_console_sink_reports_updated_links(spark, folder, scratch, capsys):
    from roadflow.sources.topic import stream_topic
    from roadflow.streaming.pipeline import await_all, decoded_stream
    from roadflow.streaming.running import running_link_stats

    land_topic(reports.common.topic(spark, folder), scratch + "/landing", 1)
    stats = running_link_stats(decoded_stream(stream_topic(spark, scratch + "/landing")))
    q = sinks.console_stats(stats, scratch + "/ck", {"availableNow": True}, partitions=4)
    await_all([q])
    progress = q.lastProgress
    printed = [line for line in capsys.readouterr().out.splitlines() if line and not line.startswith("batch ")]
    assert len(printed) == reports.topic_link_stats(spark, folder).count()
    assert progress["numInputRows"] == reports.common.topic(spark, folder).count()
    assert progress["stateOperators"][0]["numRowsUpdated"] == reports.topic_link_stats(spark, folder).count()


def test_time_range_prunes_store_partitions(spark, folder, scratch):
    from roadflow.operators.ranges import filter_time_range

    ingest.append_raw(spark, folder, work_dir=scratch, slices=2)
    store = sinks.read_batches(spark, scratch + "/store/raw")
    start, end = "30/05/2024 12:00:00", "02/06/2024 12:00:00"
    got = filter_time_range(store, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    pruned = got.select("partition", "offset").collect()
    full = filter_time_range(store.drop("event_date"), start, end).select("partition", "offset").collect()
    assert sorted(map(tuple, pruned)) == sorted(map(tuple, full)) and len(pruned) > 0


def test_append_raw_store_holds_every_decoded_record(spark, folder, scratch):
    from roadflow.functions import parse_event_time

    got = ingest.append_raw(spark, folder, work_dir=scratch, slices=3)
    exp = reports.flatten_payload(spark, folder).withColumn("event_time", parse_event_time(F.col("time")))
    cols = got.columns
    assert got.count() == exp.count()
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols])
    a = got.select(key.alias("k")).groupBy("k").count()
    b = exp.select(*cols).select(key.alias("k")).groupBy("k").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changelog_ids_differ_between_checkpoints(spark):
    from roadflow.streaming.sinks import document_ids

    df = spark.createDataFrame([("A",)], "link string")
    a = document_ids(df, ["link"], batch_id=0, namespace="ck/one").first()._id
    b = document_ids(df, ["link"], batch_id=0, namespace="ck/two").first()._id
    assert a != b
