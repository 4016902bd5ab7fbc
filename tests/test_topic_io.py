"""Topic sources and sinks: Kafka wiring and Parquet topic metadata."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadflow.plans import common
from roadflow.sources.topic import kafka_options, land_topic, publish_topic, read_published, stream_topic


def test_kafka_options_name_the_topic():
    opts = kafka_options("broker:9092", "positions", maxOffsetsPerTrigger=1000)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "positions",
        "topic": "positions",
        "maxOffsetsPerTrigger": "1000",
    }


def test_kafka_stream_asks_for_the_kafka_source(spark):
    # The Kafka package is not on this classpath, so resolving the source must
    # fail by naming it; that shows the reader is wired to Spark's Kafka source.
    with pytest.raises(Exception, match="(?i)kafka"):
        stream_topic(spark, None, fmt="kafka", options=kafka_options("broker:9092"))


def test_parquet_topic_offsets_are_contiguous_per_partition(spark, tmp_path):
    df = spark.range(0, 1000).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value"), F.col("id"))
    target = str(tmp_path / "topic")
    publish_topic(df, target, partitions=3, order_by=["id"])
    topic = read_published(spark, target)
    rows = topic.groupBy("partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")
    ).collect()
    assert sorted(r.partition for r in rows) == [0, 1, 2]
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in rows)
    assert sum(r.n for r in rows) == 1000
    assert topic.where(F.col("key").isNotNull()).count() == 0


def test_second_publish_continues_the_offsets(spark, tmp_path):
    df = spark.range(0, 100, 1, 4).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value"), "id")
    target = str(tmp_path / "topic")
    for _ in range(2):
        publish_topic(df, target, partitions=2)
    topic = read_published(spark, target)
    assert topic.count() == topic.select("partition", "offset").distinct().count() == 200


def test_append_time_orders_records_of_all_partitions(spark, tmp_path):
    df = spark.range(0, 90, 1, 3).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value"), (F.col("id") % 30).alias("tick"))
    publish_topic(df, str(tmp_path / "topic"), order_by=["tick"], sent_after="tick")
    rows = read_published(spark, str(tmp_path / "topic")).orderBy("timestamp").select(F.col("value").cast("string").cast("int") % 30).collect()
    assert [r[0] for r in rows] == sorted(r[0] for r in rows) and len(rows) == 90


def test_landed_slices_cover_the_topic_once(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    messages = common.topic(spark, folder)
    written = land_topic(messages, str(tmp_path / "landing"), slices=3)
    assert len(written) == 3
    landed = spark.read.parquet(*written)
    assert landed.count() == messages.count()
    assert landed.select("partition", "offset").exceptAll(messages.select("partition", "offset")).count() == 0
