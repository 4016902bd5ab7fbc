"""Range questions answered from hourly extremes equal a scan of the stores."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from roadflow.plans import common, ingest
from roadflow.operators.ranges import range_report
from roadflow.streaming import extremes

RANGES = [
    ("30/05/2024 12:00:00", "02/06/2024 12:00:00"),
    ("30/05/2024 12:13:14", "02/06/2024 11:59:59"),
    ("01/06/2024 08:10:00", "01/06/2024 08:50:00"),
    ("01/06/2024 08:59:59", "01/06/2024 09:00:00"),
    ("01/06/2024 08:30:00", "01/06/2024 10:00:00"),
    ("02/06/2024 00:00:00", "01/06/2024 00:00:00"),
    ("01/01/1999 00:00:00", "01/01/2031 00:00:00"),
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def table(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("extremes"))
    ingest.hourly_extremes(spark, folder, root)
    return extremes.read_extremes(spark, root + "/link_stats_log", root + "/raw_positions").cache()


@pytest.mark.parametrize("bounds", RANGES)
def test_answers_equal_a_scan(spark, folder, table, bounds):
    stores = common.changelog(spark, folder), common.raw_store(spark, folder)
    found = extremes.answer_range(table, *stores, *bounds).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, range_report(*stores, *bounds).collect()))


def test_ends_are_cut_at_whole_hours():
    assert extremes.split_range("01/06/2024 08:00:00", "01/06/2024 09:59:59") == (("01/06/2024 08:00:00", "01/06/2024 10:00:00"), [])
    assert extremes.split_range("01/06/2024 07:00:01", "01/06/2024 09:00:00") == (
        ("01/06/2024 08:00:00", "01/06/2024 09:00:00"),
        [("01/06/2024 07:00:01", "01/06/2024 07:59:59"), ("01/06/2024 09:00:00", "01/06/2024 09:00:00")],
    )


def test_only_the_days_of_the_ends_are_read(spark, folder, table, scratch):
    """On a store kept by date, the scans for a long range touch the folders of its two ends."""
    ingest.append_raw(spark, folder, scratch)
    raw = spark.read.parquet(scratch + "/store/raw")
    found = extremes.answer_range(table, common.changelog(spark, folder), raw, "28/05/2024 12:30:00", "05/06/2024 12:30:00")
    assert found.count() == 3
    plan = found._jdf.queryExecution().optimizedPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    days = {tuple(re.findall(r"event_date#\d+ [<>]= (\S+?)\)", f)) for f in re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)}
    assert days - {()} == {("2024-05-28", "2024-05-28"), ("2024-06-05", "2024-06-05")}


def test_late_rows_find_their_hour(spark, scratch):
    schema = "link string, vcount long, vspeed double, time string, event_time timestamp_ntz"
    at = lambda t: F.lit(t).cast("timestamp_ntz")
    row = lambda n, v: spark.createDataFrame([("L", n, v, "x")], "link string, vcount long, vspeed double, time string").withColumn("event_time", at("2024-06-01 08:15:00"))
    keep = extremes.extremes_table(scratch)
    for batch, rows in enumerate((row(5, 1.0), row(3, float("nan")), row(9, None), spark.createDataFrame([], schema))):
        keep(extremes.changelog_candidates(rows).withColumn("hour_start", at("2024-06-01 08:00:00")), batch)
    assert {r.question: r.value for r in keep.read(spark).collect()} == {"least_busy_link": 3.0, "fastest_link": 1.0}
