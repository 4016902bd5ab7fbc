"""Laws of the store jobs, sketches, scans and models on the test tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadflow.operators.models import trip_abort_predictions
from roadflow.plans import common, models, replay, reports
from roadflow.sources.tables import scan_trajectories


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_sketches_are_within_their_bounds(spark, folder):
    raw = pq.read_table(os.path.join(folder, "raw_positions.parquet")).to_pylist()
    names, speeds, events = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in raw:
        events[r["link"]] += 1
        if r["name"] is not None:
            names[r["link"]].add(r["name"])
        if r["speed"] is not None and not math.isnan(r["speed"]):
            speeds[r["link"]].append(r["speed"])
    for r in reports.approx_distinct_vehicles_per_link(spark, folder).collect():
        assert r.events == events[r.link]
        exact = len(names[r.link])
        assert (exact == 0 and r.vehicles_est == 0) or abs(r.vehicles_est - exact) <= 0.05 * exact
    got = {r.link: r for r in reports.approx_speed_percentiles(spark, folder).collect()}
    assert set(got) == {k for k, v in speeds.items() if v}
    for link, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[link].n == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, got[link].p50), (0.9, got[link].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= tol for k in ranks)


def test_dedup_copies_sum_to_rows(spark, folder):
    dedup = reports.dedup_raw_store(spark, folder)
    total = common.raw_store(spark, folder).count()
    assert dedup.agg(F.sum("copies")).first()[0] == total


def test_parse_time_formats_back(spark, folder):
    from roadflow.functions import format_event_time

    df = reports.parse_time(spark, folder).where(F.col("event_time").isNotNull())
    assert df.where(format_event_time(F.col("event_time")) != F.col("time")).count() == 0


def test_encode_json_decodes_to_stored_fields(spark, folder):
    from roadflow.functions import decode_event_columns
    from roadflow.schemas import EVENT_FIELDS

    enc = reports.encode_json(spark, folder)
    back = enc.select("_id", *[c.alias(n) for n, c in decode_event_columns(F.encode("payload", "UTF-8")).items()])
    stored = common.raw_store(spark, folder, keep_id=True).select("_id", *EVENT_FIELDS)
    assert back.exceptAll(stored).count() == 0 or _nan_safe_equal(back, stored)


def _nan_safe_equal(a, b):
    from roadflow.schemas import EVENT_FIELDS

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    return sorted(map(key, a.select("_id", *EVENT_FIELDS).collect()), key=repr) == sorted(
        map(key, b.select("_id", *EVENT_FIELDS).collect()), key=repr
    )


def test_publish_topic_round_trip(spark, folder, tmp_path):
    from roadflow.schemas import EVENT_FIELDS

    got = replay.publish_topic_job(spark, folder, work_dir=str(tmp_path))
    stored = common.raw_store(spark, folder).select(*EVENT_FIELDS)
    assert got.count() == stored.count()
    assert _nan_safe_equal(got.withColumn("_id", F.lit(1)), stored.withColumn("_id", F.lit(1)))


def test_scan_rejects_missing_or_incompatible_columns(spark, tmp_path):
    bad = str(tmp_path / "traj")
    spark.createDataFrame([("a", "x")], "name string, t string").write.parquet(bad)
    with pytest.raises(ValueError, match="missing column orig"):
        scan_trajectories(spark, bad)


def test_trip_abort_classifier_scores_held_out_trips(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pred = models.trip_abort_classifier(spark, folder).collect()
    assert len(pred) > 0
    acc = sum(r.aborted == r.predicted for r in pred) / len(pred)
    majority = max(sum(r.aborted for r in pred), len(pred) - sum(r.aborted for r in pred)) / len(pred)
    assert acc >= majority - 0.05
    assert all(0.0 <= r.abort_probability <= 1.0 for r in pred)


def test_rare_aborts_are_predicted_where_they_depend_on_the_origin(spark):
    """Made-up trips: 1 in 20 starts at a gate from which nobody arrives; some are still under way."""
    rows = []
    for i in range(1200):
        orig, end = ("shut", "trip_aborted") if i % 20 == 0 else (f"open{i % 3}", "trip_end")
        rows += [(str(i), orig, "d", i, "waiting_at_origin_node"), (str(i), orig, "d", i + 5, "ab")]
        rows += [(str(i), orig, "d", i + 10, end)] if i % 7 else []
    traj = spark.createDataFrame(rows, "name string, orig string, dest string, t long, link string")
    pred = trip_abort_predictions(traj).collect()
    assert {r.predicted for r in pred if r.orig == "shut"} == {1} and {r.predicted for r in pred if r.orig != "shut"} == {0}
    assert all(int(r.name) % 7 and r.departure_t == int(r.name) for r in pred)


def test_speed_forecast_beats_persistence_one_minute_ahead(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = models.link_speed_forecast(spark, folder).collect()
    assert {r.horizon for r in rows} == {1, 2, 3}
    ahead, rows = [r for r in rows if r.actual_speed is None], [r for r in rows if r.actual_speed is not None]
    last = max(r.minute for r in rows)
    assert ahead and all(r.minute > last and r.forecast_speed is not None for r in ahead)
    for h, bound in ((1, 1.0), (2, 1.1), (3, 1.1)):
        sel = [r for r in rows if r.horizon == h]
        model_err = sum(abs(r.forecast_speed - r.actual_speed) for r in sel) / len(sel)
        naive_err = sum(abs(r.persistence_speed - r.actual_speed) for r in sel) / len(sel)
        assert model_err <= naive_err * bound, (h, model_err, naive_err)
