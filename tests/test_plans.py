"""Physical-plan properties of the batch jobs."""

from __future__ import annotations

import os

import pytest

from roadflow.plans import mobility, replay, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    reports.link_stats, reports.link_latest_time_lexical, reports.least_busy_link, reports.fastest_link,
    reports.longest_trip, reports.range_report_lexical, reports.latest_link_snapshot, reports.changelog_restarts,
    reports.daily_link_counts, reports.approx_distinct_vehicles_per_link, reports.approx_speed_percentiles,
    reports.decode_json, reports.decode_json_dynamic, reports.replay_topic, reports.topic_link_stats,
    reports.late_messages, reports.approx_event_lag_quantiles, replay.tick_link_changelog,
    replay.trajectory_link_stats, replay.replay_ticks, mobility.vehicle_trip_outcomes,
    mobility.link_traversal_times, mobility.speed_density_fit, mobility.link_speed_index,
    mobility.link_congestion_episodes, mobility.link_flow_rates, mobility.vehicle_link_paths,
    mobility.od_route_choices, mobility.junction_turn_counts, mobility.trip_stops, mobility.trip_delays,
    mobility.od_travel_times, mobility.link_queue_lengths, mobility.link_travel_time_reliability,
    mobility.signal_group_delays,
    reports.changelog_run_segments,
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job", BATCH, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize(
    "job", [reports.least_busy_link, reports.fastest_link_lexical, reports.longest_trip], ids=lambda j: j.__name__
)
def test_top_questions_use_take_ordered(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan


def test_text_range_and_markers_reach_parquet(spark, folder):
    plan = _plan(reports.filter_time_range_lexical(spark, folder))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,01/06/2024 00:00:00)" in plan
    plan = _plan(replay.drop_stopped(spark, folder))
    assert "PushedFilters: [Or(IsNull(link),Not(In(link," in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(reports.link_count(spark, folder))
    assert "ReadSchema: struct<link:string>" in plan
    plan = _plan(replay.time_horizon(spark, folder))
    assert "ReadSchema: struct<t:bigint>" in plan


SEQUENCE_SCANS = [
    (mobility.vehicle_link_paths, "name:string,t:bigint,link:string"),
    (mobility.trip_stops, "name:string,t:bigint,link:string,v:double"),
]


@pytest.mark.parametrize("job, columns", SEQUENCE_SCANS, ids=lambda x: getattr(x, "__name__", ""))
def test_sequence_scans_are_pruned_and_filtered(spark, folder, job, columns):
    plan = _plan(job(spark, folder))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "IsNotNull(link), Not(In(link, [trip_aborted,trip_end,waiting_at_origin_node]" in plan
