"""Vehicle paths, route choices, turns, delays, reliability and changelog runs against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from roadflow.operators.routes import (
    junction_turn_counts,
    link_entries,
    od_route_choices,
    od_travel_times,
    trip_delays,
    vehicle_link_paths,
)
from roadflow.operators.store import changelog_restarts, changelog_run_segments
from roadflow.plans import common
from tests.rows import assert_same_rows

MARKERS = ("waiting_at_origin_node", "trip_end", "trip_aborted")
TRAJ = "name string, orig string, dest string, t long, link string, x double, s double, v double"


def _trajectory_rows():
    rnd = random.Random(11)
    links = ["A", "B", "C", "hot"]
    rows = []
    for i in range(30):
        name = str(i)
        start = rnd.randrange(0, 9000)
        steps = 400 if i == 0 else rnd.randrange(1, 30)
        rows.append((name, "O", "D" if i % 3 else "E", start, "waiting_at_origin_node", -1.0, -1.0, -1.0))
        link = rnd.choice(links)
        for k in range(1, steps + 1):
            if rnd.random() < 0.3:
                link = rnd.choice(links)
            value = None if rnd.random() < 0.03 else link
            rows.append((name, "O", "D" if i % 3 else "E", start + 5 * k, value, 1.0, 1.0, 2.0))
        end = ["trip_end", "trip_aborted", None][i % 3]
        if end:
            rows.append((name, "O", "D" if i % 3 else "E", start + 5 * (steps + 1), end, -1.0, -1.0, -1.0))
    # Odd rows: exact copies, and a vehicle that only ever waited.
    rows += rows[5:9]
    rows.append(("waiter", "O", "E", 7, "waiting_at_origin_node", -1.0, -1.0, -1.0))
    rows.append(("waiter", "O", "E", 12, "trip_aborted", -1.0, -1.0, -1.0))
    return rows


def _brute_paths(rows):
    per = defaultdict(set)
    for r in rows:
        per[r[0]].add(r)
    out = {}
    for name, items in per.items():
        items = sorted(items, key=lambda r: r[3])
        real = [r for r in items if r[4] is not None and r[4] not in MARKERS]
        path = []
        for r in real:
            if not path or path[-1] != r[4]:
                path.append(r[4])
        seen = {r[4] for r in items}
        outcome = "arrived" if "trip_end" in seen else "aborted" if "trip_aborted" in seen else "unfinished"
        dep = real[0][3] if real else None
        out[name] = (name, items[0][1], items[0][2], dep, items[-1][3], outcome, len(path), tuple(path))
    return out


def test_paths_match_brute_force(spark):
    rows = _trajectory_rows()
    traj = spark.createDataFrame(rows, TRAJ)
    got = [tuple(r) for r in vehicle_link_paths(traj).collect()]
    assert_same_rows(got, list(_brute_paths(rows).values()))


def test_link_entries_do_not_depend_on_bucket_size(spark):
    traj = spark.createDataFrame(_trajectory_rows(), TRAJ)
    fine = link_entries(traj, bucket_seconds=15).collect()
    whole = link_entries(traj, bucket_seconds=10**9).collect()
    assert_same_rows(fine, whole)


def test_route_choices_match_brute_force(spark):
    rows = _trajectory_rows()
    paths = vehicle_link_paths(spark.createDataFrame(rows, TRAJ))
    got = [tuple(r) for r in od_route_choices(paths).collect()]
    groups = defaultdict(list)
    for name, orig, dest, dep, last, outcome, _, path in _brute_paths(rows).values():
        if outcome == "arrived":
            groups[(orig, dest, path)].append(None if dep is None else last - dep)
    pair_total = defaultdict(int)
    for (orig, dest, _), trips in groups.items():
        pair_total[(orig, dest)] += len(trips)
    expected = []
    for (orig, dest, path), times in groups.items():
        known = [x for x in times if x is not None]
        mean = sum(known) / len(known) if known else None
        expected.append((orig, dest, path, len(times), len(times) / pair_total[(orig, dest)], mean))
    assert_same_rows(got, expected)
    assert sum(r[3] for r in got) == sum(1 for v in _brute_paths(rows).values() if v[5] == "arrived")


def test_turn_counts_match_brute_force(spark):
    rows = _trajectory_rows()
    # Link "hot" is left out of the network table, so turns into it have no junction.
    network = [("A", "n1", "n2"), ("B", "n2", "n3"), ("C", "n3", "n1")]
    links = spark.createDataFrame(network, "link string, start_node string, end_node string")
    got = [tuple(r) for r in junction_turn_counts(spark.createDataFrame(rows, TRAJ), links).collect()]
    per = defaultdict(set)
    for r in rows:
        if r[4] is not None and r[4] not in MARKERS:
            per[r[0]].add((r[3], r[4]))
    turns = defaultdict(int)
    for items in per.values():
        items = sorted(items)
        for (_, a), (t, b) in zip(items, items[1:]):
            if a != b:
                turns[(t // 3600, a, b)] += 1
    out_of = defaultdict(int)
    for (hour, a, _), n in turns.items():
        out_of[(hour, a)] += n
    start = {link: node for link, node, _ in network}
    expected = [(start.get(b), hour, a, b, n, n / out_of[(hour, a)]) for (hour, a, b), n in turns.items()]
    assert_same_rows(got, expected)


# Link "hot" is left out of this network table, so trips that drove it have no free-flow time.
NETWORK = [("A", 100.0, 10.0), ("B", 50.0, 12.5), ("C", 300.0, 15.0)]


def _brute_delays(rows):
    seconds = {link: length / speed for link, length, speed in NETWORK}
    expected = []
    for name, orig, dest, dep, last, outcome, n, path in _brute_paths(rows).values():
        if outcome != "arrived" or not path:
            continue
        ff = sum(seconds[x] for x in path) if all(x in seconds for x in path) else None
        travel = float(last - dep)
        delay = None if ff is None else travel - ff
        index = None if ff is None else travel / ff
        expected.append((name, orig, dest, dep, last, n, travel, ff, delay, index))
    return expected


def test_trip_delays_match_brute_force(spark):
    rows = _trajectory_rows()
    links = spark.createDataFrame(NETWORK, "link string, length double, free_flow_speed double")
    got = [tuple(r) for r in trip_delays(spark.createDataFrame(rows, TRAJ), links).collect()]
    expected = _brute_delays(rows)
    assert any(r[7] is None for r in expected) and any(r[7] is not None for r in expected)
    assert_same_rows(got, expected)


def test_od_travel_times_match_brute_force(spark):
    rows = _trajectory_rows()
    links = spark.createDataFrame(NETWORK, "link string, length double, free_flow_speed double")
    got = [tuple(r) for r in od_travel_times(trip_delays(spark.createDataFrame(rows, TRAJ), links)).collect()]
    groups = defaultdict(list)
    for _, orig, dest, dep, _, _, travel, _, _, index in _brute_delays(rows):
        groups[(orig, dest, dep // 3600)].append((travel, index))
    expected = []
    for (orig, dest, hour), items in groups.items():
        travels = [x for x, _ in items]
        known = [i for _, i in items if i is not None]
        mean_index = sum(known) / len(known) if known else None
        expected.append((orig, dest, hour, len(items), sum(travels) / len(travels), min(travels), max(travels), mean_index))
    assert_same_rows(got, expected)


def test_turns_add_up_to_path_steps(spark, sf0001):
    traj = common.trajectories(spark, sf0001)
    turns = junction_turn_counts(traj, common.road_links(spark, sf0001)).agg(F.sum("turns")).first()[0]
    steps = vehicle_link_paths(traj).agg(F.sum(F.greatest(F.col("path_links") - 1, F.lit(0)))).first()[0]
    assert turns == steps > 0


LOG = "_id string, link string, vcount long, vspeed double, time string"


def _changelog_rows():
    rnd = random.Random(5)
    rows = []
    n = 0
    for link in ["a", "A", None, "hot"]:
        count = 0
        for k in range(300 if link == "hot" else 20):
            count = 1 if rnd.random() < 0.05 else count + rnd.randrange(1, 4)
            speed = rnd.choice([None, float("nan"), 10.0, 12.5])
            stamp = f"{1 + k // 48:02d}/06/2024 {(k // 2) % 24:02d}:{(k * 7) % 60:02d}:00"
            rows.append((f"{n:024x}", link, count, speed, stamp))
            n += 1
    # Odd rows: a version stored twice under a new id, and unreadable times.
    rows.append((f"{n:024x}", *rows[10][1:]))
    rows.append((f"{n + 1:024x}", "a", 99, 1.0, "31/06/2024 00:00:00"))
    rows.append((f"{n + 2:024x}", "a", 99, 1.0, None))
    return rows


def _brute_runs(rows):
    import datetime as dt

    versions = set()
    for _, link, vcount, vspeed, time in rows:
        try:
            et = dt.datetime.strptime(time, "%d/%m/%Y %H:%M:%S")
        except (TypeError, ValueError):
            continue
        key = "nan" if vspeed is not None and math.isnan(vspeed) else vspeed
        versions.add((link, et, vcount, key, time))
    per = defaultdict(list)
    for link, et, vcount, key, time in versions:
        per[link].append((et, vcount, key, time))

    def order(v):
        speed = v[2]
        rank = (0, 0.0) if speed is None else (2, 0.0) if speed == "nan" else (1, speed)
        return (v[0], v[1], rank, v[3])

    out = []
    for link, items in per.items():
        items.sort(key=order)
        run, segs = 1, defaultdict(list)
        for i, v in enumerate(items):
            if i > 0 and v[1] < items[i - 1][1]:
                run += 1
            segs[run].append(v)
        for run, vs in segs.items():
            speed = vs[-1][2]
            out.append((link, run, vs[0][0], vs[-1][0], len(vs), vs[-1][1], float("nan") if speed == "nan" else speed))
    return out


def test_run_segments_match_brute_force(spark):
    rows = _changelog_rows()
    log = spark.createDataFrame(rows, LOG)
    for bucket in (600, 3600, 10**9):
        got = [tuple(r) for r in changelog_run_segments(log, bucket_seconds=bucket).collect()]
        assert_same_rows(got, _brute_runs(rows))


def test_runs_per_link_are_restarts_plus_one(spark, sf0001):
    log = common.changelog(spark, sf0001, keep_id=True)
    runs = changelog_run_segments(log).groupBy("link").agg(F.max("run").alias("runs"))
    restarts = changelog_restarts(log).groupBy("link").agg(F.count(F.lit(1)).alias("restarts"))
    joined = runs.join(restarts, runs["link"].eqNullSafe(restarts["link"]), "left").collect()
    assert joined
    for r in joined:
        assert r["runs"] == 1 + (r["restarts"] or 0)


def test_reliability_quantiles_are_within_rank_bounds(spark, sf001):
    from roadflow.operators.congestion import link_travel_time_reliability
    from roadflow.operators.sequences import link_traversals

    traj = common.trajectories(spark, sf001)
    links = common.road_links(spark, sf001)
    durations = defaultdict(list)
    for r in link_traversals(traj).select("link", (F.col("exit_t") - F.col("entry_t")).alias("d")).collect():
        durations[r.link].append(float(r.d))
    free_flow = {r.link: r.length / r.free_flow_speed for r in links.collect()}
    got = {r.link: r for r in link_travel_time_reliability(traj, links).collect()}
    assert set(got) == set(durations) & set(free_flow)
    for link, r in got.items():
        values = sorted(durations[link])
        n = len(values)
        mean = sum(values) / n
        assert r.traversals == n and math.isclose(r.mean_seconds, mean, rel_tol=1e-9)
        tol = max(1, int(0.001 * n))
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= tol for k in ranks)
        assert math.isclose(r.buffer_index, (r.p95_seconds - mean) / mean, rel_tol=1e-9)
        assert math.isclose(r.planning_time_index, r.p95_seconds / free_flow[link], rel_tol=1e-9)


def test_queue_lengths_match_brute_force(spark):
    from roadflow.operators.trips import link_queue_lengths

    rows = [
        ("1", "O", "D", 0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
        ("1", "O", "D", 5, "A", 80.0, 3.0, 0.0),
        ("1", "O", "D", 5, "A", 80.0, 3.0, 0.0),  # an exact copy
        ("2", "O", "D", 10, "A", 60.0, 3.0, 0.0),
        ("3", "O", "D", 15, "A", 20.0, 3.0, 4.0),
        ("4", "O", "D", 20, "A", 10.0, 3.0, float("nan")),
        ("5", "O", "D", 25, "A", 5.0, 3.0, None),
        ("1", "O", "D", 65, "A", 90.0, 3.0, 0.0),
        ("6", "O", "D", 70, None, 1.0, 3.0, 0.0),
        ("7", "O", "D", 75, "hot", 1.0, 3.0, 0.0),  # not in the network table
        ("1", "O", "D", 130, "trip_end", -1.0, -1.0, -1.0),
    ]
    links = spark.createDataFrame([("A", 100.0), ("B", 40.0)], "link string, length double")
    got = [tuple(r) for r in link_queue_lengths(spark.createDataFrame(rows, TRAJ), links).collect()]
    assert_same_rows(got, [("A", 0, 2, 40.0, 0.4), ("A", 1, 1, 10.0, 0.1)])


def test_trip_stops_match_brute_force(spark):
    from roadflow.operators.routes import trip_stops

    rnd = random.Random(8)
    rows = []
    for i in range(12):
        t = rnd.randrange(0, 5000)
        for _ in range(600 if i == 0 else rnd.randrange(1, 60)):
            t += 5
            v = rnd.choice([0.0, 0.0, 3.5, 8.0, None, float("nan")])
            rows.append((str(i), "O", "D", t, rnd.choice(["A", "B", None, "trip_end"]), 1.0, 1.0, v))
    rows += rows[10:20]  # exact copies
    traj = spark.createDataFrame(rows, TRAJ)
    per = defaultdict(set)
    for name, _, _, t, link, _, _, v in rows:
        if link in ("A", "B") and v is not None and not math.isnan(v):
            per[name].add((t, v))
    expected = []
    for name, items in per.items():
        items = sorted(items)
        stops = sum(1 for k, (_, v) in enumerate(items) if v <= 0 and (k == 0 or items[k - 1][1] > 0))
        waited = sum(items[k + 1][0] - t for k, (t, v) in enumerate(items[:-1]) if v <= 0)
        expected.append((name, stops, waited))
    for bucket in (60, 3600):
        got = [tuple(r) for r in trip_stops(traj, bucket_seconds=bucket).collect()]
        assert_same_rows(got, expected)


def test_signal_group_delays_match_brute_force(spark):
    from roadflow.operators.trips import signal_group_delays

    rows = [
        ("1", "O", "D", 0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
        ("1", "O", "D", 5, "A", 1.0, 1.0, 0.0),
        ("1", "O", "D", 5, "A", 1.0, 1.0, 0.0),  # an exact copy counts as a sample, as stored
        ("1", "O", "D", 10, "B", 1.0, 1.0, 6.0),
        ("2", "O", "D", 3700, "A", 1.0, 1.0, 4.0),
        ("2", "O", "D", 3705, "C", 1.0, 1.0, float("nan")),
        ("2", "O", "D", 3710, "C", 1.0, 1.0, None),
        ("2", "O", "D", 3715, "C", 1.0, 1.0, 2.0),
        ("3", "O", "D", 20, None, 1.0, 1.0, 0.0),
        ("3", "O", "D", 25, "hot", 1.0, 1.0, 0.0),  # not in the network table
    ]
    network = [("A", "n1", "n2", 1), ("B", "n3", "n2", 1), ("C", "n2", "n4", 2)]
    links = spark.createDataFrame(network, "link string, start_node string, end_node string, signal_group int")
    got = [tuple(r) for r in signal_group_delays(spark.createDataFrame(rows, TRAJ), links).collect()]
    expected = [("n2", 1, 0, 3, 2.0, 2 / 3), ("n2", 1, 1, 1, 4.0, 0.0), ("n4", 2, 1, 1, 2.0, 0.0)]
    assert_same_rows(got, expected)
