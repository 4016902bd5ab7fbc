"""Detours against a full search per link, and travel times against the median."""

from __future__ import annotations

import heapq
import math
import os
import random
from statistics import median

from roadflow.operators.closures import link_closure_impact
from roadflow.plans import common, models

ROADS = "link string, start_node string, end_node string, length double, free_flow_speed double"


def quickest(links, source, target, without=None):
    heap, done = [(0.0, source)], set()
    while heap:
        cost, node = heapq.heappop(heap)
        if node == target:
            return cost
        if node in done:
            continue
        done.add(node)
        for link, a, b, length, speed in links:
            if a == node and link != without:
                heapq.heappush(heap, (cost + length / speed, b))
    return None


def check(found, links, used):
    assert len(found) == len(links)
    told = {link: (quickest(links, a, b), quickest(links, a, b, link)) for link, a, b, *_ in links}
    for r in found:
        whole, detour = told[r.link]
        assert math.isclose(r.open_seconds, whole, rel_tol=1e-9), r
        assert (r.detour_seconds is None) == (detour is None) and (detour is None or math.isclose(r.detour_seconds, detour, rel_tol=1e-9)), r
        assert r.trips == len(used.get(r.link, ())), r


def test_detours_on_a_random_network(spark):
    """With parallel links, loops, dead ends and bridges."""
    rng = random.Random(8)
    links = [(f"L{k}", f"n{rng.randrange(22)}", f"n{rng.randrange(22)}", float(rng.randrange(1, 60)), 1.0) for k in range(60)]
    links += [("P1", "n0", "n1", 5.0, 1.0), ("P2", "n0", "n1", 5.0, 1.0), ("P3", "n0", "n1", 9.0, 1.0), ("B", "n3", "out", 1.0, 1.0), ("C", "out", "n4", 1.0, 1.0)]
    trips = [("a", "P1"), ("a", "P1"), ("b", "P1"), ("b", "p1"), ("c", None), ("c", "B")]
    found = link_closure_impact(spark.createDataFrame(links, ROADS), spark.createDataFrame(trips, "name string, link string")).collect()
    check(found, links, {"P1": {"a", "b"}, "B": {"c"}})


def test_detours_on_the_road_network(spark, sf001):
    roads, traj = common.road_links(spark, sf001), common.trajectories(spark, sf001)
    links = [tuple(r) for r in roads.select("link", "start_node", "end_node", "length", "free_flow_speed").collect()]
    used = {}
    for r in traj.select("name", "link").distinct().collect():
        used.setdefault(r.link, set()).add(r.name)
    check(link_closure_impact(roads, traj).collect(), links, used)


def test_predicted_trip_times_beat_the_median(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    starts, ends, aborted = {}, {}, set()
    for r in common.trajectories(spark, folder).select("name", "t", "link").collect():
        starts[r.name] = min(r.t, starts.get(r.name, r.t))
        if r.link == "trip_end":
            ends[r.name] = min(r.t, ends.get(r.name, r.t))
        elif r.link == "trip_aborted":
            aborted.add(r.name)
    took = {n: t - starts[n] for n, t in ends.items()}
    rows = models.trip_time_model(spark, folder).collect()
    held = [r for r in rows if r.actual_seconds is not None]
    assert {r.name for r in rows if r.actual_seconds is None} == starts.keys() - ends.keys() - aborted
    assert all(took[r.name] == r.actual_seconds for r in held) and len(held) >= len(took) / 5 and len({r.name for r in rows}) == len(rows)
    assert all(r.predicted_seconds > 0 for r in rows)
    usual = median(took[n] for n in took.keys() - {r.name for r in held})
    error = lambda guess: sum(abs(r.actual_seconds - guess(r)) for r in held) / len(held)
    assert error(lambda r: r.predicted_seconds) < 0.95 * error(lambda r: usual)


def test_nothing_to_learn_from(spark, sf001, scratch):
    """A first morning: everyone is still under way."""
    from roadflow.operators.trip_times import trip_time_predictions

    roads = common.road_links(spark, sf001)
    a, b = roads.select("start_node", "end_node").first()
    traj = spark.createDataFrame([("1", a, b, 5, a + b), ("2", b, "nowhere", 5, None)], "name string, orig string, dest string, t long, link string")
    rows = {r.name: r for r in trip_time_predictions(traj, roads).collect()}
    assert rows["1"].predicted_seconds > 1 and rows["2"].predicted_seconds == 1
