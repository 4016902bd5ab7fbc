"""Shortest paths over the road network against Floyd-Warshall."""

from __future__ import annotations

import math
import os

from roadflow.plans import common
from roadflow.operators import network


def _floyd(edges):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    dist = {(a, b): math.inf for a in nodes for b in nodes}
    for a, b, w in edges:
        if a != b:
            dist[(a, b)] = min(dist[(a, b)], w)
    for k in nodes:
        for i in nodes:
            dik = dist[(i, k)]
            if dik == math.inf:
                continue
            for j in nodes:
                if dik + dist[(k, j)] < dist[(i, j)]:
                    dist[(i, j)] = dik + dist[(k, j)]
    return {p: d for p, d in dist.items() if d < math.inf and p[0] != p[1]}


def test_hops_and_free_flow_times(spark):
    links = common.road_links(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = links.collect()
    hops = _floyd([(r.start_node, r.end_node, 1) for r in rows])
    got = {(r.from_node, r.to_node): r.hops for r in network.od_reachability(links).collect()}
    assert got == hops
    secs = _floyd([(r.start_node, r.end_node, r.length / r.free_flow_speed) for r in rows])
    got = {(r.from_node, r.to_node): r.seconds for r in network.free_flow_route_times(links).collect()}
    assert set(got) == set(secs)
    assert all(math.isclose(got[p], secs[p], rel_tol=1e-9) for p in secs)


def test_small_graph_with_cycle_and_parallel_edges(spark):
    edges = [("A", "B", 5.0), ("A", "B", 2.0), ("B", "C", 1.0), ("C", "A", 1.0), ("C", "D", 7.0), ("A", "A", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, cost double")
    got = {(r.from_node, r.to_node): r.cost for r in network.all_pairs_shortest(df).collect()}
    assert got == _floyd(edges)


def test_multi_hop_rounds_give_the_same_distances(spark):
    import random

    rnd = random.Random(9)
    nodes = [f"N{i}" for i in range(30)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes), float(rnd.randint(1, 9))) for _ in range(70)]
    df = spark.createDataFrame(edges, "src string, dst string, cost double")
    exp = _floyd(edges)
    for h in (1, 3, 5):
        got = {(r.from_node, r.to_node): r.cost for r in network.all_pairs_shortest(df, hops_per_round=h).collect()}
        assert got == exp, h
