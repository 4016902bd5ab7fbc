"""Bucketed neighbour and prefix operators against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from roadflow.operators.sequences import late_messages, link_traversals, next_row, previous_row
from roadflow.plans import common

MARKERS = ("waiting_at_origin_node", "trip_end", "trip_aborted")


def _rows():
    rnd = random.Random(3)
    rows = []
    for key in ["a", "b", None, "hot"]:
        n = 400 if key == "hot" else 25
        ts = rnd.sample(range(0, 5000), n)
        for t in ts:
            rows.append((key, t, rnd.choice([None, 1.5, 2.0, float("nan")])))
    return rows


def test_previous_and_next_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn("b", F.floor(F.col("t") / 50))
    got = next_row(previous_row(df, ["k"], ["t"], "b", ["v", "t"]), ["k"], ["t"], "b", ["t"]).collect()
    seq = defaultdict(list)
    for k, t, v in rows:
        seq[k].append((t, v))
    exp = {}
    for k, items in seq.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            prev = items[i - 1] if i > 0 else None
            nxt = items[i + 1] if i + 1 < len(items) else None
            exp[(k, t)] = (prev is not None, prev[1] if prev else None, prev[0] if prev else None, nxt[0] if nxt else None)
    assert len(got) == len(rows)
    for r in got:
        e = exp[(r.k, r.t)]
        assert r.prev_exists == e[0]
        pv = r.prev_v
        assert (pv is None and e[1] is None) or pv == e[1] or (pv != pv and e[1] != e[1])
        assert r.prev_t == e[2]
        assert r.next_t == e[3]


def test_late_messages_with_small_chunks(spark):
    rnd = random.Random(5)
    rows = []
    for p in range(2):
        for off in range(300):
            sec = off * 10 + rnd.choice([0, 0, 0, -500, 40])
            valid = rnd.random() > 0.1
            rows.append((p, off, f"01/06/2024 {sec // 3600 % 24:02d}:{sec // 60 % 60:02d}:{sec % 60:02d}" if valid and sec >= 0 else "bad"))
    rows += rows[:20]  # exact copies of records count once
    df = spark.createDataFrame(rows, "partition int, offset long, time string")
    got = sorted((r.partition, r.offset, r.lateness_seconds) for r in late_messages(df, chunk_offsets=17).collect())
    import datetime as dt

    exp = []
    for p in range(2):
        bound = None
        seen = {}
        for part, off, text in rows:
            if part == p:
                seen[off] = text
        for off in sorted(seen):
            try:
                t = dt.datetime.strptime(seen[off], "%d/%m/%Y %H:%M:%S")
            except ValueError:
                t = None
            if t is not None and bound is not None and bound > t:
                exp.append((p, off, int((bound - t).total_seconds())))
            if t is not None and (bound is None or t > bound):
                bound = t
    assert got == sorted(exp)


def test_traversals_match_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    traj = common.trajectories(spark, folder)
    got = sorted(tuple(r) for r in link_traversals(traj).collect())
    per = defaultdict(dict)
    for r in traj.select("name", "t", "link").collect():
        if r.link is not None:
            per[r.name][r.t] = r.link
    exp = []
    for name, rows in per.items():
        seq = sorted(rows.items())
        i = 0
        while i < len(seq):
            t, link = seq[i]
            if link in MARKERS:
                i += 1
                continue
            j = i
            while j + 1 < len(seq) and seq[j + 1][1] == link:
                j += 1
            if j + 1 < len(seq):
                exp.append((name, link, t, seq[j + 1][0]))
            i = j + 1
    assert got == sorted(exp)


def test_running_changelog_same_for_any_bucket_width(spark):
    from roadflow.operators.stats import running_changelog

    rnd = random.Random(11)
    rows = []
    for i in range(600):
        link = rnd.choice(["A", "B", None, "hot", "hot", "hot"])
        tick = rnd.randrange(0, 400) * 5
        speed = rnd.choice([None, 1.25, 2.5, 4.0]) if i != 77 else float("nan")
        rows.append((tick, link, speed, f"01/06/2024 00:{tick // 60 % 60:02d}:{tick % 60:02d}"))
    df = spark.createDataFrame(rows, "tick long, link string, speed float, time string")

    def collect(width):
        out = running_changelog(df, "tick", bucket_width=width).collect()
        return sorted(
            ((r.tick, r.link, r.vcount, "NaN" if r.vspeed is not None and r.vspeed != r.vspeed else r.vspeed, r.time) for r in out),
            key=repr,
        )

    assert collect(35) == collect(10**9)
