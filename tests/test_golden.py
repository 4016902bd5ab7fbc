"""A hand-worked replay across a month boundary.

Ten trajectory rows with base time 31/05/2024 23:59:50 and 5 s ticks; the
horizon is 20, so ticks 0, 5, 10 and 15 are sent and the row at t=17 falls in
the unsent tail.  Expected values were worked out by hand.
"""

from __future__ import annotations

import pytest

from roadflow.operators.ranges import fastest_link, least_busy_link, longest_trip
from roadflow.operators.stats import running_changelog
from roadflow.plans.replay import published_events

BASE = "2024-05-31 23:59:50"
ROWS = [
    ("a", "A", "C", 0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
    ("b", "A", "C", 0, "AB", 0.0, -1.0, 10.0),
    ("a", "A", "C", 3, "AB", 20.0, 30.0, 20.0),
    ("b", "A", "C", 5, "AB", 450.0, -1.0, 30.0),
    ("c", "A", "C", 5, "trip_aborted", -1.0, -1.0, -1.0),
    ("b", "A", "C", 7, "BC", 40.0, -1.0, 50.0),
    ("a", "A", "C", 10, "AB", 300.0, -1.0, None),
    ("b", "A", "C", 15, "BC", 400.0, -1.0, 10.0),
    ("a", "A", "C", 17, "BC", 499.0, -1.0, 40.0),
    ("b", "A", "C", 20, "trip_end", -1.0, -1.0, -1.0),
]
SCHEMA = "name string, orig string, dest string, t long, link string, x double, s double, v double"
START, END = "31/05/2024 23:59:50", "01/06/2024 00:00:05"


@pytest.fixture(scope="module")
def events(spark):
    return published_events(spark.createDataFrame(ROWS, SCHEMA), BASE).cache()


def test_changelog_per_tick(events):
    got = sorted(tuple(r) for r in running_changelog(events, "tick").collect())
    assert got == [
        (0, "AB", 1, 10.0, "31/05/2024 23:59:50"),
        (5, "AB", 3, 20.0, "31/05/2024 23:59:55"),
        (10, "AB", 4, 20.0, "01/06/2024 00:00:00"),
        (10, "BC", 1, 50.0, "31/05/2024 23:59:57"),
        (15, "BC", 2, 30.0, "01/06/2024 00:00:05"),
    ]
    lexical = sorted((r.tick, r.link, r.time) for r in running_changelog(events, "tick", "lexical").collect())
    assert lexical == [
        (0, "AB", "31/05/2024 23:59:50"),
        (5, "AB", "31/05/2024 23:59:55"),
        (10, "AB", "31/05/2024 23:59:55"),
        (10, "BC", "31/05/2024 23:59:57"),
        (15, "BC", "31/05/2024 23:59:57"),
    ]


def test_three_answers(events):
    log = running_changelog(events, "tick").drop("tick")
    assert [tuple(r) for r in least_busy_link(log, START, END).collect()] == [("AB", 1, 10.0, "31/05/2024 23:59:50")]
    assert [tuple(r) for r in fastest_link(log, START, END).collect()] == [("BC", 1, 50.0, "31/05/2024 23:59:57")]
    trip = longest_trip(events, START, END).collect()
    assert [(r.name, r.link, r.position) for r in trip] == [("b", "AB", 450.0)]


def test_start_after_end_as_text_matches_nothing(events):
    log = running_changelog(events, "tick", "lexical").drop("tick")
    assert least_busy_link(log, START, END, "lexical").count() == 0
    assert fastest_link(log, START, END, "lexical").count() == 0
    assert longest_trip(events, START, END, "lexical").count() == 0
