"""Hard negatives against a full comparison."""

from __future__ import annotations

import numpy as np

from roadflow.llm.hard_negatives import Search, mine_hard_negatives, summary

SCHEMA = "vec_id long, embedding array<double>, label int, id string, x int, rank int"


def by_full_comparison(ids, labels, x):
    out = []
    for a in np.flatnonzero(ids % 100 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fit[:10])]
    return sorted(out)


def test_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 40))
    x[:500] = x[0] + 0.05 * rng.normal(size=(500, 40)).round()  # a crowd, with exact copies and ties
    x[700:740] = x[700]
    labels = rng.integers(0, 4, 1500)
    labels[1400] = 99  # an anchor without positives
    rows = [(i, v.tolist(), int(c), "i", 1, 2) for i, (v, c) in enumerate(zip(x, labels, strict=True))]
    odd = [(1600, None, 1), (1700, [1.0] * 40, None), (1800, [float("nan")] * 40, 1), (None, [1.0] * 40, 1), (1900, [1.0], 1), (2000, [None] * 40, 1)]
    rows += [(*r, "i", 1, 2) for r in odd] + rows[:3]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == by_full_comparison(np.arange(1500), labels, np.floor(256 * x).astype(int))


def test_segments_bound_the_inner_product():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, 50, 22))
    widths = []
    for segments in (1, 4, 16):
        (m, d), (n, e) = summary(x, segments), summary(y, segments)
        assert (abs(x @ y.T - m @ n.T) <= d @ e.T + 1e-9).all()
        widths.append((d @ e.T).mean())
    assert widths == sorted(widths, reverse=True)


def test_far_segments_are_never_scored():
    """Once a band is full, a tile whose bounds are too low ends at the first level."""
    ids, x = np.array([0]), np.ones((1, 64))
    search = Search(ids, np.zeros(1), x, np.zeros(1, int), np.array([-(2**62)]), np.array([2**62]), True, 2)
    search.tile(np.arange(1, 4), np.zeros(3), np.ones((3, 64)) * [[3], [2], [1]])
    search.x = None  # scoring would fail now
    search.tile(np.arange(4, 9), np.zeros(5), -np.ones((5, 64)))
    assert search.found[2].tolist() == [1, 2]


def test_no_rows_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1, "i", 1, 2)], SCHEMA)).count() == 0
