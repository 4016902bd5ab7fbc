"""Near duplicates and benchmark passages against brute force over generated texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from roadflow.llm import shingle_join
from roadflow.llm.decontaminate import find_contamination
from roadflow.llm.shingle_join import similar_texts
from roadflow.llm.vector_dedup import similar_vectors


def made_up_texts() -> list[str | None]:
    """Random word lists: copies, edited copies, borderline ones, a shared passage, odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    passage = [word() for _ in range(40)]
    out: list[str | None] = [None, "", " \n ", "one", "One", "one two", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(20, 90))]
        for edits in (0, 0, 1, 2, 3, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
        out.append(" ".join(base + passage))
    hub = [word() for _ in range(60)]  # a crowd: all share much, few are similar
    for _ in range(60):
        copy = list(hub)
        for _ in range(2):
            copy[rng.randrange(len(copy))] = word()
        out.append(" ".join(copy))
    return out


def roots_of(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_components_equal_brute_force(spark):
    texts = made_up_texts()
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = roots_of(len(sets), linked)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).selectExpr("*", "1 as n", "'x' as key", "2 as root")
    rows = similar_texts(docs).collect()
    assert {tuple(r) for r in rows} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_common_tokens_are_bounded(spark, monkeypatch):
    """Workers get the most frequent tokens only, however many are repeated, with the same result."""
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    expected = set(map(tuple, similar_texts(docs).collect()))
    given, inner = [], shingle_join.candidate_groups
    monkeypatch.setattr(shingle_join, "candidate_groups", lambda members, common, parts: given.append(common) or inner(members, common, parts))
    monkeypatch.setattr(shingle_join, "COMMON", 100, raising=False)
    assert set(map(tuple, similar_texts(docs).collect())) == expected
    assert 0 < len(given[0]) <= 100


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(none).count() == 0
    assert find_contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((8, 16))
    rows = [(i, (base[i % 8] + 0.02 * rng.standard_normal(16)).tolist(), i % 2) for i in range(1200)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[0][1], None), (2004, [None] * 16, 0), (2005, [], 0)]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (np.arange(1200)[:, None] % 2 == np.arange(1200) % 2) & ~np.eye(1200, dtype=bool)
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i].n_links for i in range(1200)] == near.sum(1).tolist()
    assert all(found[i].component_id == i % 8 for i in range(1200))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(2000, 2006))


def test_dense_vectors_equal_brute_force(spark):
    """A crowd in which most vectors are close but few are linked, among lone pairs."""
    rng = np.random.default_rng(6)
    crowd = np.eye(64)[0] + 0.0238 * rng.standard_normal((5000, 64))
    lone = rng.standard_normal((500, 64))
    x = rng.permutation(np.concatenate([crowd, lone, lone + 0.05 * rng.standard_normal((500, 64))]))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.98
    np.fill_diagonal(near, False)
    root = roots_of(len(x), np.argwhere(np.triu(near)).tolist())
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert [found[i].component_id for i in range(len(x))] == root


def test_copies_and_lone_pairs_of_vectors(spark):
    """Copies count one by one; of lone pairs just above the threshold nearly all are found."""
    rng = np.random.default_rng(9)
    x = rng.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((1000, 64))
    aside -= (aside * x[:1000]).sum(1, keepdims=True) * x[:1000]
    near = 0.981 * x[:1000] + (1 - 0.981**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    every = np.concatenate([x, near, np.repeat(x[:1], 700, axis=0)])
    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(every)], "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: r for r in similar_vectors(table.selectExpr("*", "1 as copies", "2 as root")).collect()}
    assert len(found) == len(every)
    assert {found[i].n_links - 700 for i in (0, *range(7000, 7700))} <= {0, 1} and found[7699].component_id == 0
    paired = [i for i in range(1, 1000) if found[6000 + i].component_id == i]
    assert len(paired) >= 0.98 * 999 and all(found[i].n_links == 1 for i in paired)
    assert all(found[i].n_links == 0 for i in range(1000, 6000))
    assert similar_vectors(table.limit(0)).count() == 0


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["The", "of", "é", "É", "in", "a1"]) + rng.choice("xyz")
    items = [" ".join(word() for _ in range(n)) for n in (30, 12, 10, 7)] + ["", None]
    docs = [None, "", "..."] + [" ".join(word() for _ in range(rng.randrange(40))) for _ in range(40)]
    docs += [f"{word()} {items[k].upper() if k else items[k]}, {word()} {items[k][20:90]}" for k in range(4)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: "".join(c if ord(c) > 127 or c.isalnum() else " " for c in (t or "").translate(lower)).split()
    windows = {}
    for k, item in enumerate(items):
        w = split(item)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + min(10, len(w))]), set()).add(str(k))
    expected = set()
    for d, text in enumerate(docs):
        w, hit, found = split(text), set(), set()
        for key, names in windows.items():
            for i in range(len(w) - len(key) + 1):
                if tuple(w[i : i + len(key)]) == key:
                    hit |= set(range(i, i + len(key)))
                    found |= names
        expected.add((d, len(w), len(hit), tuple(sorted(found)), bool(hit)))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").selectExpr("*", "1 as item", "2 as words")
    rows = find_contamination(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows} == expected


def test_first_shared_token_limits_the_sizes():
    """Two sets are let through at their first shared token exactly if they could still be similar."""
    for n in (1, 4, 5, 20, 33):
        for place, limit in enumerate(shingle_join.size_limits(n, n)):
            for m in range(1, 60):
                assert (m <= limit) == (100 * (n - place) >= 75 * (n + m - (n - place))), (n, place, m)


def test_groups_meet_about_once_whatever_the_number_of_ranges(spark):
    """Texts that share a tenth with many others, each a group of its own."""
    rng = random.Random(11)
    word = lambda: str(rng.randrange(10**6))
    shared = [[word() for _ in range(12)] for _ in range(40)]
    texts = [" ".join([word() for _ in range(100)] + rng.choice(shared)) for _ in range(600)]
    near = [" ".join(t.split()[:-6] + [word() for _ in range(6)]) for t in texts[:30]]
    rows = [(t, i, i) for i, t in enumerate(texts + near)]
    members = spark.createDataFrame(rows, "text string, group long, root long").repartition(4)
    counts = []
    for parts in (8, 90):
        found = shingle_join.candidate_groups(members, np.zeros(0, np.uint64), parts).where("not crowd")
        pairs = {frozenset((r.a, r.b)) for r in found.collect()}
        assert {frozenset((i, 600 + i)) for i in range(30)} <= pairs
        counts.append((found.count(), len(pairs)))
    (few, pairs), (many, same) = counts
    assert pairs == same and few <= many <= 1.5 * few, counts


def test_crowds_of_similar_texts_are_connected_by_few_pairs():
    """Three families of similar texts in two blocks: each is connected, without a pair for every two texts."""
    rng = random.Random(4)
    word = lambda: str(rng.randrange(10**6))
    texts, family = [], []
    for k in range(3):
        base = [word() for _ in range(100)]
        for _ in range(30):
            texts.append(" ".join([*base[:-1], word()]))
            family.append(k)
    order = rng.sample(range(90), 90)
    sets = [shingle_join.shingles(texts[i]).tobytes() for i in order]
    roots = [i - 1 if i % 10 == 1 else i for i in order]  # some are connected already
    blocks = np.arange(90) % 2
    found = []
    for low, high in ((0, 0), (1, 1), (0, 1)):
        rows = np.flatnonzero((blocks == low) | (blocks == high))
        given = {"block": blocks[rows], "node": [order[r] for r in rows], "root": [roots[r] for r in rows], "tokens": [sets[r] for r in rows]}
        pairs = shingle_join.links_between(pa.table(given)).to_pylist()
        assert len(pairs) < len(rows)
        found += [(p["a"], p["b"]) for p in pairs]
    assert len(found) < len(texts)
    assert roots_of(90, found + list(zip(order, roots, strict=True))) == [30 * k for k in family]


def test_capital_sigma_before_a_full_stop(spark):
    """Its small form depends on what follows, but the words are the same."""
    letters = "ΑΒΓΔΕΖΗΘΙΚ"
    docs = spark.createDataFrame([(1, " ".join(f"{c}Σ.{c}" for c in letters)), (2, "ΑΣ")], "doc_id long, text string")
    items = spark.createDataFrame([("q", " ".join(f"{c}Σ {c}" for c in letters))], "item_id string, text string")
    assert [r.n_hit for r in find_contamination(docs, items).orderBy("doc_id").collect()] == [20, 0]
