"""Near-duplicate texts: links at a Jaccard similarity of word shingles, and their components.

The join is exact and never lists the pairs of a group of copies:

1. Texts with equal shingle sets fall into one class; one of them stands for it.
2. Similar classes are partitioned into *groups*: a class joins the class with which it
   shares several lowest hashes, once their similarity is confirmed.  That class is the
   group's *centre*.
3. The token-group matrix holds, for each group, the union of its members' deciding
   tokens.  If all tokens are put in one fixed order, the place of the first token that
   two sets share bounds their overlap: only what comes after it can be shared as well.
   So each entry tells how large a similar set could be at most, and two groups meet only
   where each is small enough for the other.  Tokens that many texts share come last in
   the order, so that a common passage brings few groups together.
4. Groups that meet are compared by their centres.  Jaccard distance
   satisfies the triangle inequality, so only groups whose centres are near enough are
   opened and their members compared.
5. A token of very many groups would make a pair of every two.  Its groups form a
   *crowd* instead, which is compared in blocks that return only what connects its
   texts, fewer pairs than texts.

Groups that are already connected need no comparison, because the result is the
component of each text, not the list of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import block_pairs, smallest_reachable
from roadflow.session import ensure_rdd_checkpoint_dir

SHINGLE = 5
#: Similarity of linked texts, in percent.
SIMILAR = 75
#: Lowest hashes by which similar classes meet, and how many they must share.
SKETCH, SHARED = 8, 2
#: So many tokens at most, the most frequent ones, come late in the token order, whatever
#: the corpus.  Every worker holds them.  Which ones they are doesn't change results.
COMMON = 1_000_000
#: Texts whose tokens are counted together, matrix entries that leave a task together, and
#: about how many arrive together.
COUNTED, ENTRIES, PART = 4000, 500_000, 250_000
#: Groups of one token from which on they form a crowd, and texts in a block of a crowd.
CROWD, BLOCK = 32, 512
#: Id tables of up to so many rows are copied to every executor; larger ones are shuffled.
BROADCAST_ROWS = 5_000_000

_RANDOM = np.random.Generator(np.random.PCG64(5))
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = _RANDOM.integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(4)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; those that most texts need are kept."""
    return _powers(base, 1 << 17)[:n] if n <= 1 << 17 else _powers.__wrapped__(base, n)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word: runs of anything but ASCII white space."""
    codes = np.frombuffer(text, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    if not len(edges):
        return np.zeros(0, np.uint64)
    # Differences of running sums give each word's polynomial, shifted by its place.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[codes] * powers(_BASE, len(codes)))])
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(codes))[starts])


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A to Z are made small.  A text of fewer words than a shingle has one, of all its
    words; a text without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    n = len(words)
    if not n:
        return words
    size = min(n, SHINGLE)
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total = total + words[k : n - size + 1 + k] * _PLACES[k]
    found = np.sort(mixed(total))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def repeated(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that at least two of these texts hold, and how many do."""
    found, counts = np.unique(np.concatenate(tokens), return_counts=True)
    return found[counts > 1].view(np.int64), counts[counts > 1]


def most_common(told: DataFrame) -> np.ndarray:
    """The most frequent repeated tokens of all texts, sorted, about ``COMMON`` at most."""
    counted = told.where("n < 0").select(F.explode(F.arrays_zip("repeated", "counts")).alias("r")).groupBy(F.col("r.repeated").alias("token")).agg(F.sum("r.counts").alias("texts"))
    # How many tokens have a count of each size, so that the least count can be told without sorting them.
    counted = counted.withColumn("level", F.floor(4 * F.log2("texts")).cast("int")).checkpoint()
    held, chosen = 0, F.lit(False)
    for level, tokens in sorted(counted.groupBy("level").count().collect(), reverse=True):
        # Tokens are evenly spread numbers, so the first part of their range holds that part of a level.
        room = COMMON - held
        part = tokens if tokens <= room else max(0, room - 4 * int(room**0.5) - 1)
        chosen = chosen | ((F.col("level") == level) & (F.col("token") < part * (2**64 - 1) // tokens - 2**63))
        held += tokens
        if tokens > room:
            break
    found = counted.where(chosen).select("token").toArrow()["token"].to_numpy().astype(np.int64).view(np.uint64)
    return np.sort(found[:COMMON])


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and lowest hashes of every text's set, and now and then the repeated tokens so far."""
    tokens: list[np.ndarray] = []

    def rows(ids, sizes, keys, sketches, again, counts):
        kinds = (pa.int64(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 3)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((ids, sizes, keys, sketches, again, counts), kinds, strict=True)], ["id", "n", "key", "sketch", "repeated", "counts"])

    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column(1)]
        sketches = [mixed(s * _SKETCH[:, None]).min(1).view(np.int64).tolist() if len(s) else [] for s in sets]
        yield rows(batch.column(0).to_pylist(), list(map(len, sets)), [blake2b(s.tobytes(), digest_size=16).digest() for s in sets], sketches, [None] * len(sets), [None] * len(sets))
        tokens += sets
        if len(tokens) >= COUNTED:
            yield rows([None], [-1], [None], [None], *([x] for x in repeated(tokens)))
            tokens = []
    if tokens:
        yield rows([None], [-1], [None], [None], *([x] for x in repeated(tokens)))


#: Columns of the token-group matrix as it travels: one entry each per token and group.
MATRIX = ("tokens", "groups", "roots", "sizes", "limits")


def sized(ids: DataFrame, most: int) -> DataFrame:
    """``ids``, of at most ``most`` rows, marked for copying to every executor if these are few enough."""
    return F.broadcast(ids) if most <= BROADCAST_ROWS else ids


def token_sets(texts: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """The shingle sets (``tokens``, as bytes) of the texts with these ids, at most ``most``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingles(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())], ["id", "tokens"])

    return texts.join(sized(ids, most), "id", "left_semi").select("id", "text").mapInArrow(sets, "id long, tokens binary")


def compared(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sizes of the intersection and union of the shingle sets of each pair (``a``, ``b``)."""
    pairs = pairs.distinct().checkpoint()
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, either = [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both.append(len(np.intersect1d(x, y, assume_unique=True)))
                either.append(len(x) + len(y) - both[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(both, pa.int64()), pa.array(either, pa.int64())], ["a", "b", "both", "either"])

    found = token_sets(texts, ids, 2 * pairs.count())
    left, right = found.select(F.col("id").alias("a"), F.col("tokens").alias("x")), found.select(F.col("id").alias("b"), F.col("tokens").alias("y"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return joined.mapInArrow(count, "a long, b long, both long, either long")


def deciding(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The first tokens in the common order, of which similar sets share at least one.

    ``common`` is sorted.
    """
    n = len(tokens)
    late = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens if len(common) else np.zeros(n, bool)
    return np.concatenate([tokens[~late], tokens[late]])[: n - (SIMILAR * n + 99) // 100 + 1]


def size_limits(n: int, count: int) -> np.ndarray:
    """For each of the first ``count`` tokens of a set of ``n``: the largest set that can be similar if this is the first shared token.

    At most n - place tokens are shared then.  Sets of n and m tokens are similar if they
    share at least SIMILAR / (100 + SIMILAR) of n + m.
    """
    return (n - np.arange(count)) * (100 + SIMILAR) // SIMILAR - n


def across(tokens: np.ndarray, groups: np.ndarray, roots: np.ndarray, sizes: np.ndarray, limits: np.ndarray) -> pa.Table:
    """Pairs of groups ``a`` and ``b`` that meet and aren't connected yet, and crowds.

    A row with ``crowd`` says that group ``b`` is in the crowd of group ``a``.
    """
    order = np.lexsort((groups, tokens))
    tokens, groups, roots, sizes, limits = (x[order] for x in (tokens, groups, roots, sizes, limits))
    new = np.flatnonzero(np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1])]))
    sizes, limits = np.minimum.reduceat(sizes, new), np.maximum.reduceat(limits, new)  # of any member
    tokens, groups, roots = tokens[new], groups[new], roots[new]
    names, codes = np.unique(groups, return_inverse=True)
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    counts = np.diff(np.append(starts, len(tokens)))
    ends, firsts, left = np.repeat(starts + counts, counts), np.repeat(starts, counts), np.arange(len(tokens))
    crowded = np.repeat(counts > CROWD, counts)
    crowd = np.unique(codes[firsts[crowded]] * len(names) + codes[crowded])
    found, left = [np.zeros(0, np.int64)], left[~crowded]
    for step in range(1, CROWD):  # each entry of a token against the next one, the one after, ...
        left = left[ends[left] > left + step]
        other = left + step
        meet = (roots[left] != roots[other]) & (sizes[left] <= limits[other]) & (sizes[other] <= limits[left])
        found.append(codes[left[meet]] * len(names) + codes[other[meet]])
    pairs = np.unique(np.concatenate(found))
    both = np.concatenate([pairs, crowd])
    return pa.table({"a": names[both // len(names)], "b": names[both % len(names)], "crowd": np.arange(len(both)) >= len(pairs)})


def candidate_groups(members: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """Pairs and crowds of groups that aren't connected, as ``across`` describes them.

    ``members`` has ``text``, ``group`` and ``root``.  Entries of the token-group matrix
    travel in blocks, one for each range of tokens.
    """
    shared = members.sparkSession.sparkContext.broadcast(common)
    width = 2**64 // parts + 1

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, int, int, int, np.ndarray]] = []

        def blocks() -> pa.RecordBatch:
            sizes = [len(h[0]) for h in held]
            tokens = np.concatenate([h[0] for h in held])
            order = np.argsort(tokens)
            told = [np.repeat(np.array([h[k] for h in held], np.int64), sizes) for k in (1, 2, 3)]
            tokens, *others = (x[order] for x in (tokens, *told, np.concatenate([h[4] for h in held])))
            cuts = np.append(np.searchsorted(tokens, np.arange(parts, dtype=np.uint64) * np.uint64(width)), len(tokens))
            full = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
            cut = [pa.array([x[cuts[p] : cuts[p + 1]].tobytes() for p in full], pa.binary()) for x in (tokens, *others)]
            return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *cut], ["part", *MATRIX])

        size = 0
        for batch in batches:
            for text, group, root in zip(*batch.columns, strict=True):
                tokens = shingles(text.as_py())
                first = deciding(tokens, shared.value)
                held.append((first, group.as_py(), root.as_py(), len(tokens), size_limits(len(tokens), len(first))))
                size += len(held[-1][0])
                if size >= ENTRIES:
                    yield blocks()
                    held, size = [], 0
        if size:
            yield blocks()

    def meet(block: pa.Table) -> pa.Table:
        return across(*(np.frombuffer(b"".join(block.column(c).to_pylist()), np.int64 if c != "tokens" else np.uint64) for c in MATRIX))

    rows = members.select("text", "group", "root").mapInArrow(entries, "part int, " + ", ".join(f"{c} binary" for c in MATRIX))
    return rows.groupBy("part").applyInArrow(meet, "a long, b long, crowd boolean")


def first_reached(linked: np.ndarray) -> np.ndarray:
    """The first text that each text reaches, for a symmetric matrix of links."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        waiting = [start] if first[start] < 0 else []
        first[waiting] = start
        while waiting:
            new = np.flatnonzero(linked[waiting.pop()] & (first < 0))
            first[new] = start
            waiting += new.tolist()
    return first


def links_between(table: pa.Table) -> pa.Table:
    """Pairs that connect what similar texts in two blocks of a crowd (or in one) connect.

    There are fewer pairs than texts, however many are similar.  What each block connects
    by itself is left to the comparison of that block.
    """
    blocks, ids, roots = (table[c].to_numpy() for c in ("block", "node", "root"))
    sets = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
    sizes = np.array(list(map(len, sets)))
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    codes, owners = (np.cumsum(shared) - 1)[codes[shared[codes]]], np.repeat(np.arange(len(sets)), sizes)[shared[codes]]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(codes, (low, low + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owners[part], codes[part] - low] = 1
        both += held @ held.T
    near = 100 * both >= SIMILAR * (sizes[:, None] + sizes - both)
    known = roots[:, None] == roots
    if blocks.min() != blocks.max():
        known |= near & (blocks[:, None] == blocks)
    before, after = first_reached(known), first_reached(known | near)
    joined = np.flatnonzero((before == np.arange(len(ids))) & (after != before))
    return pa.table({"a": ids[after[joined]], "b": ids[joined]})


def crowd_links(texts: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs that connect what the links between texts (``node``) of the same ``crowd`` newly connect."""
    nodes = nodes.distinct().checkpoint()
    paired = block_pairs(nodes.join(roots, "node", "left").select("crowd", "node", F.coalesce("root", "node").alias("root")), "crowd", BLOCK)
    ids = nodes.select(F.col("node").alias("id")).distinct().checkpoint()
    sets = token_sets(texts, ids, ids.count())
    return paired.join(sets, paired["node"] == sets["id"]).drop("id").groupBy("crowd", "low", "high").applyInArrow(links_between, "a long, b long")


def opened(met: DataFrame, held: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts to compare of groups whose centres aren't similar but near enough.

    Of two such groups, the larger one makes a ``crowd`` that the other one joins, so a large
    group's members are listed once, however many groups are near it.

    Members lie at most 0.25 from their centre, so centres farther apart than 0.75 can't have
    similar members, and members must be far enough from their own centre.  Groups that are
    connected by now stay closed.  ``held`` has ``group``, ``node`` and ``apart``.
    """
    limit = 1 - SIMILAR / 100
    gap = 1 - F.col("both") / F.col("either")
    between = met.where(f"100 * both < {SIMILAR} * either").where(gap <= 3 * limit + 1e-9).select("a", "b", gap.alias("gap"))
    for side in ("a", "b"):
        own = roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
        between = between.join(own, side, "left").withColumn(f"{side}_root", F.coalesce(f"{side}_root", side))
    sizes = held.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    between = between.where("a_root <> b_root").select("a", "b", "gap")
    for side in ("a", "b"):
        between = between.join(sizes.select(F.col("group").alias(side), F.col("size").alias(f"{side}_size")), side)
    larger = F.when(F.col("a_size") >= F.col("b_size"), F.col("a")).otherwise(F.col("b"))
    crowds = between.select(F.xxhash64(larger).alias("crowd"), F.explode(F.array("a", "b")).alias("group"), "gap")
    crowds = crowds.groupBy("crowd", "group").agg(F.min("gap").alias("gap"))
    return crowds.join(held, "group").where(F.col("apart") >= F.col("gap") - 2 * limit - 1e-9).select("crowd", "node")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every text, one row per input row.

    Returns the id column (an integer), ``n_shingles`` and ``component_id``: the smallest
    id reachable over links of a Jaccard similarity of at least 0.75.  Texts that are
    null, empty or without words have no shingles and are linked with nothing.  Rows
    that share an id count as one text that has the links of all of them; a null id
    takes part in nothing and has a null component.
    """
    spark = docs.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    told = texts.mapInArrow(describe, "id long, n long, key binary, sketch array<long>, repeated array<long>, counts array<long>").checkpoint()
    sets = told.where("n >= 0").select("id", "n", "key", "sketch")
    totals = sets.agg(F.count("*"), F.sum("n")).first()
    classes = sets.where("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("node"), F.first("sketch").alias("sketch")).checkpoint()
    # Groups: the smallest class with the same lowest hashes is the centre.
    hashes = classes.select("node", F.posexplode("sketch").alias("k", "low"))
    centres = hashes.groupBy("k", "low").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    near = hashes.join(centres, ["k", "low"]).where("node <> centre").groupBy("node", "centre").count().where(f"count >= {SHARED}")
    near = compared(texts, near.select(F.col("node").alias("a"), F.col("centre").alias("b"))).where(f"100 * both >= {SIMILAR} * either").checkpoint()
    roots = smallest_reachable(near)
    apart = (1 - F.col("both") / F.col("either")).alias("apart")
    groups = near.groupBy(F.col("a").alias("node")).agg(F.min_by(F.struct(F.col("b").alias("group"), apart), "b").alias("own")).select("node", "own.*")
    # One member per class enters the matrix; only ids that aren't their own group are listed.
    copies = sets.where("n > 0").join(classes.select("key", "node"), "key").where("id <> node").select("id", F.lit(None).cast("long").alias("group"), F.lit(None).cast("long").alias("root"))
    listed = roots.join(groups, "node", "left").select(F.col("node").alias("id"), F.coalesce("group", "node").alias("group"), "root")
    listed = copies.union(listed).withColumn("listed", F.lit(True)).dropDuplicates(["id"]).checkpoint()
    members = texts.where("id is not null").join(sized(listed, listed.count()), "id", "left").where("listed is null or group is not null")
    members = members.select("text", F.coalesce("group", "id").alias("group"), F.coalesce("root", "id").alias("root"))
    parts = max(8, int((totals[1] or 0) * (100 - SIMILAR) / 100 / PART) + 1)
    matrix = candidate_groups(members, most_common(told), parts).checkpoint()
    met = compared(texts, matrix.where("not crowd").select("a", "b")).checkpoint()
    # What is connected by now needs no closer look.
    linked = smallest_reachable(near.select("a", "b").union(met.where(f"100 * both >= {SIMILAR} * either").select("a", "b")))
    centres = matrix.select(F.explode(F.array("a", "b")).alias("group")).distinct()
    held = groups.select("group", "node", "apart").union(centres.select("group", "group", F.lit(0.0)))
    crowds = matrix.where("crowd").select(F.col("a").alias("crowd"), F.col("b").alias("group")).distinct().join(held, "group").select("crowd", "node")
    further = crowd_links(texts, crowds.union(opened(met, held, linked)), linked)
    final = smallest_reachable(linked.select(F.col("node").alias("a"), F.col("root").alias("b")).union(further))
    named = sets.join(classes.select("key", "node"), "key", "left").join(final, "node", "left")
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("root", "node", "id")).alias("component_id"))
