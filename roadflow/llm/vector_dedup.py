"""Near-duplicate embeddings by cosine similarity, found in sorted projection passes.

Each pass gives every vector a code of random hash bits, one for its side of each of 64
random planes, and sorts the vectors of a label by it.  Similar vectors agree in most
bits, so they often stand close together.  Every vector is compared with its neighbours
in a window of bounded size, and confirmed pairs of all passes are united.

Where the farthest neighbour in a window is still close, the window may have cut a
*crowd*.  Vectors of crowds are compared with each other exactly: they are dealt into
cells around some of them, by the triangle inequality of angles, and each cell is
compared in blocks of bounded size.  A block returns a count and the smallest reachable id
for each vector, so a crowd of thousands lists no pairs.  Exact copies count as one
vector throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import smallest_reachable
from roadflow.session import ensure_rdd_checkpoint_dir

SIMILAR = 0.98
#: Sorted orders, and how many places apart vectors are compared in each at least.
PASSES, NEIGHBOURS = 10, 64
#: Cosine from which a window's farthest neighbour tells of a crowd.
CLOSE = 0.75
#: Rows of all passes that one task sorts.
SORTED = 50_000
#: Of a crowd, one of so many vectors is a centre, and at most so many centres are used.
CELL, CENTRES = 2048, 4096
#: Vectors that are compared as one block, and that are placed at once.
BLOCK, TOGETHER = 2048, 512
#: How much farther than its own centre another one may be, as an angle, with room for rounding.
REACH = 2 * np.arccos(SIMILAR) + 1e-6
#: Parts that the rows of one group of copies are spread over.
SPREAD = 16


def units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, stored as bytes, scaled to length 1 in double precision."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector that has a direction, as bytes; its label also tells its length."""
    for batch in batches:
        rows = [(i, g, np.array(v, np.float64)) for i, g, v in zip(*(c.to_pylist() for c in batch.columns), strict=True) if None not in v]
        rows = [(i, f"{g}:{len(v)}", (v / np.abs(v).max()).tobytes()) for i, g, v in rows if len(v) and np.isfinite(v).all() and v.any()]
        ids, labels, data = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(data, pa.binary())], ["id", "label", "vector"])


def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector once per pass, with its code in that pass."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = np.array([len(v) // 8 for v in batch["vector"].to_pylist()])
        for size in np.unique(sizes).tolist():
            own = batch.take(pa.array(np.flatnonzero(sizes == size)))
            if size not in planes:
                planes[size] = np.random.Generator(np.random.PCG64(size)).standard_normal((size, 64 * PASSES))
            sides = np.packbits(units(own["vector"]) @ planes[size] > 0, axis=1).reshape(own.num_rows, PASSES, 8)
            for k in range(PASSES):
                codes = pa.array([c.tobytes() for c in sides[:, k]], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([k] * own.num_rows, pa.int32()), codes, own["id"], own["label"], own["vector"]], ["pass", "code", "id", "label", "vector"])


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar pairs ``a``, ``b`` among sorted rows; a vector of a crowd is paired with itself.

    Pairs inside a crowd are left out.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
        names = np.array([f"{k}:{g}" for k, g in zip(table["pass"].to_pylist(), table["label"].to_pylist(), strict=True)])
        borders = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
        for begin, end in zip(borders, borders[1:], strict=False):
            ids, x = table["id"].to_numpy()[begin:end], units(table["vector"].slice(begin, end - begin).combine_chunks())
            crowd = np.zeros(len(ids), bool)
            if len(ids) > NEIGHBOURS:
                close = np.einsum("ij,ij->i", x[:-NEIGHBOURS], x[NEIGHBOURS:]) >= CLOSE
                crowd[:-NEIGHBOURS] |= close
                crowd[NEIGHBOURS:] |= close
            left, right = [ids[crowd]], [ids[crowd]]
            for start in range(0, len(ids), TOGETHER):
                near = np.triu(x[start : start + TOGETHER] @ x[start : start + TOGETHER + NEIGHBOURS].T >= SIMILAR, 1)
                a, b = (at + start for at in np.nonzero(near))
                open_ = ~(crowd[a] & crowd[b])
                left.append(ids[a[open_]])
                right.append(ids[b[open_]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])
        held = table.slice(max(0, table.num_rows - NEIGHBOURS))


def links_in_passes(vectors: DataFrame) -> DataFrame:
    """Distinct pairs that ``compare_neighbours`` finds in any pass.

    Pairs split by the border of a task in one pass meet in another.
    """
    tasks = 1 + vectors.count() * PASSES // SORTED
    rows = vectors.select("id", "label", "vector").mapInArrow(coded, "pass int, code binary, id long, label string, vector binary")
    order = ("pass", "label", "code", "id")
    found = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("pass", "label", "id", "vector").mapInArrow(compare_neighbours, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()


def in_cells(vectors: DataFrame) -> DataFrame:
    """A row for each cell that a vector is in, with ``home``: whether it is its own.

    The number of centres is bounded; with fewer centres cells are larger, and nothing is lost.
    """
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(CELL)) == 0).orderBy(F.xxhash64("id"), "id").limit(CENTRES).select("label", "vector").toArrow()
    names = np.array(chosen["label"].to_pylist())
    centres = {name: units(chosen["vector"].combine_chunks().take(pa.array(np.flatnonzero(names == name)))) for name in dict.fromkeys(names.tolist())}
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch["label"].to_pylist())
            for name in dict.fromkeys(labels.tolist()):
                at = np.flatnonzero(labels == name)
                for start in range(0, len(at), TOGETHER):
                    part = batch.take(pa.array(at[start : start + TOGETHER]))
                    own, cells = np.zeros(part.num_rows, np.int32), [[0]] * part.num_rows
                    if name in shared.value:
                        angles = np.arccos(np.clip(units(part["vector"]) @ shared.value[name].T, -1, 1))
                        own = angles.argmin(1).astype(np.int32)
                        near = angles <= angles.min(1, keepdims=True) + REACH
                        cells = [np.flatnonzero(n[: o + 1]) for n, o in zip(near, own, strict=True)]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own), pa.array(cells, pa.list_(pa.int32()))], [*part.schema.names, "own", "cells"])

    placed = vectors.select("id", "label", "vector", "copies").mapInArrow(place, "id long, label string, vector binary, copies long, own int, cells array<int>")
    return placed.select("id", "label", "vector", "copies", "own", F.explode("cells").alias("cell")).withColumn("home", F.expr("own = cell")).drop("own")


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal each cell into blocks and pair those at home with each other, themselves and the guests.

    Returns a row for each pair (``low``, ``high``) that a vector's ``block`` takes part in.
    """
    count = lambda kind: F.ceil(F.count_if(kind) / BLOCK).cast("int")
    sizes = members.groupBy("label", "cell").agg(count(F.col("home")).alias("homes"), count(~F.col("home")).alias("guests")).where("homes > 0")
    placed = members.join(sizes, ["label", "cell"])
    block = F.when(F.col("home"), F.pmod(F.xxhash64("id"), "homes")).otherwise(F.col("homes") + F.pmod(F.xxhash64("id"), F.greatest("guests", F.lit(1))))
    others = F.sequence(F.lit(0), F.col("homes") - 1 + F.when(F.col("home"), F.col("guests")).otherwise(0))
    paired = placed.select("label", "cell", "id", "vector", "copies", block.cast("int").alias("block"), F.explode(others).alias("other"))
    return paired.select("label", "cell", "id", "vector", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def smallest_linked(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a symmetric matrix of links reaches."""
    roots, left = ids.copy(), np.ones(len(ids), bool)
    for start in np.argsort(ids):
        at = np.array([start] if left[start] else [], np.int64)
        while len(at):
            left[at], roots[at] = False, ids[start]
            at = np.flatnonzero(near[at].any(0) & left)
    return roots


def links_between(table: pa.Table) -> pa.Table:
    """Links between two blocks, or in one: their number, copies included, and the smallest id reached, for each vector that has any."""
    ids, blocks, x = table["id"].to_numpy(), table["block"].to_numpy(), units(table["vector"].combine_chunks())
    low, high = (np.flatnonzero(blocks == table[side][0].as_py()) for side in ("low", "high"))
    near = x[low] @ x[high].T >= SIMILAR
    if table["low"][0] == table["high"][0]:
        np.fill_diagonal(near, False)
    rows, columns = near.any(1), near.any(0)
    linked = np.union1d(low[rows], high[columns])
    both = np.zeros((len(linked), len(linked)), bool)
    both[np.ix_(np.searchsorted(linked, low[rows]), np.searchsorted(linked, high[columns]))] = near[rows][:, columns]
    both |= both.T
    return pa.table({"id": ids[linked], "links": both @ table["copies"].to_numpy()[linked], "root": smallest_linked(both, ids[linked])})


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and component of every vector, one row per input row.

    Returns the id column (an integer), ``n_links`` (other vectors with a cosine of at
    least 0.98 and the same label), ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether that is its own).  Vectors that are null, empty or zero,
    or hold nulls or non-finite numbers, and vectors without a label or id have no links.
    Of rows that share an id, the one with the lowest vector counts for all.  Links
    between copies and inside crowds are all found.  Another link is missed if its two
    vectors are neighbours in no pass: about 1 in 200 of those with a cosine of just
    0.98, among a million vectors of one label.
    """
    ensure_rdd_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    told = rows.where("id is not null and label is not null and vector is not null").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("v"))
    data = told.select("id", "v.label", "v.vector").mapInArrow(usable, "id long, label string, vector binary").withColumn("key", F.sha2("vector", 256)).checkpoint()
    groups = data.groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    single = data.join(groups.select("id", "copies"), "id").checkpoint()

    found = links_in_passes(single)
    crowd = found.where("a = b").select(F.col("a").alias("id"))
    inside = in_blocks(in_cells(single.join(crowd, "id", "left_semi"))).groupBy("label", "cell", "low", "high").applyInArrow(links_between, "id long, links long, root long").checkpoint()
    # Pairs inside crowds have been counted there.
    open_a, open_b = (crowd.select(F.col("id").alias(side), F.lit(True).alias(f"{side}_crowd")) for side in "ab")
    pairs = found.where("a <> b").join(open_a, "a", "left").join(open_b, "b", "left").where("a_crowd is null or b_crowd is null").select("a", "b")
    both = pairs.union(pairs.select("b", "a")).join(single.select(F.col("id").alias("b"), "copies"), "b")
    links = both.select(F.col("a").alias("id"), F.col("copies").alias("links")).union(inside.select("id", "links")).groupBy("id").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(pairs.union(inside.select("id", "root"))).withColumnRenamed("node", "id")

    total = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    results = single.drop("vector").join(links, "id", "left").join(roots, "id", "left").withColumn("links", total).withColumn("root", F.coalesce("root", "id"))
    # Copies share the result of the first of them; large groups are spread over several tasks.
    shared = results.where("copies > 1").select("label", "key", "links", "root", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    copied = data.select("id", "label", "key", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int").alias("part")).join(shared, ["label", "key", "part"])
    told = results.where("copies = 1").select("id", "links", "root").union(copied.select("id", "links", "root"))
    every = rows.select("id").join(told, "id", "left")
    component = F.coalesce("root", "id")
    return every.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
