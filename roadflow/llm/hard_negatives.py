"""Hard negatives: for an anchor and each of its positives, the vectors of other labels that score nearly as high.

The score is an inner product.  Each vector is cut into segments, and each segment is summed
up by its mean and its deviation from it.  The inner product of two segments is their means'
product, give or take the product of their deviations, so a few numbers bound a score from
both sides.  Rows are searched in tiles: bounds of long segments come first, those that may
still matter get bounds of shorter segments, and only what is left is scored exactly.  What
may matter is told by the best rows found so far.

Anchors and rows are dealt into parts of bounded size, and a task searches one part of the
rows for one part of the anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.vectors import matrix, on_grid
from roadflow.session import ensure_rdd_checkpoint_dir

POSITIVES, NEGATIVES = 5, 10
#: Score of a negative in percent of the positive's, from and to.
LEAST, MOST = 30, 90
#: Anchors and rows in a part, and rows in the first and in the largest tile.
ANCHORS, ROWS, FIRST, TILE = 4096, 131_072, 64, 1024
#: Segments at each level, as far as vectors are long enough.
SEGMENTS = (4, 16, 32)
#: A number below and one above every score.
NONE, ALL = -(2**62), 2**62


def summary(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their products add up to inner products."""
    cuts = np.linspace(0, x.shape[1], segments + 1).astype(int)
    sizes = np.diff(cuts)
    means = np.add.reduceat(x, cuts[:-1], axis=1) / sizes
    away = x - np.repeat(means, sizes, axis=1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(away * away, cuts[:-1], axis=1))


def best(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first ``most`` rows of each key, high scores and then low ids first, and each one's place."""
    order = np.lexsort((ids, -scores, keys))
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < most], place[place < most]


class Search:
    """The best rows for each band of some anchors.

    A *band* belongs to an anchor and has a lowest and a highest score.  ``same`` tells
    whether rows must have the anchor's label or another one.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int):
        self.ids, self.labels, self.x, self.same, self.most = ids, labels, x, same, most
        self.owner, self.low, self.high = owner, low.copy(), high
        self.levels = [s for s in SEGMENTS if s < x.shape[1]]
        self.summaries = [summary(x, s) for s in self.levels]
        self.room = 1e-9 * (1 + np.linalg.norm(x, axis=1))
        self.found = [np.zeros(0, np.int64)] * 3  # band, score, id of the row

    def tile(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Search more rows."""
        least, most = np.full(len(self.ids), ALL), np.full(len(self.ids), NONE)
        np.minimum.at(least, self.owner, self.low)
        np.maximum.at(most, self.owner, self.high)
        may = (self.labels[:, None] == labels) == self.same
        if self.same:
            may &= self.ids[:, None] != ids
        room = self.room[:, None] * (1 + np.linalg.norm(x, axis=1))  # for rounding
        for segments, (means, deviations) in zip(self.levels, self.summaries, strict=True):
            mine, rows = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
            if not len(rows):
                return
            theirs = summary(x[rows], segments)
            middle, width = means[mine] @ theirs[0].T, deviations[mine] @ theirs[1].T + room[np.ix_(mine, rows)]
            may[np.ix_(mine, rows)] &= (middle + width >= least[mine, None]) & (middle - width <= most[mine, None])
        mine, rows = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
        scores = (self.x[mine] @ x[rows].T).astype(np.int64)  # whole numbers below 2^53: exact
        may = may[np.ix_(mine, rows)] & (scores >= least[mine, None]) & (scores <= most[mine, None])
        a, b = np.nonzero(may)
        self.take(mine[a], scores[a, b], ids[rows[b]])

    def take(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Give rows to the bands of their anchor that they fit, and keep the best."""
        order = np.argsort(anchors, kind="stable")
        ends = np.searchsorted(anchors[order], np.stack([self.owner, self.owner + 1]))
        sizes = ends[1] - ends[0]
        bands = np.repeat(np.arange(len(self.owner)), sizes)
        at = order[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(ends[0], sizes)]
        fits = (scores[at] >= self.low[bands]) & (scores[at] <= self.high[bands])
        found = [np.concatenate(x) for x in zip(self.found, (bands[fits], scores[at[fits]], ids[at[fits]]), strict=True)]
        kept, place = best(*found, self.most)
        self.found = [x[kept] for x in found]
        last = place == self.most - 1
        self.low[self.found[0][last]] = self.found[1][last]


def searched(anchors: DataFrame, rows: DataFrame, parts: tuple[int, int], same: bool, most: int) -> DataFrame:
    """The best ``most`` rows of each band: ``anchor``, ``band``, ``id``, ``score`` and ``rank``.

    ``anchors`` has ``id``, ``label``, ``x`` and ``bands``, an array of (``low``, ``high``).
    """

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Deal rows into ``n`` parts, ``own``, and send each to all parts of the other side."""
        df = df.select(*(F.col(c).alias(c) for c in df.columns))  # both sides come from one table
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))

    left = dealt(anchors, "a", parts[0], "r", parts[1]).groupBy("a", "r")
    right = dealt(rows, "r", parts[1], "a", parts[0]).groupBy("a", "r")

    def search(asking: pa.Table, told: pa.Table) -> pa.Table:
        if not asking.num_rows or not told.num_rows:
            return pa.table({k: pa.array([], pa.int64()) for k in ("anchor", "band", "id", "score")})
        bands = asking["bands"].combine_chunks()
        owner = np.repeat(np.arange(len(bands)), bands.value_lengths().to_numpy(zero_copy_only=False))
        low, high = (bands.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        ids = asking["id"].to_numpy()
        state = Search(ids, asking["label"].to_numpy(), matrix(asking["x"]).astype(float), owner, low, high, same, most)
        start, size = 0, FIRST
        while start < told.num_rows:
            part = told.slice(start, size)
            state.tile(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["x"]).astype(float))
            start, size = start + size, min(2 * size, TILE)
        band, score, found = state.found
        first = np.searchsorted(owner, np.arange(len(ids)))
        return pa.table({"anchor": ids[owner[band]], "band": band - first[owner[band]], "id": found, "score": score})

    found = left.cogroup(right).applyInArrow(search, "anchor long, band long, id long, score long")
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame, anchors: str = "id % 100 = 0", id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", steps: int = 256
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    Vectors become whole numbers, floor(steps * entry), and a row's score is its inner product
    with the anchor; of equal scores, the smaller id comes first.  ``anchors`` is an SQL
    condition on ``id``.  The positives of an anchor are the 5 best other rows of its label.
    Its negatives are the 10 best rows of other labels that score 30 to 90 percent of the
    positive.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a usable vector (see ``vectors.on_grid``) take no part.
    Of rows that share an id, the one with the lowest vector counts.  An anchor without
    positives, or a positive with a score of less than 0, has no negatives.
    """
    spark = rows.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    placed = on_grid(named.where("id is not null and label is not null"), "vector", steps)
    data = placed.groupBy("id").agg(F.min(F.struct("x", "label")).alias("v")).select("id", F.xxhash64("v.label").alias("label"), "v.x").checkpoint()
    asking = data.where(anchors)
    parts = max(1, -(-asking.count() // ANCHORS)), max(spark.sparkContext.defaultParallelism, -(-data.count() // ROWS))
    everything = F.array(F.struct(F.lit(NONE).alias("low"), F.lit(ALL).alias("high")))
    positives = searched(asking.withColumn("bands", everything), data, parts, True, POSITIVES).select("anchor", "id", "score", "rank")
    positives = positives.where("score >= 0").checkpoint()
    limits = F.struct(F.col("rank"), F.ceil(F.col("score") * LEAST / 100).alias("low"), F.floor(F.col("score") * MOST / 100).alias("high"))
    bands = positives.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(limits)).alias("bands"))
    bands = bands.withColumn("bands", F.transform("bands", lambda b: F.struct(b["low"], b["high"])))
    negatives = searched(asking.join(bands, "id"), data, parts, False, NEGATIVES)
    named = positives.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("band"))
    return negatives.join(named, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
