"""Whitening of embeddings: uncorrelated components of variance one, fitted in one pass over partitions.

1. Every task keeps a *spectrum*: number, mean, eigenvalues and eigenvectors of the scatter
   of the vectors it has seen.  A block of vectors enters as a few centred rank-one updates:
   the rows of the block's triangular factor, and the step between the two means.
2. A rank-one update solves the secular equation, whose roots lie between the old
   eigenvalues.  Directions that the update doesn't touch, and repeated eigenvalues, are
   deflated first.
3. Spectra are combined by the same updates, in a tree of tasks.
4. A last pass projects all vectors on the eigenvectors found and solves the small problem
   that remains (Rayleigh-Ritz), which brings the result to full precision.

What travels between tasks, or to Spark's driver, grows with the square of a vector's length,
never with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.vectors import matrix, on_grid
from roadflow.session import new_work_dir

#: Vectors that enter a spectrum together.
BLOCK = 8192
#: Halvings of the interval in which a root is sought.
HALVINGS = 60
#: Partial results are merged in rounds, by this many tasks in each.
TREE = (1024, 32, 1)
#: Components with less than this share of the largest eigenvalue have no direction of their own.
FLAT = 1e-12


@dataclass
class Spectrum:
    """Number and mean of some vectors; eigenvalues (rising) and eigenvectors (columns) of their scatter."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()])

    @classmethod
    def unpacked(cls, packed: np.ndarray) -> Spectrum:
        size = round(len(packed) ** 0.5) - 1  # 1 + 2 size + size² numbers
        return cls(packed[0], packed[1 : size + 1], packed[size + 1 : 2 * size + 1], packed[2 * size + 1 :].reshape(size, size))


def roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the secular equation 1 + sum(weights / (poles - root)) = 0 for all of its roots.

    Returns the roots and the matrix of pole minus root, a row for each root.  Roots are
    sought as distances from the nearer pole, so that close ones keep their precision.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    right = 1 + (weights / (poles - middle[:, None])).sum(1) < 0
    right[-1] = False
    origin = np.arange(len(poles)) + right
    away = poles - poles[origin][:, None]
    low, high = np.where(right, -gaps / 2, 0), np.where(right, 0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(HALVINGS):
        at = (low + high) / 2
        larger = 1 + (weights / (away - at[:, None])).sum(1) < 0
        low, high = np.where(larger, at, low), np.where(larger, high, at)
    at = np.where(right, low, high)  # never on the pole itself
    return poles[origin] + at, away - at[:, None]


def updated(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding the product of ``x`` with itself."""
    z, values, vectors = x @ vectors, values.copy(), vectors.copy()
    length = np.linalg.norm(z)
    least = 8 * np.finfo(float).eps * max(abs(values).max(), length * length)
    for i in np.flatnonzero(np.diff(values) <= least):  # equal eigenvalues: turn one out of the update
        if both := np.hypot(z[i], z[i + 1]):
            c, s = z[i + 1] / both, z[i] / both
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            z[i], z[i + 1] = 0, both
    live = np.flatnonzero(abs(z) * length > least)
    if not len(live):
        return values, vectors
    poles = values[live]
    values[live], away = roots(poles, z[live] ** 2)
    between = poles[:, None] - poles
    np.fill_diagonal(between, -1)
    exact = np.sqrt(abs((away / between).prod(0)))  # the update that has exactly these roots: keeps vectors orthogonal
    turn = (np.copysign(exact, z[live]) / away).T
    vectors[:, live] = vectors[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(values)
    return values[order], vectors[:, order]


def combined(a: Spectrum | None, b: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both."""
    if a is None:
        return b
    n, step = a.n + b.n, b.mean - a.mean
    values, vectors = a.values, a.vectors
    for x in (np.sqrt(np.maximum(b.values, 0)) * b.vectors).T:
        values, vectors = updated(values, vectors, x)
    values, vectors = updated(values, vectors, np.sqrt(a.n * b.n / n) * step)
    return Spectrum(n, a.mean + step * (b.n / n), values, vectors)


def with_block(a: Spectrum | None, x: np.ndarray) -> Spectrum:
    """The spectrum after a block of vectors, which has as many updates as a vector has entries, at most."""
    size, mean = x.shape[1], x.mean(0)
    a = a or Spectrum(0, mean, np.zeros(size), np.eye(size))
    n, values, vectors = a.n + len(x), a.values, a.vectors
    for row in np.linalg.qr(x - mean, mode="r"):
        values, vectors = updated(values, vectors, row)
    values, vectors = updated(values, vectors, np.sqrt(a.n * len(x) / n) * (mean - a.mean))
    return Spectrum(n, a.mean + (mean - a.mean) * (len(x) / n), values, vectors)


def over_all(vectors: DataFrame, see: Callable, merge: Callable, kind: type) -> np.ndarray | None:
    """Run ``see(so far, block)`` over all blocks of each partition and ``merge(a, b)`` over the results, in a tree.

    Partial results are arrays of ``kind``; there is none without vectors.
    """

    def rows(slot: int, found: np.ndarray) -> pa.Table:
        return pa.table({"slot": pa.array([slot], pa.int64()), "state": pa.array([found.astype(kind).tobytes()], pa.binary())})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, held, size = None, [], 0
        for batch in batches:
            held.append(matrix(batch["x"]))
            size += batch.num_rows
            if size >= BLOCK:
                state, held, size = see(state, np.concatenate(held)), [], 0
        if size:
            state = see(state, np.concatenate(held))
        if state is not None:
            yield from rows(TaskContext.get().partitionId(), state).to_batches()

    def join(table: pa.Table) -> pa.Table:
        states = [np.frombuffer(s, kind) for s in table["state"].to_pylist()]
        state = states[0]
        for other in states[1:]:
            state = merge(state, other)
        return rows(table["slot"][0].as_py(), state)

    found = vectors.select("x").mapInArrow(partial, "slot long, state binary")
    for width in TREE:
        found = found.withColumn("slot", F.col("slot") % width).groupBy("slot").applyInArrow(join, "slot long, state binary")
    row = found.first()
    return np.frombuffer(row["state"], kind) if row else None


@dataclass(frozen=True)
class Whitening:
    """What turns a vector ``x`` into components: ``(n x - sums) @ turn``."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray
    #: Largest absolute entry of the components' covariance minus the identity, over the fitted vectors.
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit up to ``components`` components to the distinct vectors of a column ``x`` of whole numbers of equal length.

    They come in the order of falling eigenvalue; directions without variance have none.
    Returns None if there are no vectors.  The distinct vectors are written to a table in
    the shared folder, as they are read four times.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "whitening")
    vectors.select("x").distinct().write.parquet(folder)
    fitted = spark.read.parquet(folder)
    counts = over_all(fitted, lambda s, x: (0 if s is None else s) + np.append(len(x), x.sum(0)), np.add, np.int64)
    if counts is None:
        return None
    n, sums = int(counts[0]), counts[1:]
    centre = sums // n  # whole numbers, taken off exactly before anything is rounded

    def grown(packed: np.ndarray | None, x: np.ndarray) -> np.ndarray:
        return with_block(None if packed is None else Spectrum.unpacked(packed), (x - centre).astype(float)).packed()

    rough = Spectrum.unpacked(over_all(fitted, grown, lambda a, b: combined(Spectrum.unpacked(a), Spectrum.unpacked(b)).packed(), np.float64))
    basis, _ = np.linalg.qr(rough.vectors[:, ::-1])
    rest = (sums - n * centre) / n

    def scatter(turn: np.ndarray) -> np.ndarray:
        def see(so_far: np.ndarray | None, x: np.ndarray) -> np.ndarray:
            y = ((x - centre) - rest) @ turn
            return (0 if so_far is None else so_far) + (y.T @ y).ravel()

        return over_all(fitted, see, np.add, np.float64).reshape(turn.shape[1], -1) / n

    values, inner = np.linalg.eigh(scatter(basis))
    values, axes = values[::-1], (basis @ inner)[:, ::-1]
    kept = np.flatnonzero(values > FLAT * max(values[0], 0))[:components]
    axes = axes[:, kept] * np.where(axes[abs(axes).argmax(0)[kept], kept] < 0, -1, 1)
    turn = axes / np.sqrt(values[kept])
    error = abs(scatter(turn) - np.eye(len(kept))).max() if len(kept) else 0.0
    return Whitening(n, sums, turn, values[kept] / values.sum() if len(kept) else values[:0], float(error))


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id") -> DataFrame:
    """The id column, ``whitened`` (a number for each component) and ``deviation`` of rows with a column ``x``.

    ``deviation`` is the sum of the squares of n x - sums, exact, or null where it exceeds a long.
    """
    n, turn = model.n, model.turn
    centre = model.sums // n
    left = model.sums - n * centre

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"]) - centre
            away = n * x - left
            large = (away.astype(float) ** 2).sum(1) >= 2.0**63
            ends = pa.array(np.arange(len(x) + 1) * turn.shape[1], pa.int32())
            parts = pa.ListArray.from_arrays(ends, pa.array(((x - left / n) @ turn).ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], parts, pa.array((away * away).sum(1), mask=large)], ["id", "whitened", "deviation"])

    found = rows.select(F.col(id_col).cast("long").alias("id"), "x").mapInArrow(project, "id long, whitened array<double>, deviation long")
    return found.withColumnRenamed("id", id_col)


def whiten_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 64, offset: int = 0, components: int = 16) -> DataFrame:
    """Whitened components of every usable vector, a row for each vector and component.

    Entries become whole numbers first, floor(steps * entry) + offset, so that equal vectors
    are told exactly; each distinct one counts once in the fit.  Returns the id column (an
    integer), ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (see ``whiten``), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (one value: the largest absolute entry of the components' covariance
    minus the identity).

    Rows whose vector is null, empty, of another length than most, or holds nulls or entries
    that are not finite are left out.  Rows that repeat an id are all returned.  Without two
    different vectors there is no variance, and so no row.
    """
    placed = on_grid(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector", steps, offset)
    model = fit_whitening(placed, components)
    if model is None:
        model = Whitening(1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), 0.0)
    each = whiten(placed, model, "id").select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, model.explained.tolist())).cast("array<double>"), F.col("at"))
    return each.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
