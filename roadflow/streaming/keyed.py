"""A table with one row per key that micro-batches update without rewriting it.

Each batch adds a small *version*: the rows of the keys it touched.  Every so many
versions are merged into a *base*, so the whole table is written once per that many
batches, however many keys it has.  Readers take the latest base, the versions after it,
and of each key the row that wins.

Which row wins is told by columns of the rows themselves, or by the batch.  With columns,
the table doesn't depend on the order in which rows arrive: a late or repeated row never
replaces a better one.  Writing a batch id again replaces its own version only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import hadoop_path

#: Versions between two bases.
MERGE_EVERY = 32


def finished(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Numbers of the ``kind=`` folders whose write has ended, in order.

    Spark marks these by a ``_SUCCESS`` file.
    """
    fs, p = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    numbers = [name.removeprefix(f"{kind}=") for name in names if name.startswith(f"{kind}=")]
    return sorted(int(n) for n in numbers if n.isdigit() and fs.exists(hadoop_path(spark, f"{root}/{kind}={n}/_SUCCESS")[1]))


class KeyedTable:
    """One row for each ``key``: the one that ``pick`` chooses by the columns ``order``.

    Without ``order``, the row of the latest batch wins, and a batch must have one row
    per key.  Null is a key like any other.
    """

    def __init__(
        self, root: str, key: list[str], order: list[str] | None = None, pick: Callable[[Column, Column], Column] = F.max_by, merge_every: int = MERGE_EVERY
    ):
        self.root, self.key, self.order, self.pick, self.merge_every = root.rstrip("/"), key, order, pick, merge_every
        self.written: list[tuple[str, int]] = []

    def winners(self, rows: DataFrame, order: list[str]) -> DataFrame:
        # The keys are read from the chosen row, so that no later filter on them moves below the aggregate.
        fields = [c for c in rows.columns if c != "_batch"]
        best = self.pick(F.struct(*fields), F.struct(*order))
        return rows.groupBy(*(F.col(k).alias(f"_{k}") for k in self.key)).agg(best.alias("_row")).select(*(f"_row.{f}" for f in fields))

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch."""
        (self.winners(df, self.order) if self.order else df).write.mode("overwrite").parquet(f"{self.root}/version={batch_id}")
        self.written.append(("version", batch_id))
        if (batch_id + 1) % self.merge_every == 0:
            self.read(df.sparkSession, batch_id, usable=batch_id - 1).write.mode("overwrite").parquet(f"{self.root}/base={batch_id}")
            self.forget(df.sparkSession, batch_id - self.merge_every)
            self.written.append(("base", batch_id))

    def forget(self, spark: SparkSession, base: int) -> None:
        """Remove what this run has written up to ``base`` and merged into it; later bases and versions build on it."""
        old = [(kind, n) for kind, n in self.written if n < base or (kind, n) == ("version", base)]
        for kind, n in old if base in finished(spark, self.root, "base") else ():
            fs, p = hadoop_path(spark, f"{self.root}/{kind}={n}")
            fs.delete(p, True)
            self.written.remove((kind, n))

    def read(self, spark: SparkSession, upto: int | None = None, usable: int | None = None) -> DataFrame | None:
        """The table after batch ``upto`` (by default, after all); None if it has no rows yet.

        ``usable`` is the latest base to build on.
        """
        last = upto if upto is not None else 2**62
        bases = [n for n in finished(spark, self.root, "base") if n <= (last if usable is None else usable)]
        since = bases[-1] if bases else -1
        parts = [(f"{self.root}/base={since}", since)] if bases else []
        parts += [(f"{self.root}/version={n}", n) for n in finished(spark, self.root, "version") if since < n <= last]
        if not parts:
            return None
        schema = spark.read.parquet(parts[0][0]).schema
        batch = F.regexp_extract(F.input_file_name(), r"(?:version|base)=(\d+)/[^/]*$", 1).cast("long")
        rows = spark.read.schema(schema).parquet(*(p for p, _ in parts)).withColumn("_batch", batch)
        return self.winners(rows, self.order or ["_batch"])
