"""Streaming sinks whose writes are idempotent per micro-batch id.

``foreachBatch`` is at-least-once: after a failure Spark runs the last batch
again under the same id.  Every writer here replaces exactly what that batch
id wrote before (a folder or a table version per batch id), so a
replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.timefmt import parse_event_time
from roadflow.session import path_has_data
from roadflow.streaming.keyed import KeyedTable


def require_own_store(spark: SparkSession, store: str, checkpoint: str) -> None:
    """Refuse a store with data for which ``checkpoint`` holds no progress.

    A fresh checkpoint restarts batch ids at zero and would overwrite history.
    """
    if path_has_data(spark, store) and not path_has_data(spark, checkpoint):
        raise RuntimeError(f"{store} holds data but {checkpoint} has no checkpoint")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streaming queries with ``partitions`` shuffle (and state) partitions.

    A stateful query fixes its state partitioning in its checkpoint when it
    first starts, and every query runs on a copy of the session taken at
    ``start()``; the session setting is therefore changed only while queries
    start and restored afterwards.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


class BatchFolderWriter:
    """Writes each micro-batch to ``root/batch_id=<id>``, replacing that folder.

    Readers see the store as one table with a ``batch_id`` column.  Optional
    ``partition_by`` columns partition each batch folder further (for example
    by ``event_date``, so date-bounded reads prune folders).
    """

    def __init__(self, root: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.partition_by = tuple(partition_by)
        self.fmt = fmt

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite").format(self.fmt)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(f"{self.root}/batch_id={batch_id}")


def document_ids(
    df: DataFrame, key_columns: list[str], batch_id: int | None = None, namespace: str | None = None
) -> DataFrame:
    """Adds a deterministic ``_id`` from ``key_columns`` (and namespace and batch id).

    Writing the same batch again produces the same ids, so a store that
    replaces documents by ``_id`` ends unchanged after a replay.  The
    namespace separates runs whose batch ids would otherwise collide.
    """
    parts = [F.lit(namespace)] if namespace is not None else []
    parts += [F.lit(str(batch_id))] if batch_id is not None else []
    parts += [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_columns]
    return df.withColumn("_id", F.sha2(F.concat_ws("\u0001", *parts), 256))


class DocumentStoreWriter:
    """Writes each micro-batch to a connector store, replacing documents by ``_id``.

    ``fmt`` and ``options`` name the connector (for example ``'mongodb'`` with
    ``connection.uri``, ``database`` and ``collection``); the writer asks for
    replace-by-id upserts so a replayed batch id rewrites the same documents.
    ``key_columns`` identify a document within a batch; with
    ``per_batch=True`` the batch id is part of the identity (changelog rows),
    qualified by ``namespace`` (for example the query's checkpoint folder) so a
    query started from a new checkpoint, whose batch ids restart at zero, never
    overwrites the history of an earlier one.
    """

    def __init__(
        self,
        fmt: str,
        options: dict[str, str],
        key_columns: list[str],
        per_batch: bool = False,
        namespace: str | None = None,
    ):
        self.fmt = fmt
        self.options = {"operationType": "replace", "upsertDocument": "true", **options}
        self.key_columns = list(key_columns)
        self.per_batch = per_batch
        self.namespace = namespace

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        with_ids = document_ids(
            df, self.key_columns, batch_id if self.per_batch else None, self.namespace if self.per_batch else None
        )
        with_ids.write.format(self.fmt).mode("append").options(**self.options).save()


def foreach_batch(
    stream: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that hands each micro-batch and its id to ``writer``."""
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    with state_partitions(stream.sparkSession, partitions):
        return w.start()


def append_raw(
    events: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append every decoded event to the raw store, without deduplication.

    The default writer keeps a Parquet folder per batch id, partitioned by
    ``event_date``; pass a ``DocumentStoreWriter`` keyed on topic partition
    and offset to write to a document store instead.  A Parquet store that
    already holds data is refused without its checkpoint.
    """
    if writer is None:
        require_own_store(events.sparkSession, store, checkpoint)
    dated = events.withColumn("event_date", F.to_date("event_time"))
    sink = writer or BatchFolderWriter(store, partition_by=("event_date",))
    return foreach_batch(dated, sink, checkpoint, "append", trigger, None)


class _ChangelogWriter(BatchFolderWriter):
    def __call__(self, df: DataFrame, batch_id: int) -> None:
        super().__call__(df.withColumn("event_time", parse_event_time(F.col("time"))), batch_id)


def append_stats_changelog(
    stats: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append each micro-batch's updated link rows to the changelog store.

    Earlier versions are never overwritten; each batch id owns one folder.
    The parsed ``event_time`` is stored beside ``time`` so range reads can push
    their bounds down to the files.  A Parquet store that already holds data is
    refused without its checkpoint.
    """
    if writer is None:
        require_own_store(stats.sparkSession, store, checkpoint)
    sink = writer or _ChangelogWriter(store)
    return foreach_batch(stats, sink, checkpoint, "update", trigger, None, partitions)


def print_batch(df: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch, holding one partition at a time."""
    print(f"batch {batch_id}: {', '.join(df.columns)}")
    for row in df.toLocalIterator():
        print(*row, sep=", ")


def console_stats(
    stats: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Print all updated link rows of each micro-batch on the console."""
    return foreach_batch(stats, print_batch, checkpoint, "update", trigger, None, partitions)


class LinkStateMerger(KeyedTable):
    """Upserts each micro-batch's link rows into a current-state table, the latest batch winning."""

    def __init__(self, root: str, key: str = "link"):
        super().__init__(root, [key])


def merge_link_state(
    stats: DataFrame,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep one upserted row per link in a current-state table.

    A table that already has versions is refused without its checkpoint.
    """
    require_own_store(stats.sparkSession, state_path, checkpoint)
    return foreach_batch(stats, LinkStateMerger(state_path), checkpoint, "update", trigger, None, partitions)


def read_link_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current rows of a state table written by ``LinkStateMerger``."""
    state = LinkStateMerger(state_path).read(spark)
    if state is None:
        raise FileNotFoundError(f"no finished state version under {state_path}")
    return state


def read_batches(spark: SparkSession, store: str) -> DataFrame:
    """A store written by ``BatchFolderWriter`` as one table with ``batch_id``."""
    return spark.read.option("basePath", store).parquet(store)
