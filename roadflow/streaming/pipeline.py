"""The ingest job: one decoded topic stream fanned out to the stores.

Each output is its own streaming query with its own checkpoint, so each
resumes independently after a restart.  All queries are watched, and the first
failure stops the others and is raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.events import decode_events
from roadflow.operators.stats import CHRONOLOGICAL
from roadflow.sources.topic import stream_topic
from roadflow.streaming.running import running_link_stats
from roadflow.streaming.sinks import (
    DocumentStoreWriter,
    append_raw,
    append_stats_changelog,
    console_stats,
    require_own_store,
)


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Decoded events with topic, partition and offset, as the raw store keeps them."""
    return decode_events(messages, keep=("topic", "partition", "offset"))


def start_ingest(
    spark: SparkSession,
    source: str | None,
    store: str,
    checkpoint: str,
    fmt: str = "parquet",
    time_order: str = CHRONOLOGICAL,
    console: bool = False,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
    state_partitions: int | None = None,
    store_fmt: str = "parquet",
    store_options: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start the raw-store, changelog and (optionally) console queries.

    Stores live at ``store/raw`` and ``store/changelog``; checkpoints at
    ``checkpoint/<output>``.  ``state_partitions`` sizes the running
    statistics' state when its checkpoint is first created (later restarts
    keep the recorded number).  Each query resolves ``starting_offsets`` by itself;
    with ``earliest`` both stores hold the same records.  A Parquet store that already holds data is
    only accepted together with its existing checkpoint, because a fresh
    checkpoint restarts batch ids at zero and would overwrite history.  With
    ``store_fmt`` set to a connector (for example ``'mongodb'``), documents are
    upserted by deterministic ids into the ``raw`` and ``changelog``
    collections named through ``store_options``.
    """
    outputs = ["raw", "changelog"] + (["console"] if console else [])
    raw_writer = log_writer = None
    if store_fmt == "parquet":
        for out in ("raw", "changelog"):
            require_own_store(spark, f"{store}/{out}", f"{checkpoint}/{out}")
    else:
        opts = dict(store_options or {})
        raw_writer = DocumentStoreWriter(store_fmt, {**opts, "collection": "raw"}, ["topic", "partition", "offset"])
        log_writer = DocumentStoreWriter(
            store_fmt, {**opts, "collection": "changelog"}, ["link"], per_batch=True,
            namespace=f"{checkpoint}/changelog",
        )

    def messages() -> DataFrame:
        return stream_topic(
            spark, source, fmt, starting_offsets, max_files_per_trigger, options
        )

    queries: list[StreamingQuery] = []
    try:
        queries.append(append_raw(decoded_stream(messages()), f"{store}/raw", f"{checkpoint}/raw", trigger, raw_writer))
        stats = running_link_stats(decoded_stream(messages()), time_order)
        queries.append(
            append_stats_changelog(
                stats, f"{store}/changelog", f"{checkpoint}/changelog", trigger, state_partitions, log_writer
            )
        )
        if "console" in outputs:
            queries.append(console_stats(stats, f"{checkpoint}/console", trigger, partitions=state_partitions))
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries


def await_all(queries: list[StreamingQuery], bounded: bool = True) -> None:
    """Wait for every query; on the first failure stop the rest and raise it.

    ``bounded`` queries (available-now or once triggers) are awaited one by one;
    unbounded ones are watched together until any of them ends.
    """
    try:
        if bounded:
            for q in queries:
                q.awaitTermination()
        else:
            while any(q.isActive for q in queries):
                for q in queries:
                    if not q.isActive:
                        err = q.exception()
                        if err is not None:
                            raise err
                for q in queries:
                    if q.isActive:
                        q.awaitTermination(5)
        for q in queries:
            err = q.exception()
            if err is not None:
                raise err
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_ingest(
    spark: SparkSession,
    source: str | None,
    store: str,
    checkpoint: str,
    **kwargs,
) -> None:
    """Run the ingest job until its queries end (for available-now triggers, until caught up)."""
    trigger = kwargs.get("trigger")
    queries = start_ingest(spark, source, store, checkpoint, **kwargs)
    bounded = bool(trigger) and ("availableNow" in trigger or "once" in trigger)
    await_all(queries, bounded=bounded)
