"""Structured Streaming: running statistics, idempotent sinks, ingest pipeline."""

from roadflow.streaming.pipeline import await_all, run_ingest, start_ingest
from roadflow.streaming.running import running_link_stats
from roadflow.streaming.sinks import (
    BatchFolderWriter,
    DocumentStoreWriter,
    LinkStateMerger,
    append_raw,
    append_stats_changelog,
    console_stats,
    foreach_batch,
    merge_link_state,
    read_batches,
    read_link_state,
)

__all__ = [
    "BatchFolderWriter",
    "DocumentStoreWriter",
    "LinkStateMerger",
    "append_raw",
    "append_stats_changelog",
    "await_all",
    "console_stats",
    "foreach_batch",
    "merge_link_state",
    "read_batches",
    "read_link_state",
    "run_ingest",
    "running_link_stats",
    "start_ingest",
]
