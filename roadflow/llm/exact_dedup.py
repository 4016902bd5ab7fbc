"""Exact copies of texts, found by merging sorted runs of digests.

Every task sorts the digests of its texts into *runs* of bounded size, in which each text
has one entry: its digest, the id that stays and the number of copies.  The runs then
travel through a few rounds.  In each round a run is cut by the next digit of its digests,
the pieces go to the partners with that digit, and every partner merges what it gets into
one run again.  After the last round each partner holds one range of digests, complete and
free of repeats, so no task ever holds more than its share of the distinct texts, and a
text that makes up a third of the table is one entry in each run from the start.

Two texts count as equal only if their SHA-256 digests and a second, independent hash agree.
This is verified in every merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_rdd_checkpoint_dir

#: Entries that a run holds when it leaves its task, and about how many a partner holds later.
RUN = 65_536
#: Most partners that exchange runs with each other in one round.
FAN = 16

ENTRY = np.dtype([("digest", "S40"), ("keep", np.int64), ("size", np.int64)])


@dataclass(frozen=True)
class Exchange:
    """Who gets which entry in which round: ``fan ** rounds`` partners, numbered by digits of base ``fan``."""

    fan: int
    rounds: int

    @classmethod
    def of(cls, rows: int) -> Exchange:
        partners, rounds = max(FAN, -(-rows // RUN)), 1
        while FAN**rounds < partners:
            rounds += 1
        return cls(int(np.ceil(partners ** (1 / rounds))), rounds)

    @property
    def partners(self) -> int:
        return self.fan**self.rounds

    def pieces(self, run: np.ndarray, slot: int, level: int) -> Iterator[tuple[int, np.ndarray]]:
        """Cut a sorted run of partner ``slot`` for the round ``level``; a piece for each partner."""
        unit = self.fan ** (self.rounds - 1 - level)
        heads = np.frombuffer(run["digest"].tobytes(), ">u4")[:: ENTRY["digest"].itemsize // 4].astype(np.uint64)
        digits = (heads * np.uint64(self.partners) >> np.uint64(32)).astype(np.int64) // unit % self.fan
        cuts = np.searchsorted(digits, np.arange(self.fan + 1))
        for digit in np.flatnonzero(np.diff(cuts)):
            yield slot + (int(digit) - slot // unit % self.fan) * unit, run[cuts[digit] : cuts[digit + 1]]


def merged(runs: list[np.ndarray], largest: bool) -> np.ndarray:
    """One sorted run of several, with one entry for each text."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["digest"], kind="stable")]  # a merge sort, which uses the order that the runs have
    digests = entries["digest"]
    starts = np.flatnonzero(np.concatenate([[True], digests[1:] != digests[:-1]]))
    out = entries[starts]
    out["keep"] = (np.maximum if largest else np.minimum).reduceat(entries["keep"], starts)
    out["size"] = np.add.reduceat(entries["size"], starts)
    return out


def merge_tree(digests: DataFrame, exchange: Exchange, largest: bool) -> DataFrame:
    """Texts with copies: their ``digest``, the id to ``keep`` and the ``size`` of the group."""
    nobody = np.iinfo(np.int64).min if largest else np.iinfo(np.int64).max

    def cut(run: np.ndarray, slot: int, level: int) -> pa.Table:
        found = [(s, piece.tobytes()) for s, piece in exchange.pieces(run, slot, level)]
        slots, runs = zip(*found, strict=True) if found else ((), ())
        return pa.table({"slot": pa.array(slots, pa.int64()), "run": pa.array(runs, pa.binary())})

    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = made = part = 0
        for batch in batches:
            part = batch["part"][0].as_py() if batch.num_rows else part
            entries = np.zeros(batch.num_rows, ENTRY)
            entries["digest"], entries["size"] = batch["digest"].to_pylist(), 1
            entries["keep"] = batch["id"].fill_null(nobody).to_numpy(zero_copy_only=False)
            held.append(entries)
            size += len(entries)
            if size >= RUN:
                yield from cut(merged(held, largest), (part * 7919 + made) % exchange.partners, 0).to_batches()
                held, size, made = [], 0, made + 1
        if size:
            yield from cut(merged(held, largest), (part * 7919 + made) % exchange.partners, 0).to_batches()

    def meet(table: pa.Table) -> np.ndarray:
        return merged([np.frombuffer(r, ENTRY) for r in table["run"].to_pylist()], largest)

    def round_of(level: int) -> Callable[[pa.Table], pa.Table]:
        return lambda table: cut(meet(table), table["slot"][0].as_py(), level)

    def final(table: pa.Table) -> pa.Table:
        run = meet(table)
        run = run[run["size"] > 1]
        whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(40), len(run), [None, pa.py_buffer(run["digest"].tobytes())])
        return pa.table({"digest": whole.cast(pa.binary()), "keep": pa.array(run["keep"], pa.int64(), mask=run["keep"] == nobody), "size": run["size"].copy()})

    runs = digests.withColumn("part", F.spark_partition_id()).mapInArrow(first_runs, "slot long, run binary")
    for level in range(1, exchange.rounds):
        runs = runs.groupBy("slot").applyInArrow(round_of(level), "slot long, run binary")
    return runs.groupBy("slot").applyInArrow(final, "digest binary, keep long, size long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest: bool = False) -> DataFrame:
    """Group and fate of every text, one row per input row.

    Returns the id column (an integer), ``keep_id`` (the id of the row that stays: the
    smallest of the group, or the ``largest``), ``group_size`` (rows with this text),
    ``kept`` and ``text_sha256`` (lower-case hex).  Texts are equal if all characters are;
    normalise them first if case or spaces shouldn't matter.  A null text counts as empty.
    Rows without an id give way to any copy with one; if no copy has one, all of them stay,
    and ``keep_id`` is null.  Rows that repeat the id that stays are kept as well.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    second = F.unhex(F.lpad(F.hex(F.xxhash64(text)), 16, "0"))
    digests = docs.select(F.col(id_col).cast("long").alias("id"), F.concat(F.unhex(F.sha2(text, 256)), second).alias("digest")).checkpoint()
    copies = merge_tree(digests, Exchange.of(digests.count()), largest)
    # A hot text makes one partition of this join large; adaptive execution splits it.
    found = digests.join(copies, "digest", "left")
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return found.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"),
    )
