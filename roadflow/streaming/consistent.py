"""One pass over the topic for three outputs that always agree.

A single streaming query decodes each record once.  Every micro-batch goes to the raw
store, to the table of current link statistics and to the statistics changelog, and is
marked as complete at the end.  Readers see complete batches only.  If the job breaks off
inside a batch, Spark delivers the batch again under the same id, and each output replaces
what it had of it.  The running counts continue from the current statistics as they stood
before the batch, so nothing is kept in memory or in a state store between batches.

The same writer takes batches of a scheduled job, numbered in rising order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.timefmt import format_event_time
from roadflow.schemas import EVENT_SCHEMA
from roadflow.session import hadoop_path, path_has_data
from roadflow.streaming.keyed import KeyedTable
from roadflow.streaming.sinks import BatchFolderWriter, foreach_batch, require_own_store

RAW, CHANGELOG, CURRENT, COMPLETE = "raw", "changelog", "current", "complete"
_RAW_SCHEMA = T.StructType(
    [
        *EVENT_SCHEMA.fields,
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class ConsistentWriter:
    """Writes decoded events, a batch at a time, to the stores under ``store``."""

    def __init__(self, store: str):
        self.store = store.rstrip("/")
        self.current = KeyedTable(f"{self.store}/{CURRENT}", ["link"])

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        self.write_raw(events, batch_id)
        self.write_current(spark, batch_id)
        self.write_changelog(spark, batch_id)
        hadoop = hadoop_path(spark, f"{self.store}/{COMPLETE}/{batch_id}")
        hadoop[0].create(hadoop[1], True).close()

    def write_raw(self, events: DataFrame, batch_id: int) -> None:
        dated = events.select(*_RAW_SCHEMA.fieldNames()[:-2], F.to_date("event_time").alias("event_date"))
        BatchFolderWriter(f"{self.store}/{RAW}", ("event_date",))(dated, batch_id)

    def write_current(self, spark: SparkSession, batch_id: int) -> None:
        """Running statistics of the links that the batch touched, from its rows in the raw store."""
        rows = spark.read.schema(_RAW_SCHEMA).option("basePath", f"{self.store}/{RAW}").parquet(f"{self.store}/{RAW}/batch_id={batch_id}")
        speed = F.col("speed").cast("double")
        new = rows.groupBy("link").agg(
            F.count(F.lit(1)).alias("vcount"), F.count(speed).alias("speeds"), F.sum(speed).alias("speed_sum"), F.max("event_time").alias("event_time")
        )
        before = self.current.read(spark, batch_id - 1)
        if before is not None:
            old = before.select(F.col("link").alias("_link"), *(F.col(c).alias(f"_{c}") for c in new.columns[1:]))
            zero = lambda c: F.coalesce(F.col(c), F.lit(0))
            new = new.join(old, F.col("link").eqNullSafe(F.col("_link")), "left").select(
                "link",
                *((F.col(c) + zero(f"_{c}")).alias(c) for c in ("vcount", "speeds")),
                F.when(F.col("speed_sum").isNull(), F.col("_speed_sum")).otherwise(F.col("speed_sum") + zero("_speed_sum")).alias("speed_sum"),
                F.greatest("event_time", "_event_time").alias("event_time"),
            )
        self.current(new, batch_id)

    def write_changelog(self, spark: SparkSession, batch_id: int) -> None:
        """The new versions, as the current statistics hold them."""
        new = spark.read.parquet(f"{self.current.root}/version={batch_id}")
        BatchFolderWriter(f"{self.store}/{CHANGELOG}")(shown(new), batch_id)


def shown(stats: DataFrame) -> DataFrame:
    """Link statistics as readers get them: ``link, vcount, vspeed, time``, beside ``event_time``."""
    mean = F.when(F.col("speeds") > 0, F.col("speed_sum") / F.col("speeds"))
    return stats.select("link", "vcount", mean.alias("vspeed"), format_event_time(F.col("event_time")).alias("time"), "event_time")


def last_complete(spark: SparkSession, store: str) -> int | None:
    """Number of the last batch that is complete in all outputs."""
    fs, p = hadoop_path(spark, f"{store}/{COMPLETE}")
    return max((int(s.getPath().getName()) for s in fs.listStatus(p)), default=None) if fs.exists(p) else None


def open_output(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One output, ``raw``, ``changelog`` or ``current``, as of the last complete batch."""
    last = last_complete(spark, store)
    if last is None:
        raise FileNotFoundError(f"no complete batch under {store}")
    if name == CURRENT:
        return shown(KeyedTable(f"{store}/{CURRENT}", ["link"]).read(spark, last)).drop("event_time")
    rows = spark.read.option("basePath", f"{store}/{name}")
    return (rows.schema(_RAW_SCHEMA) if name == RAW else rows).parquet(f"{store}/{name}").where(F.col("batch_id") <= last)


def start_consistent_ingest(
    events: DataFrame, store: str, checkpoint: str, trigger: dict | None = None, writer: ConsistentWriter | None = None
) -> StreamingQuery:
    """Stream decoded ``events`` (see ``pipeline.decoded_stream``) to all three outputs.

    A store that already holds data is refused without its checkpoint.
    """
    require_own_store(events.sparkSession, store, checkpoint)
    return foreach_batch(events, writer or ConsistentWriter(store), checkpoint, "append", trigger)


def is_consistent_store(spark: SparkSession, store: str) -> bool:
    return path_has_data(spark, f"{store}/{COMPLETE}")
