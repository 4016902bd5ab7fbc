"""The position topic: landing, streaming and publishing.

A topic is either a Kafka topic (``fmt='kafka'``) or a folder of Parquet files
holding the broker's record layout (``fmt='parquet'``), which is how a topic
export is landed for replay.  Both give the same columns: ``key, value, topic,
partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.schemas import DEFAULT_TOPIC, TOPIC_SCHEMA
from roadflow.session import hadoop_path, path_has_data


def kafka_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC, **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka source and sink."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "topic": topic}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def land_topic(
    messages: DataFrame,
    path: str,
    slices: int = 1,
    first_slice: int = 0,
    last_slice: int | None = None,
    files_per_slice: int | None = None,
) -> list[str]:
    """Land topic records into ``path`` as offset-ordered slices.

    Each topic partition's offset range is cut into ``slices`` equal parts; part
    ``k`` of every partition goes to ``path/slice=k``.  Slices are written one
    after another, so a file stream over ``path`` reads them in offset order,
    like a consumer advancing through the broker's log.  ``first_slice`` and
    ``last_slice`` land only part of the log, to let a stream catch up later.
    Returns the folders written.
    """
    if slices < 1:
        raise ValueError("slices must be positive")
    bounds = messages.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()

    def part_of(k: int) -> Column:
        """Records of slice ``k``, by literal offsets, so that the scan skips the rest of the log."""
        part = F.lit(False)
        for partition, low, high in bounds:
            first, end = (low + -(-(high - low + 1) * i // slices) for i in (k, k + 1))
            part = part | ((F.col("partition") == partition) & F.col("offset").between(first, end - 1))
        return part

    last = slices - 1 if last_slice is None else last_slice
    written = []
    for k in range(first_slice, last + 1):
        part = messages.where(part_of(k))
        if files_per_slice:
            part = part.repartition(files_per_slice)
        target = f"{path}/slice={k:05d}"
        part.write.mode("errorifexists").parquet(target)
        written.append(target)
    return written


def stream_files(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Stream a table where it lies: a folder that files are added to, or a single file."""
    fs, found = hadoop_path(spark, path)
    if fs.exists(found) and fs.getFileStatus(found).isFile():
        # A file source takes folders and patterns only; this pattern matches just the file.
        path = f"{path[: path.rindex('/')]}/{{{path[path.rindex('/') + 1 :]}}}"
    return spark.readStream.schema(schema).format(fmt).options(**(options or {})).load(path).select(*schema.fieldNames())


def stream_topic(
    spark: SparkSession,
    source: str | None,
    fmt: str = "parquet",
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic as an unbounded stream of raw records.

    For Kafka, ``source`` is ignored in favour of ``options`` (see
    ``kafka_options``) and ``starting_offsets`` applies.  For a landed Parquet
    topic, ``source`` is its folder or file; files are read where they lie, in
    arrival order, ``max_files_per_trigger`` at a time.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting_offsets)
        for k, v in (options or {}).items():
            if k != "topic":
                reader = reader.option(k, v)
        return reader.load()
    limits = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return stream_files(spark, source, TOPIC_SCHEMA, fmt, {**limits, **(options or {})})


def publish_topic(
    messages: DataFrame,
    target: str,
    fmt: str = "parquet",
    topic: str = DEFAULT_TOPIC,
    partitions: int | None = None,
    order_by: list[str | Column] | None = None,
    options: dict[str, str] | None = None,
    sent_after: str | None = None,
) -> None:
    """Send one unkeyed message per row of ``messages`` (column ``value``).

    Rows are spread over ``partitions`` topic partitions and, within each, sent
    in ``order_by`` order, so a consumer of one partition sees them in that
    order.  For Kafka the sink's producers flush when each task ends, and order
    holds within a topic partition only.  For a Parquet topic the broker metadata
    is assigned here.  Offsets go on above the highest one already stored, so a
    partition and offset name one record; gaps are possible.  The append time is
    the start of the write, plus the whole seconds in column ``sent_after`` if
    that is given, which orders the records of all partitions.
    """
    spark, df = messages.sparkSession, messages
    if partitions:
        df = df.repartition(partitions)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    if fmt == "kafka":
        out = df.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
        writer = out.write.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            if k not in ("subscribe", "topic"):
                writer = writer.option(k, v)
        writer.save()
        return
    last = read_published(spark, target, fmt).agg(F.max("offset")).first()[0] if path_has_data(spark, target) else None
    first_offset = 0 if last is None else last + 1
    sent = F.current_timestamp()
    if sent_after:
        sent = sent + F.make_dt_interval(secs=F.col(sent_after))
    # Offset = row position inside the Spark partition that plays the topic partition.
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    out = df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (row_in_partition + first_offset).alias("offset"),
        sent.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").format(fmt).save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a Parquet topic written by ``publish_topic`` back as a batch."""
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).load(target)
