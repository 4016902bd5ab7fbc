"""Streaming jobs over the position topic.

The queries stream the landed topic table where it lies until they have caught up
(``availableNow``), ``FILES_PER_BATCH`` files in a micro-batch.  With Kafka the same
queries run unbounded instead (see ``roadflow.streaming.pipeline``).

Given a number of ``slices``, a job plays a topic that grows: it lands one offset slice
at a time, and the queries run after each.  Every run after the first restarts from the
queries' checkpoints.  This copies the topic, so only the job that shows a restart does
it by default.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.timefmt import parse_event_time
from roadflow.operators.clean import write_clean_positions
from roadflow.operators.ranges import range_report
from roadflow.operators.stats import CHRONOLOGICAL, LEXICAL
from roadflow.plans import common
from roadflow.schemas import CHANGELOG_STORE_SCHEMA, EVENT_FIELDS, RAW_STORE_SCHEMA, TOPIC_SCHEMA
from roadflow.session import table_path
from roadflow.sources.topic import land_topic, stream_files, stream_topic
from roadflow.streaming import extremes, live, sinks
from roadflow.streaming.consistent import CHANGELOG, RAW, ConsistentWriter, open_output
from roadflow.streaming.pipeline import await_all, decoded_stream, run_ingest
from roadflow.streaming.running import running_link_stats

AVAILABLE_NOW = {"availableNow": True}
#: Topic files that make one micro-batch.
FILES_PER_BATCH = 1000


def state_partitions(spark: SparkSession, given: int | None = None) -> int:
    """State partitions for a new running-statistics query: the cluster's parallelism."""
    return given or spark.sparkContext.defaultParallelism


def over_topic(
    spark: SparkSession, tables_dir: str, landing: str, slices: int | None, run: Callable[[str], None], stop_after: int | None = None
) -> None:
    """Call ``run(source)`` on the topic where it lies, or after landing each of ``slices`` in ``landing``.

    With ``stop_after``, the slices after it are landed together, as while a job is down.
    """
    if not slices:
        run(table_path(tables_dir, "position_messages"))
        return
    messages = common.topic(spark, tables_dir)
    last = slices - 1 if stop_after is None else stop_after
    for k in range(0, last + 1):
        land_topic(messages, landing, slices, first_slice=k, last_slice=k)
        run(landing)
    if last < slices - 1:
        land_topic(messages, landing, slices, first_slice=last + 1, last_slice=slices - 1)
        run(landing)


def topic_stream(spark: SparkSession, source: str) -> DataFrame:
    return stream_topic(spark, source, max_files_per_trigger=FILES_PER_BATCH)


def stream_topic_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None) -> DataFrame:
    """Subscribe to the topic and copy every raw record, metadata included."""
    root = common.work_dir(spark, "stream_topic", work_dir)

    def run(source: str) -> None:
        q = (
            topic_stream(spark, source)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**AVAILABLE_NOW)
            .start(f"{root}/copy")
        )
        await_all([q])

    over_topic(spark, tables_dir, f"{root}/landing", slices, run)
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{root}/copy").select("value", "partition", "offset", "timestamp")


def append_raw(spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None) -> DataFrame:
    """Append every decoded record to the raw store; return the store's rows."""
    root = common.work_dir(spark, "append_raw", work_dir)

    def run(source: str) -> None:
        events = decoded_stream(topic_stream(spark, source))
        await_all([sinks.append_raw(events, f"{root}/store/raw", f"{root}/checkpoint/raw", AVAILABLE_NOW)])

    over_topic(spark, tables_dir, f"{root}/landing", slices, run)
    raw = sinks.read_batches(spark, f"{root}/store/raw")
    return raw.select(*EVENT_FIELDS, "event_time", "partition", "offset")


def _stats_changelog(spark, tables_dir, root, slices, time_order) -> DataFrame:
    def run(source: str) -> None:
        stats = running_link_stats(decoded_stream(topic_stream(spark, source)), time_order)
        log = f"{root}/store/changelog", f"{root}/checkpoint/changelog"
        await_all([sinks.append_stats_changelog(stats, *log, AVAILABLE_NOW, state_partitions(spark))])

    over_topic(spark, tables_dir, f"{root}/landing", slices, run)
    return sinks.read_batches(spark, f"{root}/store/changelog")


def append_stats_changelog(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None
) -> DataFrame:
    """Append each micro-batch's updated link statistics; return the changelog."""
    root = common.work_dir(spark, "append_stats_changelog", work_dir)
    log = _stats_changelog(spark, tables_dir, root, slices, CHRONOLOGICAL)
    return log.select(F.col("batch_id").cast("bigint"), "link", "vcount", "vspeed", "time")


def last_versions(changelog: DataFrame) -> DataFrame:
    """The latest changelog version of every link (highest batch id)."""
    best = F.max_by(F.struct("vcount", "vspeed", "time"), F.col("batch_id"))
    return changelog.groupBy("link").agg(best.alias("_v")).select("link", "_v.vcount", "_v.vspeed", "_v.time")


def running_link_stats_job(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None
) -> DataFrame:
    """Final running statistics per link after the whole topic has streamed."""
    root = common.work_dir(spark, "running_link_stats", work_dir)
    return last_versions(_stats_changelog(spark, tables_dir, root, slices, CHRONOLOGICAL))


def running_link_stats_lexical(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None
) -> DataFrame:
    """As ``running_link_stats_job`` with the latest time kept as the greatest text."""
    root = common.work_dir(spark, "running_link_stats_lexical", work_dir)
    return last_versions(_stats_changelog(spark, tables_dir, root, slices, LEXICAL))


def merge_link_state(spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None) -> DataFrame:
    """Upsert each micro-batch's link rows into a current-state table; return it."""
    root = common.work_dir(spark, "merge_link_state", work_dir)

    def run(source: str) -> None:
        stats = running_link_stats(decoded_stream(topic_stream(spark, source)))
        state = f"{root}/state", f"{root}/checkpoint/state"
        await_all([sinks.merge_link_state(stats, *state, AVAILABLE_NOW, state_partitions(spark))])

    over_topic(spark, tables_dir, f"{root}/landing", slices, run)
    return sinks.read_link_state(spark, f"{root}/state").select("link", "vcount", "vspeed", "time")


def _store_summary(spark: SparkSession, store: str) -> DataFrame:
    """Per link: raw-store rows beside the last changelog version."""
    raw = sinks.read_batches(spark, f"{store}/raw").groupBy("link").agg(F.count(F.lit(1)).alias("raw_rows"))
    last = last_versions(sinks.read_batches(spark, f"{store}/changelog"))
    joined = raw.join(last, raw["link"].eqNullSafe(last["link"]), "full")
    return joined.select(
        F.coalesce(raw["link"], last["link"]).alias("link"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        "vcount",
        "vspeed",
        "time",
    )


def ingest_positions(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None, console: bool = False
) -> DataFrame:
    """Run the full ingest job over the topic; summarise both stores per link."""
    root = common.work_dir(spark, "ingest_positions", work_dir)

    def run(source: str) -> None:
        run_ingest(
            spark,
            source,
            f"{root}/store",
            f"{root}/checkpoint",
            trigger=AVAILABLE_NOW,
            console=console,
            state_partitions=state_partitions(spark),
            max_files_per_trigger=FILES_PER_BATCH,
        )

    over_topic(spark, tables_dir, f"{root}/landing", slices, run)
    return _store_summary(spark, f"{root}/store")


def console_stats(spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None) -> DataFrame:
    """Run the ingest job with the console output on; return the logged updates.

    The console shows each micro-batch's updated link rows; the same updates
    are returned from the changelog store, one row per batch and link.
    """
    root = common.work_dir(spark, "console_stats", work_dir)
    ingest_positions(spark, tables_dir, root, slices, console=True)
    log = sinks.read_batches(spark, f"{root}/store/changelog")
    return log.select(F.col("batch_id").cast("bigint"), "link", "vcount", "vspeed", "time")


def resume_ingest_after_stop(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int = 4, stop_after: int = 1
) -> DataFrame:
    """Stop the ingest job part way, restart it from its checkpoints, summarise.

    The job runs over the first ``stop_after + 1`` slices and stops; the rest of
    the topic arrives while it is down; it then restarts with the same
    checkpoints and stores and catches up.
    """
    root = common.work_dir(spark, "resume_ingest", work_dir)

    def run(source: str) -> None:
        run_ingest(
            spark,
            source,
            f"{root}/store",
            f"{root}/checkpoint",
            trigger=AVAILABLE_NOW,
            state_partitions=state_partitions(spark),
            max_files_per_trigger=FILES_PER_BATCH,
        )

    over_topic(spark, tables_dir, f"{root}/landing", slices, run, stop_after=stop_after)
    return _store_summary(spark, f"{root}/store")


def current_vehicle_positions(spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None) -> DataFrame:
    """Where every vehicle was last seen, kept up to date from the topic."""
    root = common.work_dir(spark, "current_vehicle_positions", work_dir)

    def run(source: str) -> None:
        await_all([live.track_vehicles(topic_stream(spark, source), f"{root}/vehicles", f"{root}/checkpoint", AVAILABLE_NOW)])

    over_topic(spark, tables_dir, f"{root}/landing", slices, run)
    seen = live.vehicle_table(f"{root}/vehicles").read(spark)
    return seen.select("name", "origin", "destination", "event_time", "link", "position", "spacing", "speed")


def live_link_speeds(spark: SparkSession, tables_dir: str, work_dir: str | None = None, slices: int | None = None) -> DataFrame:
    """Mean speed per road link and 5 minutes against free flow, kept up to date from the topic."""
    root = common.work_dir(spark, "live_link_speeds", work_dir)

    def run(source: str) -> None:
        table = f"{root}/speeds", f"{root}/checkpoint"
        roads = common.road_links(spark, tables_dir)
        await_all([live.track_link_speeds(topic_stream(spark, source), roads, *table, AVAILABLE_NOW, state_partitions(spark))])

    over_topic(spark, tables_dir, f"{root}/landing", slices, run)
    return live.speed_table(f"{root}/speeds").read(spark)


def answer_from_ingested_stores(
    spark: SparkSession, tables_dir: str, start: str = common.DEFAULT_RANGE[0], end: str = common.DEFAULT_RANGE[1], work_dir: str | None = None
) -> DataFrame:
    """Ingest the topic one broker day at a time, then answer the range questions from the stores alone.

    Each day is one run of a scheduled job: it reads that day's records, appends them to the
    raw store and continues the running statistics of the day before.
    """
    root = common.work_dir(spark, "answer_from_ingested_stores", work_dir)
    messages = common.topic(spark, tables_dir)
    day = F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("long")
    first, last = messages.agg(F.min(day), F.max(day)).first()
    writer = ConsistentWriter(root)
    for k in range(first, last + 1) if first is not None else ():
        bounds = (F.timestamp_seconds(F.lit(86_400 * d)) for d in (k, k + 1))
        since, until = bounds
        writer(decoded_stream(messages.where((F.col("timestamp") >= since) & (F.col("timestamp") < until))), k)
    return range_report(open_output(spark, root, CHANGELOG), open_output(spark, root, RAW), start, end)


def _track_hourly_extremes(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    queries = []
    for name, schema, candidates in (
        ("link_stats_log", CHANGELOG_STORE_SCHEMA, extremes.changelog_candidates),
        ("raw_positions", RAW_STORE_SCHEMA, extremes.event_candidates),
    ):
        stored = stream_files(spark, table_path(tables_dir, name), schema, options={"maxFilesPerTrigger": str(FILES_PER_BATCH)})
        timed = stored.withColumn("event_time", parse_event_time(F.col("time")))
        queries.append(extremes.track_extremes(timed, candidates, f"{root}/{name}", f"{root}/checkpoint/{name}", AVAILABLE_NOW))
    await_all(queries)
    return extremes.read_extremes(spark, f"{root}/link_stats_log", f"{root}/raw_positions")


def hourly_extremes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each hour's best row for the three range questions, kept from both stores as they grow."""
    root = common.work_dir(spark, "hourly_extremes", work_dir)
    return _track_hourly_extremes(spark, tables_dir, root).select("question", "hour_start", "value", "link", "name", "time")


def range_report_from_extremes(
    spark: SparkSession, tables_dir: str, start: str = common.DEFAULT_RANGE[0], end: str = common.DEFAULT_RANGE[1], work_dir: str | None = None
) -> DataFrame:
    """The three range questions from the hourly extremes and the stored rows of the two cut hours."""
    root = common.work_dir(spark, "range_report_from_extremes", work_dir)
    table = _track_hourly_extremes(spark, tables_dir, root)
    return extremes.answer_range(table, common.changelog(spark, tables_dir), common.raw_store(spark, tables_dir), start, end)


def clean_positions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The topic as one row per vehicle observation on a known road link; unusable records are quarantined."""
    root = common.work_dir(spark, "clean_positions", work_dir)
    write_clean_positions(common.topic(spark, tables_dir), common.road_links(spark, tables_dir), root)
    found = spark.read.parquet(f"{root}/observations")
    return found.select("name", "event_time", "link", "origin", "destination", "position", "spacing", "speed", "partition", "offset")
