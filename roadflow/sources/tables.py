"""Batch scans of the telemetry tables with declared schemas.

Every scan selects only declared columns, so Parquet column pruning and filter
pushdown reach the files.  A declared column that is missing, or whose stored
type cannot widen to the declared one, fails the scan before any task runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.timefmt import parse_event_time
from roadflow.schemas import (
    CHANGELOG_STORE_SCHEMA,
    EVENT_FIELDS,
    RAW_STORE_SCHEMA,
    ROAD_LINK_SCHEMA,
    STATS_FIELDS,
    TOPIC_SCHEMA,
    TRAJECTORY_SCHEMA,
)

# Stored type -> declared types it may be read as without loss.
_WIDENS = {
    T.IntegerType(): (T.LongType(),),
    T.ShortType(): (T.IntegerType(), T.LongType()),
    T.ByteType(): (T.ShortType(), T.IntegerType(), T.LongType()),
    T.FloatType(): (T.DoubleType(),),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.TimestampType) and isinstance(declared, T.TimestampType):
        return True
    return declared in _WIDENS.get(stored, ())


def read_declared(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` (or a connector source named by ``options``) and return
    exactly the declared columns with declared types."""
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))
    return df.select(
        *[
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def scan_trajectories(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Recorded trajectories: ``name, orig, dest, t, link, x, s, v`` as stored."""
    return read_declared(spark, path, TRAJECTORY_SCHEMA, fmt)


def scan_road_links(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The directed road network, one row per link."""
    return read_declared(spark, path, ROAD_LINK_SCHEMA, fmt)


def scan_topic(
    spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """A topic with the broker's record metadata, read as a batch.

    ``path`` is a landed topic.  With ``fmt='kafka'`` and the ``options`` of a broker (see
    ``topic.kafka_options``), the records from the earliest to the latest one are read.
    """
    return read_declared(spark, path, TOPIC_SCHEMA, fmt, options)


def scan_raw_store(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    keep_id: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The raw event store: eight event fields plus parsed ``event_time``.

    Storage ids are hidden unless ``keep_id``.  Invalid time text gives a null
    ``event_time``; the stored text is never changed.
    """
    df = read_declared(spark, path, RAW_STORE_SCHEMA, fmt, options)
    cols = (["_id"] if keep_id else []) + list(EVENT_FIELDS)
    return df.select(*cols, parse_event_time(F.col("time")).alias("event_time"))


def scan_stats_changelog(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    keep_id: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The statistics changelog: ``link, vcount, vspeed, time`` plus ``event_time``."""
    df = read_declared(spark, path, CHANGELOG_STORE_SCHEMA, fmt, options)
    cols = (["_id"] if keep_id else []) + list(STATS_FIELDS)
    return df.select(*cols, parse_event_time(F.col("time")).alias("event_time"))


RAW_COLLECTION = "raw"
CHANGELOG_COLLECTION = "changelog"


def scan_collection(
    spark: SparkSession,
    store: str | None,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    keep_id: bool = False,
) -> DataFrame:
    """Open one collection of a store (``'raw'`` or ``'changelog'``) for querying.

    For a Parquet store ``store`` is its folder and the collection is the
    sub-folder ``name``; for a connector (for example ``fmt='mongodb'``) the
    collection is passed to the connector as its ``collection`` option.  Parquet
    collections that the ingest job wrote have no storage ids; their stored
    ``event_time`` is used, so that range bounds reach the files, and ``event_date``,
    where present, is kept to prune folders.
    """
    opts = dict(options or {})
    path = None
    if fmt == "parquet":
        path = f"{store.rstrip('/')}/{name}"
    else:
        opts.setdefault("collection", name)
    fields = {RAW_COLLECTION: EVENT_FIELDS, CHANGELOG_COLLECTION: STATS_FIELDS}.get(name)
    if path and fields:
        stored = spark.read.options(**opts).parquet(path)
        if "_id" not in stored.columns and "event_time" in stored.columns:
            return stored.select(*fields, "event_time", *(c for c in ("event_date",) if c in stored.columns))
    if name == RAW_COLLECTION:
        return scan_raw_store(spark, path, fmt, keep_id, opts)
    if name == CHANGELOG_COLLECTION:
        return scan_stats_changelog(spark, path, fmt, keep_id, opts)
    raise ValueError(f"unknown collection {name!r}")
