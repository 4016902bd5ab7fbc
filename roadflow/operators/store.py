"""Maintenance and reporting over the raw store and the statistics changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.timefmt import epoch_micros, parse_event_time
from roadflow.operators.sequences import previous_row, running_totals
from roadflow.schemas import EVENT_FIELDS


def dedup_raw_store(raw: DataFrame) -> DataFrame:
    """Collapse repeated events into one row each with ``copies``.

    Two rows are the same event when all eight fields are equal (null equals
    null, NaN equals NaN).  A grouped count combines map-side, so even a group
    of copies holding much of the table shuffles one partial row per task.
    """
    return raw.groupBy(*EVENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def latest_link_snapshot(changelog: DataFrame) -> DataFrame:
    """Per link, the version with the latest valid time (then the largest count).

    ``max_by`` is a partial aggregate, so a hot link is reduced map-side.
    """
    df = changelog
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("time")))
    tie = [F.col("event_time"), F.col("vcount")] + ([F.col("_id")] if "_id" in df.columns else [])
    best = F.max_by(F.struct("vcount", "vspeed", "time"), F.struct(*tie))
    return (
        df.where(F.col("event_time").isNotNull())
        .groupBy("link")
        .agg(best.alias("_v"))
        .select("link", "_v.vcount", "_v.vspeed", "_v.time")
    )


def changelog_restarts(changelog: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Versions whose running count fell below the version just before them.

    Versions of a link are ordered by time, then count, then storage id.  The
    previous version is found per (link, time bucket) with a fix-up across
    bucket edges, so a hot link is spread over many tasks.
    """
    df = changelog
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("time")))
    df = df.where(F.col("event_time").isNotNull()).select("_id", "link", "time", "vcount", "event_time")
    seconds = epoch_micros(F.col("event_time")) / F.lit(1_000_000)
    df = df.withColumn("_bucket", F.floor(seconds / F.lit(bucket_seconds)))
    with_prev = previous_row(
        df,
        keys=["link"],
        order=["event_time", "vcount", "_id"],
        bucket="_bucket",
        values=["vcount"],
    )
    return with_prev.where(F.col("prev_vcount").isNotNull() & (F.col("vcount") < F.col("prev_vcount"))).select(
        "_id", "link", "time", "vcount", F.col("prev_vcount").alias("previous_vcount")
    )


def changelog_run_segments(changelog: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Split each link's changelog into ingest runs at count restarts.

    Versions with a valid time are deduplicated on their fields (a version
    stored twice counts once) and ordered per link by time, then count, speed
    and time text.  A version whose count fell below the previous version's
    opens a new run.  Per (link, run): ``run`` numbered from 1, the first and
    last version time, the number of versions and the last version's count
    and mean speed.  Previous versions and the running count of restarts are
    two-level scans over (link, hour) buckets, so a hot link is spread over
    many tasks; the per-run summary is a partial aggregate.
    """
    df = changelog
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("time")))
    df = (
        df.where(F.col("event_time").isNotNull())
        .select("link", "time", "vcount", "vspeed", "event_time")
        .dropDuplicates(["link", "time", "vcount", "vspeed"])
    )
    seconds = epoch_micros(F.col("event_time")) / F.lit(1_000_000)
    df = df.withColumn("_bucket", F.floor(seconds / F.lit(bucket_seconds))).withColumn(
        "_order", F.struct("event_time", "vcount", "vspeed", "time")
    )
    df = previous_row(df, ["link"], ["_order"], "_bucket", ["vcount"])
    fell = F.col("prev_exists") & (F.col("vcount") < F.col("prev_vcount"))
    df = df.withColumn("_restart", fell.cast("long"))
    df = running_totals(df, ["link"], "_order", "_bucket", sums=["_restart"])
    last = F.max_by(F.struct("vcount", "vspeed"), F.col("_order"))
    return (
        df.groupBy("link", (F.col("run__restart") + 1).alias("run"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count(F.lit(1)).alias("versions"),
            last.alias("_last"),
        )
        .select(
            "link", "run", "first_time", "last_time", "versions",
            F.col("_last.vcount").alias("final_vcount"), F.col("_last.vspeed").alias("final_vspeed"),
        )
    )


def daily_link_counts(events: DataFrame) -> DataFrame:
    """Events and distinct vehicles per link per calendar day of a valid time."""
    df = events
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("time")))
    return (
        df.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"), "link")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("name").alias("vehicles"))
    )


def link_speed_profile(events: DataFrame) -> DataFrame:
    """Rows and mean speed per link and hour of day of a valid time."""
    df = events
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("time")))
    return (
        df.where(F.col("event_time").isNotNull())
        .groupBy("link", F.hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.avg(F.col("speed").cast("double")).alias("mean_speed"))
    )
