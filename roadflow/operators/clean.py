"""Clean position events: one row per observation on a known road link, the rest set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.timefmt import parse_event_time
from roadflow.operators.events import computed_once, decode_json
from roadflow.schemas import EVENT_TEXT_FIELDS

RECORD = ("topic", "partition", "offset", "timestamp", "value")


def lower_ascii(text: Column) -> Column:
    """A to Z made small, all other letters left alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def link_names(road_links: DataFrame) -> DataFrame:
    """Every way to name a link, ``written``, with the link it means: its exact name, or its small letters if no other link shares them."""
    small = road_links.groupBy(lower_ascii(F.col("link")).alias("small")).agg(F.min("link").alias("only"), F.count(F.lit(1)).alias("n"))
    return small.where("n = 1").select("small", "only")


def checked_records(messages: DataFrame, road_links: DataFrame) -> DataFrame:
    """Decoded topic records with trimmed texts and ``reason``: why a record can't be used, or null.

    A sound record is exactly one valid JSON object with a name, a valid time and a road
    link, named exactly or as the only one that equals it but for the case of A to Z.
    """
    decoded = decode_json(messages, keep=RECORD)
    trimmed = decoded.withColumns({f: F.trim(F.col(f)) for f in EVENT_TEXT_FIELDS})
    rows = computed_once(trimmed.withColumn("event_time", parse_event_time(F.col("time"))).withColumn("small", lower_ascii(F.col("link"))))
    exact = road_links.select(F.col("link").alias("exact"))
    named = rows.join(exact, F.col("link") == F.col("exact"), "left").join(link_names(road_links), "small", "left")
    road = F.coalesce("exact", "only")
    reason = (
        F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
        .when(F.col("corrupt"), "corrupt")
        .when(F.coalesce(F.col("name"), F.lit("")) == "", "no_name")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(road.isNull(), "unknown_link")
    )
    return named.withColumn("reason", reason).withColumn("link", F.coalesce(road, "link")).drop("small", "exact", "only", "corrupt", "time")


def observations(sound: DataFrame) -> DataFrame:
    """One row per vehicle and time: the record that the broker got first."""
    first = ("timestamp", "topic", "partition", "offset")
    fields = ("link", "origin", "destination", "position", "spacing", "speed", "partition", "offset")
    best = F.min_by(F.struct(*fields), F.struct(*first)).alias("r")
    return sound.groupBy("name", "event_time").agg(best).select("name", "event_time", "r.*")


def write_clean_positions(messages: DataFrame, road_links: DataFrame, store: str) -> None:
    """Write ``store/records``, partitioned by ``reason``, and ``store/observations``.

    Records are decoded once.  Unsound ones keep their raw value under their reason, which
    makes their folders the quarantine store; sound ones are under ``reason=sound``.
    """
    checked = checked_records(messages, road_links)
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    kept = [c for c in checked.columns if c not in ("value", "reason")]
    records = checked.select(*kept, raw, F.coalesce("reason", F.lit("sound")).alias("reason"))
    records.write.partitionBy("reason").parquet(f"{store}/records")
    stored = messages.sparkSession.read.schema(records.schema).parquet(f"{store}/records")
    observations(stored.where(F.col("reason") == "sound")).write.parquet(f"{store}/observations")


def quarantined(records: DataFrame) -> DataFrame:
    """Unsound records with their raw value and reason, from the table ``records``."""
    return records.where(F.col("reason") != "sound").select(*RECORD, "reason")
