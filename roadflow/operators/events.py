"""Operators over topic records and stored events: decode, encode, inspect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.codec import (
    blank_special_numbers,
    decode_event_columns,
    encode_event_json,
    json_value_type,
    parse_one_json,
    payload_text,
)
from roadflow.functions.timefmt import format_event_time, parse_event_time, utc_wall_time
from roadflow.schemas import EVENT_FIELDS, EVENT_FLOAT_FIELDS, EVENT_TEXT_FIELDS


def flatten_payload(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode each record and lift the eight event fields to columns, plus ``keep``."""
    cols = decode_event_columns(F.col("value"))
    return messages.select(*[cols[f].alias(f) for f in EVENT_FIELDS], *keep)


def decode_json(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode each record and flag malformed payloads in ``corrupt``.

    A payload is corrupt when it is non-empty and is not one JSON object in
    valid UTF-8, or puts a string, boolean, object or array in a float field.
    Missing and extra fields, and JSON nulls, are not corrupt.
    """
    cols = decode_event_columns(F.col("value"), with_corrupt=True)
    return messages.select(*[cols[f].alias(f) for f in EVENT_FIELDS], *keep, cols["corrupt"].alias("corrupt"))


def decode_events(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decoded events with the parsed ``event_time``, as the stores hold them."""
    return flatten_payload(messages, keep).withColumn("event_time", parse_event_time(F.col("time")))


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, out of a one-row generator.

    A filter on costly columns, such as decoded ones, can't move below it and repeat the work.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def encode_json(events: DataFrame, keep=("_id",)) -> DataFrame:
    """Each event's eight fields as one JSON object text in ``payload``."""
    return events.select(*keep, encode_event_json().alias("payload"))


def to_messages(events: DataFrame, keep=()) -> DataFrame:
    """Events as topic message values: UTF-8 JSON bytes in ``value``."""
    return events.select(*keep, F.encode(encode_event_json(), "UTF-8").alias("value"))


def strict_json(messages: DataFrame) -> DataFrame:
    """Adds ``_text`` (payload as UTF-8, bad bytes replaced) and its strict parse ``_json``."""
    text = F.make_valid_utf8(payload_text(F.col("value")))
    return messages.withColumn("_text", text).withColumn("_json", parse_one_json(F.col("_text")))


def replay_topic(messages: DataFrame) -> DataFrame:
    """Records with metadata, payload text and the sorted top-level field names.

    ``keys`` is null unless the text is exactly one JSON object under strict
    JSON (a bare ``NaN``, truncated text, arrays and scalars give null).
    """
    parsed = strict_json(messages)
    is_object = F.schema_of_variant(F.col("_json")).startswith("OBJECT")
    keys = F.when(is_object, F.sort_array(F.json_object_keys(F.col("_text"))))
    return parsed.select("partition", "offset", "timestamp", F.col("_text").alias("text"), keys.alias("keys"))


def decode_json_dynamic(messages: DataFrame) -> DataFrame:
    """One row per record and top-level field of a valid JSON object payload.

    Fields keep their names as written, with the JSON type of the value and the
    value itself when it is a string.  Invalid, empty, null and non-object
    payloads give no rows.
    """
    parsed = strict_json(messages).where(F.schema_of_variant(F.col("_json")).startswith("OBJECT"))
    spark = messages.sparkSession
    exploded = spark.sql(
        "SELECT m.partition, m.offset, e.key AS field, e.value AS v "
        "FROM {m} AS m, LATERAL variant_explode(m._json) AS e",
        m=parsed.select("partition", "offset", "_json"),
    )
    kind = json_value_type(F.col("v"))
    return exploded.select(
        "partition",
        "offset",
        "field",
        kind.alias("value_type"),
        F.when(kind == "string", F.variant_get(F.col("v"), "$", "string")).alias("string_value"),
    )


def format_time(messages: DataFrame) -> DataFrame:
    """Broker timestamps rendered as UTC wall time text, whole seconds."""
    return messages.select("partition", "offset", format_event_time(utc_wall_time(F.col("timestamp"))).alias("time_text"))


def parse_time(events: DataFrame, keep=("_id",)) -> DataFrame:
    """``time`` as stored beside ``event_time``, its strict day-first reading."""
    return events.select(*keep, "time", parse_event_time(F.col("time")).alias("event_time"))


QUARANTINE_REASONS = ("empty", "not_json", "missing_field", "bad_type", "bad_time")


def quarantine_reason(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: why a record fails validation, or null when it passes.

    Checked in order: empty payload; not one JSON object (bare ``NaN`` counts as
    a number, invalid UTF-8 fails); a missing field; a float field holding a
    string, boolean, object or array, or a text field holding an object or
    array; a time that is null or not exactly valid.

    The payload is parsed once into a variant; the JSON type of each event
    field is read from it once, and the checks compare those type names.
    """
    text = payload_text(F.col("value"))
    # Bare NaN/Infinity tokens are legal numbers here; blank them out so the
    # strict parser can still report the other fields' types.
    blanked = blank_special_numbers(text)
    parsed = messages.withColumn("_strict", F.when(F.is_valid_utf8(text), parse_one_json(text)))
    parsed = parsed.withColumn(
        "_doc",
        F.when(F.col("_strict").isNotNull(), F.col("_strict")).when(
            F.is_valid_utf8(text), parse_one_json(blanked)
        ),
    ).drop("_strict")
    # The type names come out of a one-row generator: a filter on ``reason``
    # cannot be pushed below it, so the parse above is never inlined into
    # (and repeated by) the filter condition.
    kinds = F.struct(
        F.schema_of_variant(F.col("_doc")).alias("_kind"),
        F.try_variant_get(F.col("_doc"), "$.time", "string").alias("_time"),
        *[
            F.schema_of_variant(F.try_variant_get(F.col("_doc"), f"$.{f}", "variant")).alias(f"_k_{f}")
            for f in EVENT_FIELDS
        ],
    )
    typed = parsed.select(*messages.columns, F.inline(F.array(kinds)))

    def is_kind(f: str, *kinds: str):
        k = F.col(f"_k_{f}")
        cond = F.lit(False)
        for kind in kinds:
            cond = cond | (k.startswith(kind) if kind in ("OBJECT", "ARRAY") else (k == kind))
        return F.coalesce(cond, F.lit(False))

    empty = F.col("value").isNull() | (F.octet_length(F.col("value")) == 0)
    not_object = ~F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    for f in EVENT_FIELDS:
        missing = missing | F.col(f"_k_{f}").isNull()
    bad_type = F.lit(False)
    for f in EVENT_FLOAT_FIELDS:
        bad_type = bad_type | is_kind(f, "STRING", "BOOLEAN", "OBJECT", "ARRAY")
    for f in EVENT_TEXT_FIELDS:
        bad_type = bad_type | is_kind(f, "OBJECT", "ARRAY")
    bad_time = parse_event_time(F.col("_time")).isNull()
    reason = (
        F.when(empty, F.lit("empty"))
        .when(not_object, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(bad_time, F.lit("bad_time"))
    )
    helpers = ["_kind", "_time"] + [f"_k_{f}" for f in EVENT_FIELDS]
    return typed.withColumn("reason", reason).drop(*helpers)


def split_bad_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing records unchanged, failing records with ``reason``)."""
    checked = quarantine_reason(messages)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad
