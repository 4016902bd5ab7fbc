"""Schemas and fixed values of the telemetry domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Link values that mark a vehicle that is not moving on the network:
# waiting before entering, arrived, or gave up.  Matched exactly.
STOPPED_MARKERS = ("waiting_at_origin_node", "trip_end", "trip_aborted")

# Wire format of event time text: zero-padded, day-first, 24-hour, no zone.
TIME_PATTERN = "dd/MM/yyyy HH:mm:ss"
# To be matched against the whole text.
TIME_REGEX = r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Seconds between two published ticks of the replay.
DEFAULT_INTERVAL = 5

DEFAULT_TOPIC = "vehicle_positions"

TRAJECTORY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# The decoded position event: five text fields and three 32-bit floats.
EVENT_TEXT_FIELDS = ("name", "origin", "destination", "time", "link")
EVENT_FLOAT_FIELDS = ("position", "spacing", "speed")
EVENT_FIELDS = EVENT_TEXT_FIELDS + EVENT_FLOAT_FIELDS

EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVENT_TEXT_FIELDS]
    + [T.StructField(f, T.FloatType()) for f in EVENT_FLOAT_FIELDS]
)

RAW_STORE_SCHEMA = T.StructType([T.StructField("_id", T.StringType())] + EVENT_SCHEMA.fields)

STATS_FIELDS = ("link", "vcount", "vspeed", "time")
STATS_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
        T.StructField("time", T.StringType()),
    ]
)
CHANGELOG_STORE_SCHEMA = T.StructType([T.StructField("_id", T.StringType())] + STATS_SCHEMA.fields)

# A topic as landed from the broker, with the broker's record metadata.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ROAD_LINK_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("start_node", T.StringType()),
        T.StructField("end_node", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("jam_density", T.DoubleType()),
        T.StructField("number_of_lanes", T.IntegerType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)
