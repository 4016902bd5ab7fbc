"""Column expressions used throughout roadflow.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and never calls
Python per row.
"""

from roadflow.functions.codec import (
    decode_event_columns,
    encode_event_json,
    json_value_type,
    payload_text,
)
from roadflow.functions.ordering import largest_first, smallest_first
from roadflow.functions.timefmt import (
    epoch_micros,
    format_event_time,
    offset_to_time_col,
    parse_event_time,
    parse_time_bound,
    utc_wall_time,
)

__all__ = [
    "decode_event_columns",
    "encode_event_json",
    "epoch_micros",
    "format_event_time",
    "json_value_type",
    "largest_first",
    "offset_to_time_col",
    "parse_event_time",
    "parse_time_bound",
    "payload_text",
    "smallest_first",
    "utc_wall_time",
]
