"""JSON codec of position events.

Decoding follows one fixed schema: five text fields and three 32-bit floats.
Missing fields are null and extra fields are ignored; a non-string scalar in a
text field keeps its JSON text, as written; a string, boolean, object or array in a float
field is null (a bare ``NaN`` token is NaN).  Payloads that are empty, null,
not valid UTF-8 or not a JSON object give all fields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.schemas import EVENT_FIELDS, EVENT_FLOAT_FIELDS, EVENT_SCHEMA, EVENT_TEXT_FIELDS

_CORRUPT = "_corrupt_record"
# Payloads are parsed as the one member of an object, which leaves no room for text after them.
_DECODE_SCHEMA = T.StructType([T.StructField("v", EVENT_SCHEMA), T.StructField(_CORRUPT, T.StringType())])
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
# One object without inner braces, as nearly all payloads are.
_FLAT_OBJECT = r"\A\s*\{[^{}]*+\}\s*\z"
# A number in a text field.  Quotes inside JSON strings are escaped, so this never matches there.
_NUMBER_AS_TEXT = r'("(?:' + "|".join(EVENT_TEXT_FIELDS) + r')"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'


def payload_text(value: Column) -> Column:
    """Payload bytes as text, exactly as sent (invalid UTF-8 bytes kept)."""
    return value.cast("string")


def blank_special_numbers(text: Column) -> Column:
    """JSON text with bare ``NaN`` and infinities replaced by null, for the strict parser."""
    return F.regexp_replace(text, r"([:\[,]\s*)(-?Infinity|NaN)(?=\s*[,}\]])", "$1null")


def parse_one_json(text: Column) -> Column:
    """The variant of ``text`` if it is exactly one strict JSON value, else null.

    The parser stops after the first value, so the text is parsed inside an array
    and inside an object: whatever follows the value breaks one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def json_value_type(v: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _quoted_in(text: Column, field: str) -> Column:
    """True when ``field`` of a JSON object holds a string; other fields may hold a bare ``NaN``."""
    member = F.try_variant_get(F.try_parse_json(blank_special_numbers(text)), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))


def decode_event_columns(value: Column, with_corrupt: bool = False) -> dict[str, Column]:
    """Decode payload bytes into the eight event fields (and ``corrupt``).

    Returns a mapping of output name to column.  The JSON is parsed once by
    ``from_json`` and every field reads from that one parse.
    Only payloads whose float field came out NaN or infinite are parsed a second
    time, to tell a bare ``NaN`` token (kept) from the string ``"NaN"`` (null).
    """
    text = payload_text(value)
    utf8 = F.is_valid_utf8(text)
    alone = text.rlike(_FLAT_OBJECT) | parse_one_json(blank_special_numbers(text)).isNotNull()
    # One parse per payload, shared by every field through common subexpression elimination.
    # Numbers in text fields are put in quotes first, or the parser would write 12.50 as 12.5.
    quoted_numbers = F.regexp_replace(text, _NUMBER_AS_TEXT, '$1"$2"')
    record = F.from_json(F.when(utf8 & alone, F.concat(F.lit('{"v":'), quoted_numbers, F.lit("}"))), _DECODE_SCHEMA, _DECODE_OPTIONS)
    parsed = record["v"]
    out: dict[str, Column] = {f: parsed[f] for f in EVENT_TEXT_FIELDS}
    quoted_special = []
    for f in EVENT_FLOAT_FIELDS:
        raw = parsed[f]
        special = F.isnan(raw) | (F.abs(raw) == F.lit(float("inf")))
        quoted = special & _quoted_in(text, f)
        quoted_special.append(quoted)
        out[f] = F.when(quoted, F.lit(None).cast("float")).otherwise(raw)
    if with_corrupt:
        non_empty = value.isNotNull() & (F.octet_length(value) > 0)
        bad = ~utf8 | parsed.isNull() | record[_CORRUPT].isNotNull()
        for q in quoted_special:
            bad = bad | q
        out["corrupt"] = non_empty & F.coalesce(bad, F.lit(True))
    return out


def encode_event_json(fields: dict[str, Column] | None = None) -> Column:
    """The eight event fields as one JSON object text, nulls kept as JSON null.

    Floats are written so they read back as the same 32-bit value; NaN and
    infinities are written as bare ``NaN`` / ``Infinity`` tokens, which the
    decoder accepts as numbers.
    """
    cols = fields or {f: F.col(f) for f in EVENT_FIELDS}
    body = F.struct(*[cols[f].alias(f) for f in EVENT_FIELDS])
    text = F.to_json(body, {"ignoreNullFields": "false"})
    special = F.lit(False)
    for f in EVENT_FLOAT_FIELDS:
        special = special | F.isnan(cols[f]) | (F.abs(cols[f]) == F.lit(float("inf")))
    unquoted = F.regexp_replace(
        text, r'"(position|spacing|speed)":"(NaN|Infinity|-Infinity)"', r'"$1":$2'
    )
    return F.when(F.coalesce(special, F.lit(False)), unquoted).otherwise(text)
