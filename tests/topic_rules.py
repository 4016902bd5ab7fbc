"""Plain-Python statements of the topic decoding rules, used as test oracles.

They read the landed topic with pyarrow and apply the rules record by record,
which is only sensible for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pyarrow.parquet as pq

TEXT = ("name", "origin", "destination", "time", "link")
FLOATS = ("position", "spacing", "speed")
TIME_RE = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def valid_time(text):
    if not isinstance(text, str) or not TIME_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def records(path):
    return pq.read_table(path).to_pylist()


def decode(value):
    """(fields dict, corrupt) for one payload, by the decoding rules."""
    empty = {f: None for f in TEXT + FLOATS}
    if value is None or len(value) == 0:
        return empty, False
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return empty, True
    if not isinstance(obj, dict):
        return empty, True
    out, corrupt = {}, False
    for f in TEXT:
        v = obj.get(f)
        if v is None or isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":")) if not isinstance(v, bool) else ("true" if v else "false")
    for f in FLOATS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, bool) or isinstance(v, (str, dict, list)):
            out[f] = None
            corrupt = True
        else:
            out[f] = float(np.float32(v))
    return out, corrupt


class JsonObject(list):
    """Key/value pairs of a JSON object, in written order."""


def strict_object(value):
    """The payload as a strict-JSON object (bad bytes replaced), or None."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")

    def reject(_c):
        raise ValueError("non-standard number")

    try:
        obj = json.loads(text, parse_constant=reject, object_pairs_hook=JsonObject)
    except ValueError:
        return None
    return obj if isinstance(obj, JsonObject) else None


def json_type(v):
    if isinstance(v, JsonObject):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def link_stats(rows):
    """Per-link count, mean known speed (NaN-sticky) and latest valid time."""
    acc = {}
    for fields in rows:
        a = acc.setdefault(fields["link"], [0, 0.0, 0, None])
        a[0] += 1
        if fields["speed"] is not None:
            a[1] += fields["speed"]
            a[2] += 1
        t = valid_time(fields["time"])
        if t is not None and (a[3] is None or t > a[3]):
            a[3] = t
    out = []
    for link, (n, total, known, latest) in acc.items():
        mean = total / known if known else None
        out.append((link, n, mean, latest.strftime("%d/%m/%Y %H:%M:%S") if latest else None))
    return out


def isclose_rows(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
