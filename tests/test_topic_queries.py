"""Topic decoding jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from roadflow.plans import reports
from tests import topic_rules as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def topic_rows(folder):
    return ref.records(os.path.join(folder, "position_messages.parquet"))


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def test_decode_json_matches_rules(spark, folder, topic_rows):
    got = sorted(reports.decode_json(spark, folder).collect(), key=lambda r: (r.partition, r.offset, str(r.corrupt)))
    exp = []
    for rec in topic_rows:
        fields, corrupt = ref.decode(rec["value"])
        exp.append((rec["partition"], rec["offset"], fields, corrupt))
    exp.sort(key=lambda e: (e[0], e[1], str(e[3])))
    assert len(got) == len(exp)
    for g, (p, o, fields, corrupt) in zip(got, exp):
        assert (g.partition, g.offset) == (p, o)
        assert g.corrupt == corrupt, (p, o)
        for f in ref.TEXT + ref.FLOATS:
            assert _close(g[f], fields[f]), (p, o, f, g[f], fields[f])


def test_topic_link_stats_matches_rules(spark, folder, topic_rows):
    decoded = [ref.decode(r["value"])[0] for r in topic_rows]
    exp = {r[0]: r for r in ref.link_stats(decoded)}
    got = {r.link: r for r in reports.topic_link_stats(spark, folder).collect()}
    assert set(got) == set(exp)
    for link, g in got.items():
        e = exp[link]
        assert g.vcount == e[1]
        assert _close(g.vspeed, e[2]), (link, g.vspeed, e[2])
        assert g.time == e[3]


def test_replay_topic_keys_and_text(spark, folder, topic_rows):
    got = {(r.partition, r.offset): r for r in reports.replay_topic(spark, folder).collect()}
    for rec in topic_rows:
        g = got[(rec["partition"], rec["offset"])]
        v = rec["value"]
        assert g.text == (None if v is None else v.decode("utf-8", errors="replace"))
        obj = ref.strict_object(v)
        assert g["keys"] == (None if obj is None else sorted(k for k, _ in obj))


def test_decode_json_dynamic_matches_rules(spark, folder, topic_rows):
    got = sorted(
        (r.partition, r.offset, r.field, r.value_type, r.string_value)
        for r in reports.decode_json_dynamic(spark, folder).collect()
    )
    exp = []
    for rec in topic_rows:
        obj = ref.strict_object(rec["value"])
        for k, v in obj or []:
            t = ref.json_type(v)
            exp.append((rec["partition"], rec["offset"], k, t, v if t == "string" else None))
    assert got == sorted(exp)


def _reason(value):
    if value is None or len(value) == 0:
        return "empty"
    try:
        obj = __import__("json").loads(value.decode("utf-8"), object_pairs_hook=ref.JsonObject)
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, ref.JsonObject):
        return "not_json"
    d = dict(obj)
    if any(f not in d for f in ref.TEXT + ref.FLOATS):
        return "missing_field"
    for f in ref.FLOATS:
        if ref.json_type(d[f]) in ("string", "boolean", "object", "array"):
            return "bad_type"
    for f in ref.TEXT:
        if ref.json_type(d[f]) in ("object", "array"):
            return "bad_type"
    if ref.valid_time(d["time"]) is None:
        return "bad_time"
    return None


def test_quarantine_reasons(spark, folder, topic_rows):
    got = sorted(tuple(r) for r in reports.quarantine_bad_messages(spark, folder).collect())
    exp = sorted(
        (r["partition"], r["offset"], _reason(r["value"])) for r in topic_rows if _reason(r["value"]) is not None
    )
    assert got == exp


def test_late_messages_brute_force(spark, folder, topic_rows):
    by_part = defaultdict(dict)
    for rec in topic_rows:
        by_part[rec["partition"]][rec["offset"]] = ref.valid_time(ref.decode(rec["value"])[0]["time"])
    exp = []
    for p, recs in by_part.items():
        bound = None
        for off in sorted(recs):
            t = recs[off]
            if t is not None and bound is not None and bound > t:
                exp.append((p, off, t, int((bound - t).total_seconds())))
            if t is not None and (bound is None or t > bound):
                bound = t
    got = sorted(tuple(r) for r in reports.late_messages(spark, folder).collect())
    assert got == sorted(exp)


def test_lag_quantiles_within_rank_tolerance(spark, folder, topic_rows):
    import datetime as dt

    lags = defaultdict(list)
    for rec in topic_rows:
        t = ref.valid_time(ref.decode(rec["value"])[0]["time"])
        if t is None:
            continue
        ts = rec["timestamp"].replace(tzinfo=None)
        lags[rec["partition"]].append((ts - t) / dt.timedelta(seconds=1))
    got = {r.partition: r for r in reports.approx_event_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for p, values in lags.items():
        values.sort()
        n = len(values)
        assert got[p].records == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, got[p].p50_lag), (0.99, got[p].p99_lag)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-6)]
            assert any(abs(r - target) <= tol for r in ranks), (p, q, v)


def test_flatten_payload_matches_rules(spark, folder, topic_rows):
    got = sorted(reports.flatten_payload(spark, folder).collect(), key=lambda r: (r.partition, r.offset, repr(tuple(r))))
    exp = sorted(
        ((rec["partition"], rec["offset"], ref.decode(rec["value"])[0]) for rec in topic_rows),
        key=lambda e: (e[0], e[1]),
    )
    assert len(got) == len(exp)
    by_key = defaultdict(list)
    for p, o, fields in exp:
        by_key[(p, o)].append(fields)
    for g in got:
        candidates = by_key[(g.partition, g.offset)]
        assert any(all(_close(g[f], c[f]) for f in ref.TEXT + ref.FLOATS) for c in candidates), (g.partition, g.offset)
