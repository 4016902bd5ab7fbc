"""Property tests: codec round trip and time-order agreement."""

from __future__ import annotations

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions import decode_event_columns, encode_event_json
from roadflow.operators.stats import link_stats
from roadflow.schemas import EVENT_FIELDS, EVENT_SCHEMA

f32 = st.floats(width=32, allow_nan=True, allow_infinity=True)
text = st.one_of(st.none(), st.text(max_size=12))
event = st.tuples(text, text, text, text, text, st.one_of(st.none(), f32), st.one_of(st.none(), f32), st.one_of(st.none(), f32))


@settings(max_examples=5, deadline=None)
@given(st.lists(event, min_size=1, max_size=25))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back = df.select(
        *[c.alias(n) for n, c in decode_event_columns(F.encode(encode_event_json(), "UTF-8")).items()]
    ).collect()
    got = sorted(back, key=lambda r: repr(tuple(r)))
    exp = sorted(df.collect(), key=lambda r: repr(tuple(r)))
    for g, e in zip(got, exp):
        for f in EVENT_FIELDS:
            x, y = g[f], e[f]
            if isinstance(y, float) and math.isnan(y):
                assert isinstance(x, float) and math.isnan(x)
            else:
                assert x == y, (f, x, y)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(1, 28), st.integers(0, 86399)), min_size=1, max_size=40))
def test_time_orders_agree_within_one_month(spark, rows):
    texts = [
        (link, f"{day:02d}/06/2024 {sec // 3600:02d}:{sec // 60 % 60:02d}:{sec % 60:02d}", 1.0) for link, day, sec in rows
    ]
    df = spark.createDataFrame(texts, "link string, time string, speed float")
    a = sorted(map(tuple, link_stats(df, "chronological").collect()), key=repr)
    b = sorted(map(tuple, link_stats(df, "lexical").collect()), key=repr)
    assert a == b


def test_float_bits_survive_round_trip(spark):
    values = [struct.unpack("f", struct.pack("f", v))[0] for v in (0.1, 1e-38, 3.4e38, -2.5, 1 / 3)]
    df = spark.createDataFrame([(v,) * 3 for v in values], "position float, spacing float, speed float")
    cols = {f: F.lit(None).cast("string") for f in ("name", "origin", "destination", "time", "link")}
    cols.update({f: F.col(f) for f in ("position", "spacing", "speed")})
    enc = df.select(F.encode(encode_event_json(cols), "UTF-8").alias("v"))
    back = enc.select(decode_event_columns(F.col("v"))["speed"].alias("s")).collect()
    assert sorted(r.s for r in back) == sorted(values)


@settings(max_examples=4, deadline=None)
@given(st.integers(1, 6), st.randoms(use_true_random=False))
def test_last_version_equals_totals_under_any_batching(spark, steps, rnd):
    import os

    from pyspark.sql import Window

    from roadflow.operators.stats import running_changelog
    from roadflow.plans import common

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = common.raw_store(spark, folder)
    seed = rnd.randint(0, 10**6)
    batched = raw.withColumn("step", (F.rand(seed) * steps).cast("long"))
    log = running_changelog(batched, "step", bucket_width=2)
    last = log.withColumn("_r", F.row_number().over(Window.partitionBy("link").orderBy(F.col("step").desc())))
    got = sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
         for r in last.where("_r = 1").select("link", "vcount", "vspeed", "time").collect()),
        key=repr,
    )
    exp = sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
         for r in link_stats(raw).collect()),
        key=repr,
    )
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[0] == e[0] and g[1] == e[1] and g[3] == e[3]
        assert g[2] == e[2] or (isinstance(g[2], float) and math.isclose(g[2], e[2], rel_tol=1e-9))
