"""Column expressions that find regular-expression matches with their places in a text.

Everything here is built from Spark's own functions.  Places count code points
from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths that are summed in one go; keeps long lists from costing their square.
BLOCK = 256


def _scan(lengths: Column, start: Column) -> Column:
    """Running totals of a short list of lengths, from ``start`` on."""
    first = F.struct(start.cast("int").alias("total"), F.array().cast("array<int>").alias("ends"))

    def step(acc: Column, n: Column) -> Column:
        total = (acc["total"] + n).cast("int")
        return F.struct(total.alias("total"), F.concat(acc["ends"], F.array(total)).alias("ends"))

    return F.aggregate(lengths, first, step, lambda acc: acc["ends"])


def running_totals(lengths: Column) -> Column:
    """Running totals of an array of integers; an empty array stays empty."""
    starts = F.sequence(F.lit(1), F.size(lengths), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: F.slice(lengths, i, F.lit(BLOCK)))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, n: a + n))
    before = F.concat(F.array(F.lit(0)), _scan(sums, F.lit(0)))
    totals = F.flatten(F.transform(blocks, lambda b, i: _scan(b, F.element_at(before, i + 1))))
    return F.when(F.size(lengths) > 0, totals).otherwise(F.array().cast("array<int>"))


def add_matches(df: DataFrame, text: str, name: str, pattern: str, group: int = 0, where: Column | None = None) -> DataFrame:
    """Add column ``name``: every match of ``pattern`` in column ``text``, leftmost first.

    It is an array of ``start``, ``end`` and ``value``; ``value`` is the text of
    ``group``.  ``where`` may rule out texts cheaply.  The columns are added one
    after another so that each pattern runs once over a text, and a second time
    only where it was found.
    """
    values, lengths, ends = (f"{name}_{x}" for x in ("values", "lengths", "ends"))
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    none = F.array().cast("array<string>")
    df = df.withColumn(values, found if where is None else F.when(where, found).otherwise(none))
    has = F.size(values) > 0
    between = F.transform(F.split(F.col(text), pattern, -1), lambda x: F.length(x))
    joined = F.zip_with(F.slice(between, F.lit(1), F.size(values)), F.transform(values, lambda x: F.length(x)), lambda a, b: a + b)
    df = df.withColumn(lengths, F.when(has, joined).otherwise(F.array().cast("array<int>")))
    df = df.withColumn(ends, running_totals(F.col(lengths)))
    shown = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(group)) if group else F.col(values)
    df = df.withColumn(f"{name}_shown", F.when(has, shown).otherwise(none))
    spans = F.transform(
        F.arrays_zip(F.col(ends).alias("e"), F.col(values).alias("v"), F.col(f"{name}_shown").alias("s")),
        lambda x: F.struct((x["e"] - F.length(x["v"])).alias("start"), x["e"].alias("end"), x["s"].alias("value")),
    )
    return df.withColumn(name, spans).drop(values, lengths, ends, f"{name}_shown")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
