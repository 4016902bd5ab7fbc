"""Order-dependent operators that stay parallel when one key is hot.

A window partitioned by a key sends all of that key's rows to one task.  When a
key can hold a large share of the data (a busy link, a topic partition, a long
trip) that task becomes the whole job.  The helpers here split each key into
ordered buckets, work inside (key, bucket) groups, and repair the bucket edges
with a small per-bucket summary, so no task ever holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.timefmt import parse_event_time
from roadflow.schemas import STOPPED_MARKERS


def _group_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for nullable keys, as plain columns.

    A null key is still a group of its own.  Each nullable key becomes two
    columns, the value with nulls replaced by a default of its type and a null
    flag, so windows, aggregates and the edge join all partition on the same
    plain columns: the join then reuses the window's partitioning instead of
    shuffling the full-size side again on the expressions of a null-safe join.
    """
    out = []
    for i, k in enumerate(keys):
        field = df.schema[k]
        if not field.nullable:
            out.append(k)
            continue
        default = F.lit("") if isinstance(field.dataType, T.StringType) else F.lit(0).cast(field.dataType)
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), default)).withColumn(f"_kn{i}", F.col(k).isNull())
        out += [f"_kv{i}", f"_kn{i}"]
    return df, out


def _keep_columns(out: DataFrame, original: list[str], stand_ins: list[str]) -> DataFrame:
    """The input's columns in their order, then the new ones; stand-in keys dropped."""
    added = [c for c in out.columns if c not in original and c not in stand_ins]
    return out.select(*original, *added)


def neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: str,
    prev_values: list[str] = (),
    next_values: list[str] = (),
) -> DataFrame:
    """Adds ``prev_<v>`` / ``prev_exists`` and ``next_<v>`` / ``next_exists``.

    The row before and the row after, per key along ``order``, in one pass:
    ``lag``/``lead`` inside each (key, bucket) group, and for rows at a bucket
    edge the last row of the previous non-empty bucket or the first row of the
    next one, taken from a one-row-per-bucket summary.  ``order`` must be a
    total order within each key and ``bucket`` must never decrease along it.
    """
    prev_values, next_values = list(prev_values), list(next_values)
    original = list(df.columns)
    df, keys = _group_keys(df, list(keys))
    inner = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).asc() for c in order])
    local_cols = []
    if prev_values:
        local_cols.append(F.lag(F.struct(*prev_values)).over(inner).alias("_local_prev"))
    if next_values:
        local_cols.append(F.lead(F.struct(*next_values)).over(inner).alias("_local_next"))
    local = df.select("*", *local_cols)
    edge_aggs = []
    if prev_values:
        edge_aggs.append(F.max_by(F.struct(*prev_values), F.struct(*order)).alias("_last"))
    if next_values:
        edge_aggs.append(F.min_by(F.struct(*next_values), F.struct(*order)).alias("_first"))
    across = Window.partitionBy(*keys).orderBy(F.col(bucket).asc())
    adjacent = []
    if prev_values:
        adjacent.append(F.lag("_last").over(across).alias("_adj_prev"))
    if next_values:
        adjacent.append(F.lead("_first").over(across).alias("_adj_next"))
    edges = df.groupBy(*keys, bucket).agg(*edge_aggs).select(*keys, bucket, *adjacent)
    out = local.join(edges, list(keys) + [bucket], "left")
    for side, values in (("prev", prev_values), ("next", next_values)):
        if not values:
            continue
        picked = F.when(F.col(f"_local_{side}").isNotNull(), F.col(f"_local_{side}")).otherwise(
            F.col(f"_adj_{side}")
        )
        out = out.withColumn(f"_{side}", picked).withColumn(f"{side}_exists", F.col(f"_{side}").isNotNull())
        for v in values:
            out = out.withColumn(f"{side}_{v}", F.col(f"_{side}")[v])
        out = out.drop(f"_local_{side}", f"_adj_{side}", f"_{side}")
    return _keep_columns(out, original, keys)


def previous_row(
    df: DataFrame, keys: list[str], order: list[str], bucket: str, values: list[str]
) -> DataFrame:
    """Adds ``prev_<v>`` for each value column and ``prev_exists`` (see ``neighbours``)."""
    return neighbours(df, keys, order, bucket, prev_values=values)


def next_row(
    df: DataFrame, keys: list[str], order: list[str], bucket: str, values: list[str]
) -> DataFrame:
    """Adds ``next_<v>`` for each value column and ``next_exists`` (see ``neighbours``)."""
    return neighbours(df, keys, order, bucket, next_values=values)


def late_messages(decoded: DataFrame, chunk_offsets: int = 1_000_000) -> DataFrame:
    """Records whose valid event time is older than one seen at a smaller offset.

    Within a topic partition, the bound is the latest valid time at any smaller
    offset; ``lateness_seconds`` is that bound minus the record's own time.
    This is a prefix maximum, computed in two levels: offsets are cut into
    chunks of ``chunk_offsets`` (so a chunk holds at most that many records),
    each chunk keeps a running maximum, and a per-chunk table (one row per
    chunk) carries the maximum of all earlier chunks.  Copies of a record
    (same partition and offset) count once.
    """
    df = decoded
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("time")))
    # Copies collapse in a map-side partial aggregate before any shuffle, so
    # even a record delivered very many times costs one row per task.
    recs = (
        df.select("partition", "offset", "event_time")
        .dropDuplicates(["partition", "offset"])
        .withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk_offsets)))
    )
    before = Window.partitionBy("partition", "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = recs.withColumn("_local_max", F.max("event_time").over(before))
    chunks = recs.groupBy("partition", "_chunk").agg(F.max("event_time").alias("_chunk_max"))
    earlier = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("partition", "_chunk", F.max("_chunk_max").over(earlier).alias("_prior_max"))
    bound = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    return (
        local.join(chunks, ["partition", "_chunk"], "left")
        .withColumn("_bound", bound)
        .where(F.col("event_time").isNotNull() & (F.col("_bound") > F.col("event_time")))
        .select(
            "partition",
            "offset",
            "event_time",
            F.timestamp_diff("SECOND", F.col("event_time"), F.col("_bound")).alias("lateness_seconds"),
        )
    )


def link_traversals(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """Complete link traversals: ``name, link, entry_t, exit_t``.

    Per vehicle, rows with a null link are dropped and copies collapsed.  A
    traversal is a maximal run of consecutive rows on one road link; it enters
    at the run's first ``t`` and exits at the ``t`` of the vehicle's next row
    (any link or marker), which is where the next run starts.  Runs with no
    next row are incomplete and left out.  A simulated day has 86,400 seconds,
    so a vehicle without copies never has more rows, and both windows share one
    shuffle on ``name``.
    """
    along = Window.partitionBy("name").orderBy("t")
    rows = traj.where(F.col("link").isNotNull()).select("name", "t", "link").dropDuplicates(["name", "t"])
    before = rows.withColumn("_before", F.lag("link").over(along))
    runs = before.where(F.col("_before").isNull() | (F.col("_before") != F.col("link")))
    exits = runs.select("name", "link", F.col("t").alias("entry_t"), F.lead("t").over(along).alias("exit_t"))
    return exits.where(F.col("exit_t").isNotNull() & ~F.col("link").isin(list(stopped)))


def link_traversal_times(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """Per link: complete traversals and their mean duration in seconds."""
    return (
        link_traversals(traj, stopped)
        .groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("traversals"),
            F.avg((F.col("exit_t") - F.col("entry_t")).cast("double")).alias("mean_seconds"),
        )
    )


def _null_aware_add(a, b):
    return F.coalesce(a + b, a, b)


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    bucket: str,
    sums: list[str] = (),
    maxes: list[str] = (),
) -> DataFrame:
    """Adds ``run_<c>``: the running sum or maximum of ``c`` per key along ``order``.

    Two-level scan: running values inside each (key, bucket) group, plus the
    totals of all earlier buckets of the key from a one-row-per-bucket table.
    Sums ignore nulls unless every value so far is null, and a NaN stays NaN.
    ``order`` must be unique within a key and ``bucket`` must not decrease
    along it.
    """
    original = list(df.columns)
    df, keys = _group_keys(df, list(keys))
    inner = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select(
        "*",
        *[F.sum(c).over(inner).alias(f"_loc_{c}") for c in sums],
        *[F.max(c).over(inner).alias(f"_loc_{c}") for c in maxes],
    )
    per_bucket = df.groupBy(*keys, bucket).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums], *[F.max(c).alias(f"_tot_{c}") for c in maxes]
    )
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(
        *keys,
        bucket,
        *[F.sum(f"_tot_{c}").over(earlier).alias(f"_pri_{c}") for c in sums],
        *[F.max(f"_tot_{c}").over(earlier).alias(f"_pri_{c}") for c in maxes],
    )
    out = local.join(prior, list(keys) + [bucket], "left")
    for c in sums:
        out = out.withColumn(f"run_{c}", _null_aware_add(F.col(f"_loc_{c}"), F.col(f"_pri_{c}")))
    for c in maxes:
        out = out.withColumn(f"run_{c}", F.greatest(F.col(f"_loc_{c}"), F.col(f"_pri_{c}")))
    helpers = [f"_loc_{c}" for c in list(sums) + list(maxes)] + [f"_pri_{c}" for c in list(sums) + list(maxes)]
    return _keep_columns(out.drop(*helpers), original, keys)
