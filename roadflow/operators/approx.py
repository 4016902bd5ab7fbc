"""Sketch-based summaries: distinct counts and quantiles per group.

These use Spark's mergeable sketches (DataSketches HLL and the Greenwald-Khanna
quantile summary), which are built per task and merged, so a group of any size
costs a bounded amount of memory and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.timefmt import epoch_micros, parse_event_time


def approx_distinct_vehicles_per_link(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact events and an estimate of distinct vehicle names per link.

    Uses the DataSketches HLL sketch: it keeps exact hash coupons while a group
    is small and switches to registers as it grows (about 0.8% standard error
    at ``lg_config_k=14``), so small links are counted exactly and large ones
    cost a fixed few kilobytes per partial aggregate.  The sketch skips empty text,
    so every name gets a prefix.
    """
    return events.groupBy("link").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("n"), F.col("name")), lg_config_k)).cast("double").alias("vehicles_est"),
    )


def approx_speed_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per link: count of known speeds and approximate median and 90th percentile."""
    speed = F.col("speed").cast("double")
    q = F.percentile_approx(speed, [0.5, 0.9], accuracy)
    return (
        events.where(speed.isNotNull() & ~F.isnan(speed))
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("link", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_event_lag_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic partition: records with a valid time and lag quantiles.

    Lag is broker append time minus event time (read as UTC), in seconds.
    """
    df = decoded
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time(F.col("time")))
    lag = (F.unix_micros(F.col("timestamp")) - epoch_micros(F.col("event_time"))) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    # Rows without a valid time have a null lag, which both aggregates skip;
    # filtering after the aggregate keeps the decode from being repeated in a
    # pushed-down row filter.
    return (
        df.groupBy("partition")
        .agg(F.count(lag).alias("records"), q.alias("_q"))
        .where(F.col("records") > 0)
        .select("partition", "records", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p99_lag"))
    )
