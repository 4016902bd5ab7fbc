"""What closing a road link costs: the quickest way round it.

The ways round all links are searched together, each spreading from its link's start until
no path is left that could beat the one found.  Only the neighbourhood of a link is
searched, as wide as its detour is long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import ensure_rdd_checkpoint_dir


def detours(road_links: DataFrame) -> DataFrame:
    """``link, detour_seconds``: the quickest path between the link's ends without it.

    Other links between the same nodes may be used.  Links without a way round are left out.
    Links whose end no other link enters are told apart before the search, since it would go
    through all of the network for them.
    """
    ensure_rdd_checkpoint_dir(road_links.sparkSession)
    seconds = (F.col("length") / F.col("free_flow_speed")).cast("double")
    links = road_links.select("link", F.col("start_node").alias("src"), F.col("end_node").alias("dst"), seconds.alias("w"))
    # A quickest path never comes back to its start, so only its first link could be the closed one.
    steps = links.where("src <> dst").groupBy("src", "dst").agg(F.min("w").alias("w")).checkpoint()
    entered = links.groupBy("dst").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("dst")
    closed = links.join(entered, "dst").where("src <> dst").select(F.col("link").alias("closed"), "src", F.col("dst").alias("target"))
    first = closed.join(links, "src").where("link <> closed and dst <> src")
    found = first.groupBy("closed", "src", "target", F.col("dst").alias("node")).agg(F.min("w").alias("cost")).withColumn("new", F.lit(True)).checkpoint()
    arrived = F.min(F.when(F.col("node") == F.col("target"), F.col("cost"))).over(Window.partitionBy("closed"))
    while True:
        open_ends = found.withColumn("best", arrived).where("new and node <> target and (best is null or cost < best)")
        further = open_ends.select("closed", F.col("src").alias("home"), "target", F.col("node").alias("src"), "cost", "best").join(steps, "src")
        reached = F.col("cost") + F.col("w")
        further = further.where((F.col("dst") != F.col("home")) & (F.col("best").isNull() | (reached < F.col("best"))))
        further = further.select("closed", F.col("home").alias("src"), "target", F.col("dst").alias("node"), reached.alias("cost"), F.lit(True).alias("new"))
        if further.isEmpty():
            break
        # Of equal costs, the known one wins, so that nothing is searched twice.
        both = found.withColumn("new", F.lit(False)).union(further)
        best = F.min(F.struct("cost", "new")).alias("b")
        found = both.groupBy("closed", "src", "target", "node").agg(best).select("closed", "src", "target", "node", "b.*").checkpoint()
    return found.where("node = target").select(F.col("closed").alias("link"), F.col("cost").alias("detour_seconds"))


def link_closure_impact(road_links: DataFrame, traj: DataFrame) -> DataFrame:
    """For each road link, the quickest path between its ends with and without it, and the trips that used it.

    A link from a node to itself costs nothing to go without.
    """
    own = F.when(F.col("start_node") == F.col("end_node"), 0.0).otherwise((F.col("length") / F.col("free_flow_speed")).cast("double"))
    used = traj.join(road_links.select("link"), "link", "left_semi").groupBy("link").agg(F.count_distinct("name").alias("trips"))
    found = road_links.select("link", own.alias("own"), (F.col("start_node") == F.col("end_node")).alias("loop"))
    found = found.join(detours(road_links), "link", "left").join(used, "link", "left")
    detour = F.when(F.col("loop"), 0.0).otherwise(F.col("detour_seconds"))
    return found.select("link", F.least("own", detour).alias("open_seconds"), detour.alias("detour_seconds"), F.coalesce("trips", F.lit(0).cast("long")).alias("trips"))
