"""Shortest paths over the directed road network, as iterated Spark joins.

All-pairs distances grow by relaxing only the pairs that improved in the last
round (semi-naive Bellman-Ford): each round joins the improved pairs with the
edge list on the middle node and keeps the cheapest candidate per pair.  The
work per round is the frontier times the out-degree, not the square of the
network, and it stops when a round improves nothing.  Each round's result is
checkpointed to the shared checkpoint folder, so lineage stays short and a lost
executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_rdd_checkpoint_dir


def all_pairs_shortest(
    edges: DataFrame, max_rounds: int | None = None, hops_per_round: int = 1
) -> DataFrame:
    """``from_node, to_node, cost``: cheapest path cost for every connected pair.

    ``edges`` has ``src, dst, cost`` with non-negative costs.  Pairs of a node
    with itself are left out.  Each round is one checkpointed job: candidates
    from the last round's improved pairs are merged into the distance table
    with a full outer join that also marks which pairs improved.

    With ``hops_per_round = h > 1`` the relaxation uses, as its edges, the
    cheapest paths of at most ``h`` links (found by ``h - 1`` rounds of the
    same loop), so each round extends paths by up to ``h`` links and the
    number of rounds drops to about ``h - 1`` plus the diameter over ``h``.
    Every such edge is a real path cost, so the result is unchanged.
    """
    spark = edges.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    if hops_per_round > 1:
        short = all_pairs_shortest(edges, max_rounds=hops_per_round - 1)
        edges = short.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"), "cost")
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("cost").alias("w"))
    ).checkpoint()
    dist = e.select(F.col("src").alias("from_node"), F.col("dst").alias("to_node"), F.col("w").alias("cost"))
    frontier = dist
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        cand = (
            frontier.join(e, frontier["to_node"] == e["src"])
            .select("from_node", F.col("dst").alias("to_node"), (F.col("cost") + F.col("w")).alias("cost"))
            .where(F.col("from_node") != F.col("to_node"))
            .groupBy("from_node", "to_node")
            .agg(F.min("cost").alias("_cand"))
        )
        merged = (
            dist.join(cand, ["from_node", "to_node"], "full")
            .select(
                "from_node",
                "to_node",
                F.least(F.col("cost"), F.col("_cand")).alias("cost"),
                (F.col("_cand").isNotNull() & (F.col("cost").isNull() | (F.col("_cand") < F.col("cost")))).alias(
                    "_improved"
                ),
            )
            .checkpoint()
        )
        dist = merged.select("from_node", "to_node", "cost")
        frontier = merged.where("_improved").select("from_node", "to_node", "cost")
        if frontier.isEmpty():
            break
    return dist


# Links a relaxation round may add to a path.  Road networks have small
# out-degrees, so the paths of up to four links stay a small multiple of the
# link table while the number of rounds falls about fourfold.
HOPS_PER_ROUND = 4


def node_edges(road_links: DataFrame, cost) -> DataFrame:
    """Edge list ``src, dst, cost`` of the road network with a cost column."""
    return road_links.select(
        F.col("start_node").alias("src"), F.col("end_node").alias("dst"), cost.alias("cost")
    )


def od_reachability(road_links: DataFrame) -> DataFrame:
    """Every ordered pair of distinct nodes with a directed path, and its fewest hops."""
    edges = node_edges(road_links, F.lit(1).cast("bigint"))
    return all_pairs_shortest(edges, hops_per_round=HOPS_PER_ROUND).select(
        "from_node", "to_node", F.col("cost").alias("hops")
    )


def free_flow_route_times(road_links: DataFrame) -> DataFrame:
    """Shortest free-flow travel time (seconds) between connected node pairs."""
    edges = node_edges(road_links, (F.col("length") / F.col("free_flow_speed")).cast("double"))
    return all_pairs_shortest(edges, hops_per_round=HOPS_PER_ROUND).select(
        "from_node", "to_node", F.col("cost").alias("seconds")
    )


def observed_route_times(road_links: DataFrame, traversal_times: DataFrame) -> DataFrame:
    """Shortest travel time between node pairs using observed mean link crossing times.

    Only road links with at least one observed traversal are edges.
    """
    observed = road_links.join(traversal_times.select("link", "mean_seconds"), "link")
    edges = node_edges(observed, F.col("mean_seconds").cast("double"))
    return all_pairs_shortest(edges, hops_per_round=HOPS_PER_ROUND).select(
        "from_node", "to_node", F.col("cost").alias("seconds")
    )
