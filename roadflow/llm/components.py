"""Connected components of links, kept distributed from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_rdd_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``node`` and ``root``.

    ``links`` has two id columns, ``a`` and ``b``; their direction, repeats and
    self-links don't matter.  Ids that are their own root are left out.  Each round
    ties every node's larger neighbours, then its smaller ones, to its smallest
    neighbour, which needs a number of rounds that grows with the logarithm of the
    size.  Lineage is cut by a reliable checkpoint after each round.
    """
    ensure_rdd_checkpoint_dir(links.sparkSession)
    tied = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    while not are_stars(tied):
        both = tied.union(tied.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        tied = smaller.union(least).distinct().checkpoint()
    return tied


def are_stars(tied: DataFrame) -> bool:
    """Whether every ``node`` has one ``root`` and no root is a node, so that each root is final."""
    ends = tied.select(F.col("node").alias("id"), F.lit(1).alias("ties")).union(tied.select("root", F.lit(0)))
    return ends.groupBy("id").agg(F.sum("ties").alias("ties"), F.min("ties").alias("least")).where("ties > 1 or (ties = 1 and least = 0)").isEmpty()


def block_pairs(members: DataFrame, key: str, block: int) -> DataFrame:
    """Deal the nodes of each ``key`` into blocks and pair every two blocks, and each with itself.

    ``members`` has ``key`` and ``node``, without repeats.  Returns its columns with
    ``block``, ``low`` and ``high``: one row for each pair of blocks that a node takes part
    in.  A task that gets the rows of one (key, low, high) holds about two blocks.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = members.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return paired.select(*members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
