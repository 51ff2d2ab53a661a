"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.storage import saved

#: Rows of two numbers that are sent to all tasks at most (some 30 MB); larger tables are shuffled.
SENT_ROWS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the least node reachable, for every node of the undirected edges (a, b).

    Each round merges every node into its least neighbour; edges inside a merged
    node go. The first round goes by the nodes' own order, which settles groups
    whose edges all lead to their least node. Later ones draw a seeded random
    order, which leaves a constant fraction of the nodes. Only aggregates and joins
    are used, so a node may have any number of edges.
    """
    rest = saved(edges.select("a", "b").where("a <> b").distinct())
    names = rest.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node"))
    seed = 0
    while not rest.isEmpty():
        rank, own_rank = (F.xxhash64(F.lit(seed), c) if seed else F.col(c) for c in ("b", "a"))
        seed += 1
        ways = rest.union(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("least"))
        own = F.struct(own_rank.alias("rank"), F.col("a").alias("b"))
        heads = saved(least.select("a", F.least("least", own)["b"].alias("head")))
        if heads.count() <= SENT_ROWS:
            heads = F.broadcast(heads)
        names = saved(
            names.join(heads.withColumnRenamed("a", "group"), "group", "left")
            .select("node", F.coalesce("head", "group").alias("group"))
        )
        rest = saved(
            rest.join(heads.select("a", F.col("head").alias("x")), "a")
            .join(heads.select(F.col("a").alias("b"), F.col("head").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    least = names.groupBy("group").agg(F.min("node").alias("component"))
    return names.join(least, "group").select("node", "component")
