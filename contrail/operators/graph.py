"""Iterative graph computations as DataFrame joins and aggregates.

Each iteration is a join plus a grouped aggregate; state is checkpointed every few rounds
into the shared checkpoint folder so lineage stays short and a lost executor costs at most
the rounds since the last checkpoint. No step collects a graph, a group or a pair list.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import cut_lineage


def connected_components(memberships: DataFrame, node: str, item: str) -> DataFrame:
    """Components of nodes linked by sharing an item, labelled by their smallest node.

    ``memberships`` holds (node, item) rows; two nodes are linked when they share an item.
    Labels propagate node -> item -> node as minima, which never lists the pairs of nodes
    within an item, so a hot item costs one row per member rather than members squared.
    Nodes that share nothing keep their own label. Columns: ``node``, ``component``.
    """
    edges = cut_lineage(memberships.select(F.col(node).alias("node"), F.col(item).alias("item")).distinct())
    labels = cut_lineage(edges.select("node").distinct().withColumn("component", F.col("node")))
    while True:
        item_min = edges.join(labels, "node").groupBy("item").agg(F.min("component").alias("item_min"))
        offered = edges.join(item_min, "item").groupBy("node").agg(F.min("item_min").alias("offered"))
        updated = cut_lineage(
            labels.join(offered, "node", "left").select(
                "node",
                F.least("component", F.coalesce("offered", "component")).alias("component"),
                (F.coalesce("offered", "component") < F.col("component")).alias("_changed"),
            )
        )
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    return labels.withColumnRenamed("node", node)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 1000,
    rounds_per_check: int = 8,
) -> DataFrame:
    """Weighted PageRank by power iteration.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst`` and ``weight`` (both ends
    in ``nodes``). A node passes ``damping`` of its rank along its out-edges in proportion
    to weight; nodes without out-edges spread theirs over all nodes; every node receives
    ``(1 - damping) / N``. Ranks sum to 1. Columns: ``node``, ``rank``.

    What nodes without out-edges spread raises all ranks by the same factor, so it is left
    out of the rounds, and the total is set to 1 at the end. Iteration stops when no rank
    moves by more than ``tolerance`` between checks; ``max_rounds`` without that is an error.
    """
    nodes = cut_lineage(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for _ in range(0, max_rounds, rounds_per_check):
        previous = ranks
        for _ in range(rounds_per_check):
            received = (
                transitions.join(ranks.withColumnRenamed("node", "src"), "src")
                .groupBy("dst")
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
            )
            ranks = nodes.join(received.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", (F.lit((1.0 - damping) / n) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank")
            )
        ranks = cut_lineage(ranks)
        moved = (
            ranks.join(previous.withColumnRenamed("rank", "_old"), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old"))))
            .first()[0]
        )
        if moved <= tolerance:
            total = ranks.agg(F.sum("rank")).first()[0]
            return ranks.withColumn("rank", F.col("rank") / total)
    raise RuntimeError(f"ranks still moved by {moved} after {max_rounds} rounds")


def shortest_hops(edges: DataFrame, start: str) -> DataFrame:
    """Fewest edges from ``start`` to every reachable node (breadth-first, one join per level).

    ``edges`` has ``src`` and ``dst``. ``start`` is always listed with 0 hops.
    Columns: ``node``, ``hops``.
    """
    spark = edges.sparkSession
    links = cut_lineage(edges.select("src", "dst").distinct())
    frontier = spark.createDataFrame([(start,)], "node string")
    reached = frontier.withColumn("hops", F.lit(0))
    for level in count(1):
        step = (
            links.join(frontier.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
        )
        frontier = cut_lineage(step)
        if frontier.limit(1).count() == 0:
            break
        reached = cut_lineage(reached.unionByName(frontier.withColumn("hops", F.lit(level))))
    return reached
