"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import cut_lineage


def link_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for the ``links`` (``a``, ``b``).

    Every node links its neighbours to the smallest node among them and itself, until nothing
    changes and each component is a star around its smallest node. No step gathers a component,
    and the number of rounds grows with the logarithm of its size. Nodes without links are left out.
    """
    both = links.where("a != b").select("a", "b")
    stars, before = cut_lineage(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 32))).first()) != before:
        before = now
        both = stars.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        both = both.select("col.a", "col.b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a").select(F.explode(F.array("a", "b")).alias("x"), "least").where("x != least")
        stars = cut_lineage(moved.select(F.greatest("x", "least").alias("a"), F.least("x", "least").alias("b")).distinct())
    own = stars.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component"))
    return cut_lineage(own.distinct())
