"""Network analyses: carriers linked by shared aircraft, airport PageRank and hop distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import blank, is_present
from contrail.operators.graph import connected_components, pagerank, shortest_hops
from contrail.plans.reports import departed_in_year


def tail_sharing_groups(flights: DataFrame) -> DataFrame:
    """Groups of carriers linked, directly or through others, by flying the same tail.

    ``group_id`` is the smallest carrier code of the group and ``group_size`` its carriers.
    Carriers that share no tail form groups of one.
    """
    carriers = flights.select(blank("carrier_code").alias("carrier_code")).distinct()
    flown = flights.where(is_present("tail_number")).select("tail_number", blank("carrier_code").alias("carrier_code"))
    tails = flown.groupBy("tail_number").agg(F.collect_set("carrier_code").alias("carriers"))
    # A tail links its carriers to the smallest of them; each link is an item that both ends share.
    smallest = F.array_min("carriers")
    links = tails.select(smallest.alias("item"), F.explode("carriers").alias("carrier_code")).distinct()
    labels = connected_components(
        links.unionByName(links.select("item", F.col("item").alias("carrier_code"))), "carrier_code", "item"
    )
    grouped = carriers.join(labels, "carrier_code", "left").select(
        "carrier_code", F.coalesce("component", "carrier_code").alias("group_id")
    )
    return grouped.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("group_id")).cast("int"))


def airport_network_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports on the directed route network, routes weighted by flights rows.

    Nodes are all non-empty origins and destinations; self-loops are skipped.
    """
    ends = flights.select(blank("origin").alias("origin"), blank("destination").alias("destination"))
    nodes = (
        ends.select(F.col("origin").alias("node"))
        .union(ends.select(F.col("destination").alias("node")))
        .where(F.col("node") != "")
        .distinct()
    )
    edges = (
        ends.where((F.col("origin") != "") & (F.col("destination") != "") & (F.col("origin") != F.col("destination")))
        .groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return pagerank(nodes, edges, damping).select(F.col("node").alias("airport"), "rank")


def airport_hops_from_origin(flights: DataFrame, start: str, year: int) -> DataFrame:
    """Fewest flown legs from ``start`` to every reachable airport over the year's departures."""
    legs = departed_in_year(flights, year).where(is_present("origin") & is_present("destination"))
    edges = legs.select(F.col("origin").alias("src"), F.col("destination").alias("dst"))
    return shortest_hops(edges, start).select(F.col("node").alias("airport"), F.col("hops").cast("int").alias("legs"))
