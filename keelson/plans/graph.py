"""Connected components of a link table, computed by Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.plans.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the component's smallest node.

    Alternates two star steps until nothing changes: every node first hands
    its larger neighbours to its smallest neighbour, then its smaller ones.
    The number of rounds grows with the logarithm of the longest chain. Each
    round works on grouped minima, never on a node's list of neighbours, so a
    node with very many links needs no memory of its own.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = checkpointed(spark, edges), None
    while (state := _signature(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hub = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        larger = both.where("b > a").join(hub, "a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(spark, smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
