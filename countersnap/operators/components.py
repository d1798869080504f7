"""Connected components by alternating star contractions.

A large star links every larger neighbour of a node to the node's smallest neighbour, a small
star every smaller one. Alternating both shortens all paths at once, so the number of rounds
grows with the logarithm of the longest chain, and ends with each node linked to the smallest
of its component. Each round reduces map-side before it shuffles; a node with very many
neighbours is split by adaptive skew handling. Every round is checkpointed to the shared
folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersnap.session import shared_root


def linked_components(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``pairs`` (columns ``a, b``): the smallest node
    that links lead to. Nulls and links of a node to itself are ignored."""
    shared_root(pairs.sparkSession)
    edges = (
        pairs.where("a != b")
        .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before:
            break
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = small.unionByName(least.select("v", F.col("m").alias("u"))).distinct().checkpoint()
    found = edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return found.unionByName(edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` for nodes that are linked when they share a key.

    ``nodes`` has one column ``node``; ``edges`` has ``node, key``. Each key links its nodes to
    the smallest of them. Nodes without links are their own component.
    """
    first = edges.groupBy("key").agg(F.min("node").alias("b"))
    pairs = edges.join(first, "key").select(F.col("node").alias("a"), "b")
    found = linked_components(pairs)
    return nodes.distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
