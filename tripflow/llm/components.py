"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each node of the graph with the smallest node it is linked to.

    Returns ``node`` and ``component``; nodes without an edge to another node
    do not appear. Large-star and small-star steps alternate until the edges
    stop changing: both only ever link a node to the smallest of its
    neighbours, so the edge count never grows, and a node with very many
    neighbours is reduced by partial aggregates. Every step is checkpointed.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m")).select("k", F.least("k", "m").alias("m"))
        large = both.join(smallest, both["u"] == smallest["k"]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        smallest = large.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
        small = large.join(smallest, large["u"] == smallest["k"])
        links = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("k", "m")).where("u > v").distinct().checkpoint()
        )
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = state
