"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.common import saved


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with an edge.

    ``edges`` has two long columns, ``u`` and ``v``; direction, repeats and loops do not matter.
    Alternating star contraction: every node links its larger neighbours, then its smaller ones,
    to the smallest node around it, until nothing changes. Only minima are aggregated, so a node
    with very many neighbours is combined before the shuffle. Each round is saved.
    """
    low, high = F.least("u", "v"), F.greatest("u", "v")
    edges = saved(edges.where("u <> v").select(high.alias("u"), low.alias("v")).distinct(), "edges")
    state = None
    while True:
        # Larger neighbours of each node join its smallest neighbour (or itself).
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around = _smallest_neighbour(both).withColumn("low", F.least("u", "low"))
        large = both.join(around, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # Smaller neighbours of each node, and the node, join the smallest of them.
        below = _smallest_neighbour(large)
        small = large.join(below, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = saved(small.unionAll(below.select("u", F.col("low").alias("v"))).distinct(), "edges")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
