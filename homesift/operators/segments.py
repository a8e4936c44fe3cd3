"""A small regression tree: groups of rows with alike target values, split at exact thresholds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.operators.running import running_totals

Splits = Mapping[int, tuple[str, float]]
EQUAL_GAINS = 1e-9


def node_of(splits: Splits, node: int = 1) -> Column:
    """The last node that a row reaches: 2i for a value up to node i's threshold, else (or if null) 2i + 1."""
    if node not in splits:
        return F.lit(node)
    column, threshold = splits[node]
    return F.when(F.col(column) <= F.lit(threshold), node_of(splits, 2 * node)).otherwise(node_of(splits, 2 * node + 1))


def best_splits(rows: DataFrame, columns: Sequence[str], target: str, min_rows: float) -> dict[int, tuple[str, float]]:
    """For each ``node`` of ``rows``, the column and threshold that most lower the squared error about the mean.

    Every value that occurs is tried. Rows are first summed per node, column and value. Among equal gains (to one
    part in a billion) the column listed first wins, then the smaller threshold. Nodes that no split improves, or
    only by leaving fewer than ``min_rows`` on a side, are left out.
    """
    items = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])
    nodes = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("all_n"), F.sum(target).alias("all_y"), F.sum(F.col(target) ** 2).alias("squares"))
    nodes = rows.sparkSession.createDataFrame(nodes.collect(), nodes.schema)
    counts = rows.select("node", F.col(target).alias("__y"), F.inline(items)).where("v IS NOT NULL").groupBy("node", "place", "v").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__y").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, rest = F.col("n"), F.col("all_n") - F.col("n")
        gain = n * rest / F.col("all_n") * (F.col("y") / n - (F.col("all_y") - F.col("y")) / rest) ** 2
        tried = running_totals(counts, ["node", "place"], "v", ["n", "y"]).join(F.broadcast(nodes), "node").where(
            (n >= min_rows) & (rest >= min_rows) & (rest > 0)).withColumn("gain", gain)
        # A gain below the rounding error of the sums is none.
        tried = tried.where(F.col("gain") > F.col("squares") * 1e-13).select("node", "place", "v", "gain").persist(StorageLevel.MEMORY_AND_DISK)
        top = tried.groupBy("node").agg(F.max("gain").alias("top"))
        chosen = tried.join(F.broadcast(top), "node").where(F.col("gain") >= F.col("top") * (1 - EQUAL_GAINS)).groupBy("node").agg(
            F.min(F.struct("place", "v")).alias("split")).collect()
        tried.unpersist()
        return {r["node"]: (columns[r["split"]["place"]], r["split"]["v"]) for r in chosen}
    finally:
        counts.unpersist()


def grow(rows: DataFrame, columns: Sequence[str], target: str, depth: int = 3, min_share: float = 0.05) -> dict[int, tuple[str, float]]:
    """Splits of ``rows`` by node number, level by level; each side keeps ``min_share`` of all rows."""
    size, mean = rows.agg(F.count(F.lit(1)), F.avg(target)).first()
    centred = rows.select(*columns, (F.col(target) - F.lit(mean)).alias("__target"))
    splits: dict[int, tuple[str, float]] = {}
    for level in range(depth if size else 0):
        open_rows = centred.withColumn("node", node_of(splits)).where(F.col("node") >= 2 ** level)
        splits |= best_splits(open_rows, columns, "__target", size * min_share)
    return splits


def node_means(rows: DataFrame, splits: Splits, target: str, sample: str) -> dict[tuple[int, str], tuple[int, float]]:
    """Row count and mean target per node and sample, each node holding all rows that pass through it."""
    sums: dict[tuple[int, str], list] = defaultdict(lambda: [0, 0.0])
    for r in rows.groupBy(node_of(splits).alias("node"), sample).agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("y")).collect():
        node = r["node"]
        while node:
            total = sums[node, r[sample]]
            total[0] += r["n"]
            total[1] += r["y"]
            node //= 2
    return {key: (n, y / n) for key, (n, y) in sums.items()}
