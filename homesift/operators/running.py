"""Running totals over sorted values, and what follows from them: distribution distances, false-discovery cutoffs, best splits.

A window over a whole series would sort it in one task. Here each series is cut into bins that hold about
equally many distinct values. Totals run within a bin, and each bin starts from the sum of those before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 256
#: Values that one task sorts or counts at most, about.
TASK_VALUES = 1_000_000


def running_totals(counts: DataFrame, series: Sequence[str], value: str, totals: Sequence[str], bins: int = BINS,
                   tasks: int | None = None) -> DataFrame:
    """``counts`` with each of ``totals`` summed over its series up to and including the row's value.

    ``counts`` has one row per series and value, neither null; it is read three times, so persist it.
    With ``tasks``, the bins are dealt to so many tasks instead of the session's number.
    """
    series = list(series)
    cuts = counts.groupBy(*series).agg(
        F.percentile_approx(value, [i / bins for i in range(1, bins)], 10 * bins).alias("__cuts"))
    # Collected, a few cuts per series, so that every later pass sees the same bins.
    cuts = counts.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    placed = counts.join(F.broadcast(cuts), series).withColumn(
        "__bin", F.size(F.filter("__cuts", lambda cut: cut < F.col(value)))).drop("__cuts")
    before = Window.partitionBy(*series).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*series, "__bin").agg(*[F.sum(t).alias(t) for t in totals]).select(
        *series, "__bin", *[F.coalesce(F.sum(t).over(before), F.lit(0)).alias(f"__{t}") for t in totals])
    inside = Window.partitionBy(*series, "__bin").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    dealt = placed.repartition(tasks, *series, "__bin") if tasks else placed
    summed = dealt.withColumns({t: F.sum(t).over(inside) for t in totals})
    return summed.join(F.broadcast(starts), [*series, "__bin"]).select(
        *series, value, *[(F.col(t) + F.col(f"__{t}")).alias(t) for t in totals])


def compare_groups(rows: DataFrame, columns: Sequence[str], group: str, level: float = 1.3581) -> DataFrame:
    """Per column, how differently the rows with a true and with a false ``group`` are distributed.

    ``d_stat`` is the two-sample Kolmogorov-Smirnov statistic and ``level`` the factor of its critical value, 5% by
    default. Nulls take no part. A group without values has a null mean and leaves the statistic null.
    """
    columns = list(columns)
    tasks = math.ceil(rows.count() * len(columns) / TASK_VALUES) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal values of a batch as one row, so that frequent values don't meet in one task row by row."""
        for batch in batches:
            chosen = batch["__used"].to_numpy(zero_copy_only=False)
            for name in columns:
                there = batch[name].is_valid().to_numpy(zero_copy_only=False)
                v, place = np.unique(batch[name].drop_null().to_numpy(), return_inverse=True)
                n, n_used = np.bincount(place, minlength=len(v)), np.bincount(place[chosen[there]], minlength=len(v))
                yield pa.RecordBatch.from_pydict({"column": pa.array([name] * len(v), pa.string()), "v": v, "n_used": n_used, "n_other": n - n_used})

    # Dealt out before they are summed, values take memory by the task's share and not by the table's size.
    counts = rows.where(F.col(group).isNotNull()).select(F.col(group).alias("__used"), *[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(
        count, "column string, v double, n_used long, n_other long").repartition(tasks, "column", "v").groupBy("column", "v").agg(
        F.sum("n_used").alias("n_used"), F.sum("n_other").alias("n_other")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = counts.groupBy("column").agg(
            F.sum("n_used").alias("all_used"), F.sum("n_other").alias("all_other"),
            *[F.try_divide(F.sum(F.col("v") * F.col(n)), F.sum(n)).alias(f"mean_{n[2:]}") for n in ("n_used", "n_other")])
        gap = F.abs(F.try_divide(F.col("n_used"), F.col("all_used")) - F.try_divide(F.col("n_other"), F.col("all_other")))
        found = {r["column"]: r for r in running_totals(counts, ["column"], "v", ["n_used", "n_other"], tasks=tasks).join(
            F.broadcast(sizes), "column").groupBy("column", "all_used", "all_other", "mean_used", "mean_other").agg(
            F.max(gap).alias("d")).collect()}
    finally:
        counts.unpersist()
    out = []
    for c in columns:
        n, m, mean_n, mean_m, d = tuple(found[c])[1:] if c in found else (0, 0, None, None, None)
        out.append((c, n, m, mean_n, mean_m, d, None if d is None else d > level * ((n + m) / (n * m)) ** 0.5))
    return rows.sparkSession.createDataFrame(
        out, "column string, n_used bigint, n_other bigint, mean_used double, mean_other double, d_stat double, reject boolean")


def discovery_cutoff(tests: DataFrame, p: str, rate: float = 0.05) -> float | None:
    """The largest p-value that is significant with the false discovery rate held at ``rate`` (Benjamini-Hochberg), if any."""
    counts = tests.where(F.col(p).isNotNull()).groupBy(F.lit(0).alias("series"), F.col(p).alias("p")).agg(
        F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("n")).first()[0]
        if not total:
            return None
        passing = running_totals(counts, ["series"], "p", ["n"]).where(F.col("p") <= F.col("n") * F.lit(rate) / F.lit(total))
        return passing.agg(F.max("p")).first()[0]
    finally:
        counts.unpersist()
