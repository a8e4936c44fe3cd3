"""Exact order statistics and quantiles by distributed selection, plus approximate quantiles.

Spark's exact ``percentile`` merges every distinct value of a group in a single task. Here a
rank is found instead by narrowing: each pass cuts the current value range of every pending
rank into equal-width buckets and aggregates one ``(count, min, max)`` row per non-empty
bucket, combined map-side, so no task ever holds more than the bucket table. The bucket that
holds the rank becomes the next range, which shrinks at least ``buckets``-fold per pass, until it
is a single value. Only bucket tables reach the Spark driver, never rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


@dataclass
class OrderStatistic:
    """Value at a 0-based rank, with how many values lie strictly below it and how many equal it."""

    value: float
    below: int
    ties: int


def long_values(df: DataFrame, columns: Sequence[str], by: str | None = None) -> DataFrame:
    """Unpivot columns to ``(series, v)`` rows, non-null values only.

    ``series`` is the column name, or the column name and the group value when ``by`` is given.
    """
    items = []
    for name in columns:
        label = F.lit(name) if by is None else F.concat_ws("\u0001", F.lit(name), F.col(by).cast("string"))
        items.append(F.struct(label.alias("series"), F.col(name).cast("double").alias("v")))
    source = df if by is None else df.where(F.col(by).isNotNull())
    values = source.select(F.inline(F.array(*items)))
    return values.where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))


def series_name(column: str, group=None) -> str:
    return column if group is None else f"{column}\u0001{group}"


def series_stats(long_df: DataFrame) -> dict[str, tuple[int, float, float]]:
    rows = long_df.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).collect()
    return {r.series: (r.n, r.lo, r.hi) for r in rows}


def _bucket(lo: Column, hi: Column, buckets: int) -> Column:
    # Halving both sides keeps the differences finite for values near the double range limits.
    span = hi / 2 - lo / 2
    pos = F.when(span > 0, (F.col("v") / 2 - lo / 2) / span * F.lit(buckets)).otherwise(F.lit(0.0))
    return F.least(F.floor(pos), F.lit(buckets - 1)).cast("int")


def order_statistics(
    long_df: DataFrame,
    targets: Mapping[str, Iterable[int]],
    stats: Mapping[str, tuple[int, float, float]] | None = None,
    buckets: int = BUCKETS,
) -> dict[tuple[str, int], OrderStatistic]:
    """Exact values at the requested 0-based ranks of each series of ``(series, v)`` rows."""
    spark = long_df.sparkSession
    stats = stats if stats is not None else series_stats(long_df)
    result: dict[tuple[str, int], OrderStatistic] = {}
    # pending target -> [lo, hi, below]
    pending: dict[tuple[str, int], list] = {}
    for series, ranks in targets.items():
        n, lo, hi = stats.get(series, (0, None, None))
        for rank in ranks:
            if not 0 <= rank < n:
                raise ValueError(f"rank {rank} outside 0..{n - 1} for series {series!r}")
            if lo == hi:
                result[(series, rank)] = OrderStatistic(lo, 0, n)
            else:
                pending[(series, rank)] = [lo, hi, 0]

    while pending:
        ranges = sorted({(s, st[0], st[1]) for (s, _), st in pending.items()})
        range_id = {rng: i for i, rng in enumerate(ranges)}
        range_df = F.broadcast(spark.createDataFrame(
            [(i, s, float(lo), float(hi)) for (s, lo, hi), i in range_id.items()],
            "rid int, series string, lo double, hi double",
        ))
        inside = long_df.join(range_df, on="series").where(
            (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
        )
        hist = defaultdict(list)
        for r in (
            inside.groupBy("rid", _bucket(F.col("lo"), F.col("hi"), buckets).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect()
        ):
            hist[r.rid].append((r.b, r.n, r.lo, r.hi))

        for target, state in list(pending.items()):
            series, rank = target
            lo, hi, below = state
            seen = below
            for _, count, b_lo, b_hi in sorted(hist[range_id[(series, lo, hi)]]):
                if rank < seen + count:
                    if b_lo == b_hi:
                        result[target] = OrderStatistic(b_lo, seen, count)
                        del pending[target]
                    else:
                        state[:] = [b_lo, b_hi, seen]
                    break
                seen += count
            else:
                raise RuntimeError(f"rank {rank} of {series!r} not found; input changed between passes")
    return result


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Ranks and weight of linear interpolation at position ``(n - 1) p``."""
    h = (n - 1) * p
    low = int(math.floor(h))
    return low, min(low + 1, n - 1), h - low


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: str | None = None,
    groups: Iterable | None = None,
) -> dict[tuple[str, object], list[float | None]]:
    """Linearly interpolated quantiles of each column (and group of ``by``), exactly.

    Returns ``{(column, group): [q for each prob]}``; ``group`` is None without ``by``. A
    series with no value gives None for every prob.
    """
    source = df.select(*columns, *([by] if by else [])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        long_df = long_values(source, columns, by)
        stats = series_stats(long_df)
        if by is None:
            keys = [(c, None) for c in columns]
        else:
            group_values = list(groups) if groups is not None else sorted(
                {s.split("\u0001", 1)[1] for s in stats}
            )
            keys = [(c, g) for c in columns for g in group_values]
        targets: dict[str, set[int]] = defaultdict(set)
        for column, group in keys:
            series = series_name(column, group)
            n = stats.get(series, (0,))[0]
            for p in probs:
                if n:
                    low, high, _ = interpolation_ranks(n, p)
                    targets[series].update((low, high))
        found = order_statistics(long_df, targets, stats)
        out = {}
        for column, group in keys:
            series = series_name(column, group)
            n = stats.get(series, (0,))[0]
            values = []
            for p in probs:
                if not n:
                    values.append(None)
                    continue
                low, high, frac = interpolation_ranks(n, p)
                a, b = found[(series, low)].value, found[(series, high)].value
                values.append(a + (b - a) * frac)
            out[(column, group)] = values
        return out
    finally:
        source.unpersist()


def approx_quantile_columns(columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> list[Column]:
    """``percentile_approx`` per column: a bounded sketch whose rank error is about n / accuracy."""
    return [
        F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"__q_{i}")
        for i, c in enumerate(columns)
    ]
