"""Repeatable three-way split with exact sample sizes and no shuffle of the rows.

Each row gets a pseudo-random position ``u`` in [0, 1) from a seeded 64-bit hash of its key,
so membership depends only on the key and the seed: the same under any partitioning, input
order or rerun. The test sample is the ``ceil(test_share * n)`` rows with the smallest
positions; validate is the next ``ceil(validate_share * rest)``. The two cut values are
found by distributed selection (aggregation passes over bucket counts), and the rows are then
labelled by comparing ``u`` with them in a single projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.operators.quantiles import order_statistics


def split_sizes(n: int, test_share: float = 0.2, validate_share: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test) sizes: held-out sizes round up, train takes the rest."""
    n_test = math.ceil(test_share * n)
    n_val = math.ceil(validate_share * (n - n_test))
    return n - n_test - n_val, n_val, n_test


def hash_position(key: Sequence[str], seed: int) -> Column:
    """Uniform position in [0, 1) from the top 53 bits of a seeded xxHash64 of the key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0 ** -53)


def three_way_split(
    df: DataFrame,
    key: Sequence[str],
    seed: int = 77,
    test_share: float = 0.2,
    validate_share: float = 0.3,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train', 'validate' or 'test') with exact sizes; keys must be unique.

    Rows equal in key always share a sample, so repeated keys can shift the sizes.
    """
    key = list(key)
    positioned = df.withColumn("__u", hash_position(key, seed))
    long_df = positioned.select(F.lit("u").alias("series"), F.col("__u").alias("v"))
    n = df.count()
    _, n_val, n_test = split_sizes(n, test_share, validate_share)
    cuts = [r for r in (n_test - 1, n_test + n_val - 1) if 0 <= r < n]
    if not cuts:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    stats = order_statistics(long_df, {"u": set(cuts)})

    def up_to(rank: int) -> Column:
        """Whether a row is among the first ``rank + 1``."""
        cut = stats[("u", rank)]
        if cut.below + cut.ties == rank + 1:
            return F.col("__u") <= F.lit(cut.value)
        # Several keys share the position at the cut: a second hash orders them.
        second = hash_position(key, seed + 1)
        tied = positioned.where(F.col("__u") == F.lit(cut.value)).select(F.lit("u").alias("series"), second.alias("v"))
        inner = order_statistics(tied, {"u": [rank - cut.below]})[("u", rank - cut.below)]
        return (F.col("__u") < F.lit(cut.value)) | ((F.col("__u") == F.lit(cut.value)) & (second <= F.lit(inner.value)))

    split = F.lit("train")
    if n_val > 0:
        split = F.when(up_to(n_test + n_val - 1), F.lit("validate")).otherwise(split)
    if n_test > 0:
        split = F.when(up_to(n_test - 1), F.lit("test")).otherwise(split)
    return positioned.withColumn(split_col, split).drop("__u")
