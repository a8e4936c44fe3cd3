"""Relational steps: latest rows per key, lookup enrichment, checked broadcasts, projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when a count proves it is at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; larger sides are left to the planner.

    Meant for dimension tables, where the count itself is a cheap scan.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when it has fewer partitions than that.

    Used before steps that expand every row many times (pair unpivots, bootstrap replicates,
    density grids): a small input read as one file would otherwise expand inside one task. An
    input that already has enough partitions is returned as it is, with no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def latest_per_key(
    df: DataFrame, key: str, order_col: str, max_name: str | None = None
) -> DataFrame:
    """Rows whose ``order_col`` equals the largest non-null value of their ``key``; ties all stay.

    Written as a grouped maximum joined back on the key alone rather than as a window: the
    maximum is combined map-side, so a key holding a large share of the rows never lands in
    one task whole, and AQE can split a skewed join partition. Joining on the key only keeps the
    output hash-partitioned by the key, so a later join on it needs no further shuffle.
    """
    latest_name = max_name or f"max_{order_col}"
    latest = (
        df.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
        .groupBy(key)
        .agg(F.max(order_col).alias(latest_name))
    )
    return df.join(latest, on=key, how="inner").where(F.col(order_col) == F.col(latest_name))


def lookup_enrich(
    df: DataFrame, lookups: Mapping[str, tuple[DataFrame, str, str]]
) -> DataFrame:
    """Add one description per code with left joins; a null or unmatched code gives null.

    ``lookups`` maps a name to ``(lookup_df, code_column, description_column)``. Lookups are
    small, so each is broadcast behind a row-count check and the joins run map-side.
    """
    out = df
    for _, (lookup, code, desc) in lookups.items():
        side = broadcast_if_small(lookup.select(F.col(code), F.col(desc)))
        out = out.join(side, on=code, how="left")
    return out


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return df.where(cond)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact equality: case, spaces and accents all matter."""
    return df.where(F.col(column) == F.lit(value))


def filter_on_or_before(df: DataFrame, column: str, cutoff) -> DataFrame:
    return df.where(F.col(column) <= F.lit(cutoff))


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop named columns; unlike ``DataFrame.drop``, an unknown name raises when strict."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if strict and missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*[n for n in names if n in df.columns])


def id_columns(columns: Iterable[str], exact: Iterable[str] = ("id", "parcelid"), fragment: str = "typeid") -> list[str]:
    """Names that equal an id name or contain the code fragment."""
    exact = set(exact)
    return [c for c in columns if c in exact or fragment in c]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    exclude = set(exclude)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all by column name; a column missing from a frame becomes null there."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def first_rows(df: DataFrame, order: list[Column | str], n: int = 5, position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n, so only ``n`` rows per task move.
    """
    top = df.orderBy(*order).limit(n)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)
