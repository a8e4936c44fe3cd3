"""Cleaning: zero-fills, sparse-column and duplicate-row removal, missing-value thresholds, outliers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column with a typed literal (``fillna`` skips mismatched types)."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value)) for name, value in values.items()})


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and per-column null counts in one aggregation."""
    columns = list(columns or df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    ).first()
    return row["__rows"], {c: row[f"n{i}"] for i, c in enumerate(columns)}


def sparse_columns(df: DataFrame, max_null_share: float, keep: Iterable[str] = ()) -> list[str]:
    """Columns whose null share is strictly above ``max_null_share``."""
    keep = set(keep)
    rows, nulls = null_counts(df, [c for c in df.columns if c not in keep])
    if rows == 0:
        return []
    return [c for c, n in nulls.items() if n / rows > max_null_share]


def drop_sparse_columns(df: DataFrame, max_null_share: float, keep: Iterable[str] = ()) -> DataFrame:
    """Drop every column (except ``keep``) with strictly more than the given null share.

    The one action of cleaning: the null counts decide the output schema.
    """
    return df.drop(*sparse_columns(df, max_null_share, keep))


def drop_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge rows equal in every non-key column, carrying the smallest key tuple.

    Keys are compared in the given order, first column first. Nulls compare equal, as in
    distinct. The grouping combines map-side, so repeated rows collapse before the shuffle.
    """
    values = [c for c in df.columns if c not in key]
    smallest = F.min(F.struct(*[F.col(k) for k in key])).alias("__key")
    merged = df.groupBy(*values).agg(smallest)
    return merged.select(*[F.col(f"__key.{k}").alias(k) for k in key], *values).select(*df.columns)


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(columns) if columns else None)


def half_even_round(value: float) -> int:
    """Round half to even, as Python's ``round`` does."""
    return int(round(value))


def missing_thresholds(df: DataFrame, column_share: float, row_share: float) -> DataFrame:
    """Keep rows, then columns, with enough non-null values; thresholds from the original shape.

    Row threshold ``round(row_share * columns)`` and column threshold
    ``round(column_share * rows)``, both rounded half to even. Columns are counted on the
    rows that survive the row filter.
    """
    columns = df.columns
    total_rows = df.count()
    row_need = half_even_round(row_share * len(columns))
    col_need = half_even_round(column_share * total_rows)
    present = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    kept = df.where(present >= F.lit(row_need))
    counts = kept.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    keep_cols = [c for i, c in enumerate(columns) if counts[f"n{i}"] >= col_need]
    return kept.select(*keep_cols)


def outside_fences(fences: Mapping[str, tuple[float, float]]):
    """True where any checked value is strictly outside its fences; nulls are never outliers."""
    cond = F.lit(False)
    for name, (lower, upper) in fences.items():
        value = F.col(name)
        cond = cond | F.coalesce((value < F.lit(lower)) | (value > F.lit(upper)), F.lit(False))
    return cond


def remove_outliers(df: DataFrame, fences: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Drop rows with any value strictly outside fitted fences, in one filter."""
    return df.where(~outside_fences(fences))
