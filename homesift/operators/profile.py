"""Profiling: shape, column info, numeric and categorical summaries, missing-value counts.

Each summary is one wide aggregation (or a grouped one with map-side combine) reshaped into one
row per column with ``inline``; results are bounded by the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homesift.operators import quantiles as Q


def _rows_to_frame(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def table_shape(df: DataFrame, split_col: str = "split", scopes: Sequence[str] = ("train", "validate", "test")) -> DataFrame:
    """Rows per scope ('all' and each sample) and the column count, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("all")] + [
        F.count_if(F.col(split_col) == F.lit(s)).alias(s) for s in scopes
    ]
    items = [F.struct(F.lit(s).alias("scope"), F.col(s).cast("bigint").alias("rows")) for s in ["all", *scopes]]
    return df.agg(*aggs).select(F.inline(F.array(*items))).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-null count of every column."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*items)))


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Null count and null share (a fraction) per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    items = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.try_divide(F.col(f"n{i}").cast("double"), F.col("__rows").cast("double")).alias("percent"),
        )
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def nulls_by_row(df: DataFrame) -> DataFrame:
    """How many rows miss each number of values, with that number as a share of the columns."""
    width = len(df.columns)
    missing = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (
        df.select(missing.alias("n_missing"))
        .groupBy("n_missing")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .select(
            F.col("n_missing").cast("int"),
            (F.col("n_missing") / F.lit(float(width))).alias("percent_missing"),
            "num_rows",
        )
        .orderBy("n_missing")
    )


NUMERIC_SUMMARY_SCHEMA = (
    "column string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)


def _numeric_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    items = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"c{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def numeric_columns(df: DataFrame) -> list[str]:
    kinds = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Exact quartiles come from distributed selection; ``exact=False`` uses ``percentile_approx``
    sketches instead (rank error about one in ten thousand).
    """
    spark = df.sparkSession
    columns = list(columns or numeric_columns(df))
    moments = _numeric_moments(df, columns)
    probs = [0.25, 0.5, 0.75]
    if exact:
        qs = Q.exact_quantiles(df, columns, probs)
        rows = [(c, *qs[(c, None)]) for c in columns]
        quart = _rows_to_frame(spark, rows, "column string, q25 double, q50 double, q75 double")
    else:
        approx = df.agg(*Q.approx_quantile_columns(columns, probs))
        items = [
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"__q_{i}")[0].alias("q25"), F.col(f"__q_{i}")[1].alias("q50"),
                F.col(f"__q_{i}")[2].alias("q75"),
            )
            for i, c in enumerate(columns)
        ]
        quart = approx.select(F.inline(F.array(*items)))
    order = _rows_to_frame(spark, [(i, c) for i, c in enumerate(columns)], "pos int, column string")
    return (
        F.broadcast(order).join(moments, "column", "left").join(F.broadcast(quart), "column", "left")
        .orderBy("pos")
        .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def text_or_date_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.DateType))]


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency.

    Values are counted by a grouped aggregation over ``(column, value)``; the top value is the
    smallest value among those with the largest count, found with a second aggregation, so no
    column's distinct values are ever gathered in one task.
    """
    spark = df.sparkSession
    columns = list(columns or text_or_date_columns(df))
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    values = df.select(F.inline(F.array(*items))).where(F.col("value").isNotNull())
    freq = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = freq.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.max("n").cast("bigint").alias("freq"),
    )
    top = (
        freq.join(F.broadcast(per_col.select("column", F.col("freq").alias("n"))), ["column", "n"])
        .groupBy("column").agg(F.min("value").alias("top"))
    )
    order = _rows_to_frame(spark, [(i, c) for i, c in enumerate(columns)], "pos int, column string")
    return (
        F.broadcast(order).join(per_col, "column", "left").join(top, "column", "left")
        .orderBy("pos")
        .select(
            "column",
            F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
            F.coalesce("unique", F.lit(0).cast("bigint")).alias("unique"),
            "top", "freq",
        )
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct non-null values.

    Values are unpivoted to ``(column, 64-bit hash)`` and sketched per column; a relative
    standard deviation of 2% keeps the error well under 10%. Each sketch is a few kilobytes
    whatever the row count, partial sketches merge map-side, and tiny counts come out exact.
    """
    items = [
        F.struct(F.lit(c).alias("column"), F.xxhash64(F.col(c)).alias("h"), F.col(c).isNotNull().alias("present"))
        for c in df.columns
    ]
    sketches = (
        df.select(F.inline(F.array(*items))).where(F.col("present"))
        .groupBy("column").agg(F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct"))
    )
    order = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "pos int, column string")
    return (
        F.broadcast(order).join(sketches, "column", "left").orderBy("pos")
        .select("column", F.coalesce("approx_distinct", F.lit(0).cast("bigint")).alias("approx_distinct"))
    )
