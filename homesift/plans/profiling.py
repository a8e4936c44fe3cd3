"""Profiles of the raw extract and a preview of the prepared rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from homesift import preset, schemas
from homesift.operators import clean, profile
from homesift.operators import relational as rel
from homesift.plans.extract import EXTRACT_SQL
from homesift.plans.extract import saved_extract as raw_extract
from homesift.plans.prepare import PREPARED_SQL, prepared


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type and non-null count of every extract column."""
    return profile.column_info(raw_extract(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of every numeric extract column."""
    return profile.describe_numeric(raw_extract(spark, tables_dir))


def approx_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_numeric with sketch-based quartiles."""
    return profile.describe_numeric(raw_extract(spark, tables_dir), exact=False)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency of every text and date column."""
    return profile.describe_categorical(raw_extract(spark, tables_dir))


def nulls_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.nulls_by_column(raw_extract(spark, tables_dir))


def nulls_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.nulls_by_row(raw_extract(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(raw_extract(spark, tables_dir))


def missing_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, then columns, with at least half their values present."""
    return clean.missing_thresholds(raw_extract(spark, tables_dir), 0.5, 0.5)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five prepared rows with the smallest keys, numbered."""
    return rel.first_rows(prepared(spark, tables_dir), preset.KEY, 5)



def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql", name), encoding="utf-8") as handle:
        return handle.read()


PREVIEW_SQL = f"WITH prepared_rows AS ({PREPARED_SQL})\n" + _sql("preview_rows.sql")


def _nulls_by_column_sql() -> str:
    parts = [
        f"SELECT '{f.name}' AS \"column\", COUNT(*) - COUNT({f.name}) AS count, "
        f"(COUNT(*) - COUNT({f.name})) / COUNT(*) AS percent FROM extract_rows"
        for f in schemas.EXTRACT.fields
    ]
    return f"WITH extract_rows AS ({EXTRACT_SQL})\n" + "\nUNION ALL ".join(parts)


def _describe_numeric_sql() -> str:
    numeric = [f.name for f in schemas.EXTRACT.fields if isinstance(f.dataType, (IntegerType, LongType, DoubleType))]
    parts = []
    for c in numeric:
        v = f"CAST({c} AS DOUBLE)"
        quartiles = ", ".join(f"quantile_cont({v}, {p}) AS q{int(p * 100)}" for p in (0.25, 0.5, 0.75))
        parts.append(
            f"SELECT '{c}' AS \"column\", COUNT({c}) AS count, AVG({v}) AS mean, STDDEV_SAMP({v}) AS std, "
            f"MIN({v}) AS min, {quartiles}, MAX({v}) AS max FROM extract_rows"
        )
    return f"WITH extract_rows AS ({EXTRACT_SQL})\n" + "\nUNION ALL ".join(parts)


# Missing values per extract column: count and share of all rows.
NULLS_BY_COLUMN_SQL = _nulls_by_column_sql()
# Count, mean, sample std, extremes and linearly interpolated quartiles per numeric column.
DESCRIBE_NUMERIC_SQL = _describe_numeric_sql()


def _column_info_sql() -> str:
    parts = [
        f"SELECT {i} AS position, '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
        f"COUNT({f.name}) AS non_null FROM extract_rows"
        for i, f in enumerate(schemas.EXTRACT.fields, start=1)
    ]
    return f"WITH extract_rows AS ({EXTRACT_SQL})\n" + "\nUNION ALL ".join(parts)


def _nulls_by_row_sql() -> str:
    fields = schemas.EXTRACT.fields
    missing = " + ".join(f"CASE WHEN {f.name} IS NULL THEN 1 ELSE 0 END" for f in fields)
    return (
        f"WITH extract_rows AS ({EXTRACT_SQL})\n"
        f"SELECT CAST(n_missing AS INTEGER) AS n_missing, n_missing / {len(fields)}.0 AS percent_missing, "
        f"COUNT(*) AS num_rows FROM (SELECT {missing} AS n_missing FROM extract_rows) per_row GROUP BY n_missing"
    )


def _describe_categorical_sql() -> str:
    names = [f.name for f in schemas.EXTRACT.fields if isinstance(f.dataType, (StringType, DateType))]
    ctes = [f"extract_rows AS ({EXTRACT_SQL})"]
    parts = []
    for i, c in enumerate(names):
        ctes.append(f"freq{i} AS (SELECT {c} AS v, COUNT(*) AS f FROM extract_rows WHERE {c} IS NOT NULL GROUP BY {c})")
        ctes.append(f"top{i} AS (SELECT v, f FROM freq{i} ORDER BY f DESC, v LIMIT 1)")
        parts.append(
            f"SELECT '{c}' AS \"column\", (SELECT COUNT({c}) FROM extract_rows) AS count, "
            f"(SELECT COUNT(*) FROM freq{i}) AS \"unique\", (SELECT CAST(v AS VARCHAR) FROM top{i}) AS top, "
            f"(SELECT f FROM top{i}) AS freq"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(parts)


# Position, declared type and non-null count of every extract column.
COLUMN_INFO_SQL = _column_info_sql()
# How many rows miss each number of values.
NULLS_BY_ROW_SQL = _nulls_by_row_sql()
# Count, distinct count and most frequent value (ties to the smallest) per text or date column.
DESCRIBE_CATEGORICAL_SQL = _describe_categorical_sql()
