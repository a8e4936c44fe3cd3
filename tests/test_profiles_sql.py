"""Profiles and correlations of the workflow tables against SQL over the same Parquet tables."""

from __future__ import annotations

from homesift.plans import analysis, profiling
from tests.oracle import assert_same_rows, duck


def test_nulls_by_column_match_sql(spark, tables):
    assert_same_rows(profiling.nulls_by_column(spark, tables), duck(tables), profiling.NULLS_BY_COLUMN_SQL)


def test_describe_numeric_matches_sql(spark, tables):
    assert_same_rows(profiling.describe_numeric(spark, tables), duck(tables), profiling.DESCRIBE_NUMERIC_SQL, places=9)


def test_correlation_matrix_matches_sql(spark, tables):
    assert_same_rows(analysis.correlation_matrix(spark, tables), duck(tables), analysis.CORRELATION_MATRIX_SQL, places=8)


def test_column_info_matches_sql(spark, tables):
    assert_same_rows(profiling.column_info(spark, tables), duck(tables), profiling.COLUMN_INFO_SQL)


def test_nulls_by_row_match_sql(spark, tables):
    assert_same_rows(profiling.nulls_by_row(spark, tables), duck(tables), profiling.NULLS_BY_ROW_SQL)


def test_describe_categorical_matches_sql(spark, tables):
    assert_same_rows(profiling.describe_categorical(spark, tables), duck(tables), profiling.DESCRIBE_CATEGORICAL_SQL)


def test_target_correlations_match_sql(spark, tables):
    assert_same_rows(analysis.target_correlations(spark, tables), duck(tables), analysis.TARGET_CORRELATIONS_SQL, places=8)


def test_county_logerror_summary_matches_sql(spark, tables):
    assert_same_rows(analysis.county_logerror_summary(spark, tables), duck(tables), analysis.COUNTY_LOGERROR_SUMMARY_SQL, places=9)


def test_logerror_by_sale_month_matches_sql(spark, tables):
    assert_same_rows(analysis.logerror_by_sale_month(spark, tables), duck(tables), analysis.LOGERROR_BY_SALE_MONTH_SQL, places=9)
