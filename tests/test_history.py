"""Periods of current sales against SQL, and against the latest sales known at a moment."""

from __future__ import annotations

from pyspark.sql import functions as F

from homesift.plans import extract, history
from homesift.sources.tables import read_sales
from tests.oracle import assert_same_rows, duck


def test_periods_equal_the_sql(spark, tables):
    assert_same_rows(history.sales_history(spark, tables), duck(tables), history.SALES_HISTORY_SQL)


def test_the_latest_sales_of_any_moment_are_restored(spark, tables):
    sales = read_sales(spark, tables)
    moments = sales.agg(F.percentile_approx("loaded_at", [0.0, 0.3, 0.8, 1.0])).first()[0]
    found = history.sales_history(spark, tables).persist()
    for moment in moments:
        current = found.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        known = extract.latest_sales(sales.where(F.col("loaded_at") <= moment))
        assert {r["id"] for r in current.collect()} == {r["id"] for r in known.collect()}
    found.unpersist()
