"""Outcomes of sales against SQL over the raw tables, and against the prepared rows."""

from __future__ import annotations

from homesift.plans import prepare, trace
from tests.oracle import assert_same_rows, duck


def test_every_sale_has_the_outcome_of_the_sql(spark, tables):
    found = trace.trace_sales(spark, tables)
    assert_same_rows(found, duck(tables), trace.TRACE_SALES_SQL)
    outcomes = {r["outcome"] for r in found.select("outcome").distinct().collect()}
    assert outcomes == {"no date", "superseded", "no property record", "after cutoff", "no coordinates", "other land use",
                        "prepared", "merged", "incomplete"}
    ids = {r["id"] for r in found.where("outcome = 'prepared'").collect()}
    assert ids == {r["sale_id"] for r in prepare.prepare_extract(spark, tables).collect()}
