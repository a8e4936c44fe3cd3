"""Errors of nearby earlier sales, against SQL that compares all pairs."""

from __future__ import annotations

import datetime as dt

from homesift.plans import neighbourhood
from tests.oracle import assert_same_rows, duck


def test_nearby_sale_errors_equal_the_sql(spark, tables):
    found = neighbourhood.nearby_sale_errors(spark, tables)
    assert_same_rows(found, duck(tables), neighbourhood.NEARBY_SALE_ERRORS_SQL, places=9)


def test_a_sale_with_two_records_is_one_neighbour(spark):
    """Made-up sales: number 7 has two records, of which the first one counts."""
    day = dt.date(2016, 5, 1)
    rows = [(2, 7, day, 34.0, -118.0, 0.5), (1, 7, day, 34.01, -118.0, 0.25), (3, 8, day, 34.0, -118.0, 9.0),
            (4, 9, day + dt.timedelta(days=1), 34.0, -118.0, 7.0)]
    sales = spark.createDataFrame(rows, "record_id long, sale_id long, transactiondate date, latitude double, longitude double, logerror double")
    found = {r["record_id"]: tuple(r)[3:] for r in neighbourhood.neighbour_errors(sales, 2).collect()}
    assert found == {1: (0, None, None), 2: (0, None, None), 3: (0, None, None), 4: (2, 4.625, 1112)}
