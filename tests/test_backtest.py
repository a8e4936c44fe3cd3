"""The monthly backtest against a separate refit, and its blindness to later sales."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from homesift.plans import backtest, clustering

COLUMNS = ["bathroomcnt", "bedroomcnt", "sq_ft", "latitude", "longitude", "taxval_sqft"]


def made_up_sales(spark):
    """Homes of a few clearly different kinds in four places, sold from November 2016 to April 2017 but not in March."""
    rnd = random.Random(12)
    rows = []
    for i in range(900):
        kind, place = rnd.choice([1, 1, 2, 5]), rnd.choice([(34.0, -119.0), (34.1, -118.0), (34.0, -117.0), (36.0, -118.0)])
        day = dt.date(2016, 11, 1) + dt.timedelta(days=rnd.choice([*range(120), *range(151, 181)]))
        rows.append((i, i, kind + rnd.choice([0.0, 0.5]), kind + rnd.choice([0.0, 1.0]), kind * 1000 + rnd.uniform(0, 90), place[0] + rnd.uniform(0, 0.1),
                     place[1] + rnd.uniform(0, 0.1), None if i % 50 == 0 else kind * 100 + rnd.uniform(0, 9), day, rnd.gauss(kind / 50, 0.1)))
    rows += [(900, 900, *[1.0] * 6, None, 0.5), (901, 901, *[1.0] * 6, dt.date(2017, 1, 5), None)]
    schema = ", ".join(["record_id long, sale_id long", *[f"{c} double" for c in COLUMNS], "transactiondate date, logerror double"])
    return spark.createDataFrame(rows, schema)


def test_no_sales(spark):
    assert backtest.backtest(made_up_sales(spark).where("false")).collect() == []
