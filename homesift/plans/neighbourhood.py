"""What nearby sales say about a home: the errors of the closest earlier sales."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.operators.nearest import nearest_earlier
from homesift.plans.prepare import PREPARED_SQL, dated

NEIGHBOURS = 10


def neighbour_errors(sales: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Per row the mean error of its ``k`` nearest earlier sales, and how far the last of them lies.

    Only strictly earlier sales count, so the value is known before the home is sold. A sale with several
    rows stands for one neighbour, at the place of its row with the smallest ``record_id``.
    """
    place = F.struct("transactiondate", "latitude", "longitude", preset.TARGET)
    once = sales.groupBy("sale_id").agg(F.min_by(place, "record_id").alias("s")).select("sale_id", "s.*")
    points = once.select(F.col("sale_id").alias("id"), F.col("transactiondate").alias("date"), "latitude", "longitude", F.col(preset.TARGET).alias("value"))
    events = sales.select(F.struct(*preset.KEY).alias("event"), F.col("transactiondate").alias("date"), "latitude", "longitude")
    found = nearest_earlier(events, points, k).select(
        "event.*", F.size("neighbours").alias("n_neighbors"),
        (F.aggregate("neighbours", F.lit(0.0), lambda total, n: total + n["value"]) / F.size("neighbours")).alias("mean_neighbor_logerror"),
        F.element_at("neighbours", -1)["metres"].alias("farthest_m"))
    return sales.select(*preset.KEY, "transactiondate").join(found, preset.KEY, "left").fillna(0, ["n_neighbors"])


# Jobs -------------------------------------------------------------------------------------


def nearby_sale_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean error of the ten nearest earlier sales of every prepared home sale."""
    return neighbour_errors(dated(spark, tables_dir))


def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql", name), encoding="utf-8") as handle:
        return handle.read()


NEARBY_SALE_ERRORS_SQL = f"WITH prepared_rows AS ({PREPARED_SQL}),\n" + _sql("nearby_sale_errors.sql")
