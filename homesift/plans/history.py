"""When each sale was its parcel's latest known one, so that the sales behind an earlier extract can be restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.sources import tables


def periods(sales: DataFrame) -> DataFrame:
    """The period in which each sale was current: from ``valid_from`` up to, not including, ``valid_to``.

    A sale is known from its ``loaded_at`` on and ends when one of the same parcel with a later date becomes
    known. Sales that a later one had overtaken by then were never current and give no row; sales without
    a date take no part. A repeated sale row counts once.
    """
    once = sales.where("transactiondate IS NOT NULL").dropDuplicates(["id"])
    # One row per parcel and day, so the window holds no more rows than there are days.
    days = once.groupBy("parcelid", "transactiondate").agg(F.min("loaded_at").alias("known"))
    later = Window.partitionBy("parcelid").orderBy(F.desc("transactiondate")).rowsBetween(Window.unboundedPreceding, -1)
    ends = days.withColumn("valid_to", F.min("known").over(later)).drop("known")
    return once.join(ends, ["parcelid", "transactiondate"]).where("valid_to IS NULL OR valid_to > loaded_at").select(
        "id", "parcelid", "logerror", "transactiondate", F.col("loaded_at").alias("valid_from"), "valid_to")


# Jobs -------------------------------------------------------------------------------------


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period of every sale that was ever its parcel's latest known one."""
    return periods(tables.read_sales(spark, tables_dir))


SALES_HISTORY_SQL = """
SELECT DISTINCT s.id, s.parcelid, s.logerror, s.transactiondate, s.loaded_at AS valid_from,
    (SELECT min(n.loaded_at) FROM parcel_txns n WHERE n.parcelid = s.parcelid AND n.transactiondate > s.transactiondate) AS valid_to
FROM parcel_txns s
WHERE s.transactiondate IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM parcel_txns n
    WHERE n.parcelid = s.parcelid AND n.transactiondate > s.transactiondate AND n.loaded_at <= s.loaded_at)
"""
