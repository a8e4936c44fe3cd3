"""Where each recorded sale ends up: among the prepared rows, or lost at which step."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.operators import relational as rel
from homesift.plans import extract, prepare
from homesift.sources import tables


def _parcel_facts(parcels: DataFrame, land_uses: DataFrame, land_use: str) -> DataFrame:
    """Per parcel, whether any record has coordinates, and whether one of those has the land use."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    described = parcels.select("parcelid", "propertylandusetypeid", located.alias("located")).join(
        rel.broadcast_if_small(land_uses), "propertylandusetypeid", "left")
    fits = F.col("located") & F.coalesce(F.col("propertylandusedesc") == F.lit(land_use), F.lit(False))
    return described.groupBy("parcelid").agg(F.bool_or("located").alias("located"), F.bool_or(fits).alias("fits"))


def trace(sales: DataFrame, parcels: DataFrame, land_uses: DataFrame, complete: DataFrame, prepared: DataFrame,
          cutoff=preset.SALE_CUTOFF, land_use: str = preset.SINGLE_FAMILY) -> DataFrame:
    """One row per sale id with the first step that loses it, in the order of the steps.

    ``complete`` and ``prepared`` hold the ``sale_id`` of rows without nulls before, and after, equal
    rows are merged. A sale whose complete rows all gave way to equal ones is 'merged'.
    """
    # A sale that was sent twice is one row; its parcel's latest date is taken over all of them.
    once = sales.select("id", "parcelid", "transactiondate").dropDuplicates(["id"])
    latest = once.groupBy("parcelid").agg(F.max("transactiondate").alias("latest"))
    facts = _parcel_facts(parcels, land_uses, land_use)

    def marked(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("sale_id").alias("id")).distinct().withColumn(name, F.lit(True))

    date = F.col("transactiondate")
    outcome = (
        F.when(date.isNull(), "no date")
        .when(date < F.col("latest"), "superseded")
        .when(F.col("located").isNull(), "no property record")
        .when(date > F.lit(cutoff), "after cutoff")
        .when(~F.col("located"), "no coordinates")
        .when(~F.col("fits"), "other land use")
        .when(F.col("prepared"), "prepared")
        .when(F.col("complete"), "merged")
        .otherwise("incomplete"))
    return (once.join(latest, "parcelid", "left").join(facts, "parcelid", "left")
            .join(marked(prepared, "prepared"), "id", "left").join(marked(complete, "complete"), "id", "left")
            .select("id", "parcelid", outcome.alias("outcome")))


# Jobs -------------------------------------------------------------------------------------


def trace_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every recorded sale."""
    return trace(
        tables.read_sales(spark, tables_dir), tables.read_parcels(spark, tables_dir),
        extract.lookup_specs(spark, tables_dir)["propertylandusetype"][0],
        prepare.complete_rows(prepare.clean_columns(extract.saved_extract(spark, tables_dir))), prepare.prepared(spark, tables_dir))


def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql", name), encoding="utf-8") as handle:
        return handle.read()


TRACE_SALES_SQL = f"WITH prepared_rows AS ({prepare.PREPARED_SQL})\n" + _sql("trace_sales.sql")
