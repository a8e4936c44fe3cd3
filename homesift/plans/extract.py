"""The extract: each parcel's latest sale with its property record and code descriptions.

Plan shape: the property side is pruned (coordinates not null, pushed into the Parquet scan),
enriched with the seven lookups by broadcast joins and cut to exact single-family homes before
it meets the sales. The sales side computes each parcel's latest date over *all* its sales,
keeps every row on that date and only then applies the cutoff, so a parcel whose latest sale is
after the cutoff gives no row. The two sides meet in one shuffle join on ``parcelid``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset, schemas
from homesift.operators import relational as rel
from homesift.session import save_once, stage_folder
from homesift.sources import tables

_HERE = os.path.dirname(os.path.abspath(__file__))


def _sql(name: str) -> str:
    with open(os.path.join(_HERE, "sql", name), encoding="utf-8") as handle:
        return handle.read()


def lookup_specs(spark: SparkSession, tables_dir: str) -> dict:
    frames = tables.read_lookups(spark, tables_dir)
    return {name: (frames[name], code, desc) for name, (code, desc) in schemas.LOOKUPS.items()}


def latest_sales(sales: DataFrame) -> DataFrame:
    """Sales on each parcel's latest non-null date, with that date as ``max_transactiondate``."""
    return rel.latest_per_key(sales, "parcelid", "transactiondate", "max_transactiondate").select(
        "id", "parcelid", "logerror", "transactiondate", "loaded_at", "max_transactiondate"
    )


def enrich(parcels: DataFrame, lookups: dict) -> DataFrame:
    """Parcels with the seven descriptions, in stored column order then description order."""
    return rel.lookup_enrich(parcels, lookups).select(
        *schemas.PARCEL_COLUMNS, *schemas.DESCRIPTION_COLUMNS
    )


def build_extract(
    parcels: DataFrame,
    sales: DataFrame,
    lookups: dict,
    cutoff=preset.SALE_CUTOFF,
    land_use: str = preset.SINGLE_FAMILY,
) -> DataFrame:
    """Latest sales joined to geocoded single-family property records, cut off by date."""
    homes = rel.filter_not_null(parcels, ["latitude", "longitude"])
    homes = rel.filter_equals(enrich(homes, lookups), "propertylandusedesc", land_use)
    latest = rel.filter_on_or_before(latest_sales(sales), "transactiondate", cutoff).select(
        "parcelid",
        F.col("id").alias("sale_id"),
        "logerror",
        "transactiondate",
    )
    return homes.join(latest, on="parcelid", how="inner").select(*schemas.EXTRACT_COLUMNS)


# Jobs -------------------------------------------------------------------------------------


def latest_txn_per_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parcel's sales on its latest recorded date, ties kept, before any cutoff or join."""
    return latest_sales(tables.read_sales(spark, tables_dir))


def enrich_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every property record with its seven code descriptions; no row added or lost."""
    return enrich(tables.read_parcels(spark, tables_dir), lookup_specs(spark, tables_dir))


def acquire_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw extract: latest sales of geocoded single-family homes up to the cutoff."""
    return build_extract(
        tables.read_parcels(spark, tables_dir),
        tables.read_sales(spark, tables_dir),
        lookup_specs(spark, tables_dir),
    )


def saved_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw extract, saved once per input and code version in the shared stage folder.

    Profiles and the preparation job all start from these files, so the joins run once.
    """
    folder = stage_folder(spark, tables_dir, "extract")
    return save_once(spark, folder, lambda: acquire_extract(spark, tables_dir))


LATEST_SALES_SQL = _sql("latest_sales.sql")

# Every property record with its code descriptions (null for a null or unknown code).
ENRICHED_PARCELS_SQL = "\n".join([
    f"SELECT parcels.*, {', '.join(schemas.DESCRIPTION_COLUMNS)} FROM parcels",
    *[f"LEFT JOIN {name} ON {name}.{code} = parcels.{code}" for name, (code, _) in schemas.LOOKUPS.items()],
])

# The cutoff comes after the choice of the latest sale: a later sale leaves its parcel out.
EXTRACT_SQL = f"""
SELECT {', '.join(schemas.EXTRACT_COLUMNS)}
FROM ({ENRICHED_PARCELS_SQL}) AS homes
JOIN (SELECT parcelid, id AS sale_id, logerror, transactiondate FROM ({LATEST_SALES_SQL}) AS latest) AS sales
USING (parcelid)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND propertylandusedesc = '{preset.SINGLE_FAMILY}' AND transactiondate <= DATE '{preset.SALE_CUTOFF}'
"""
