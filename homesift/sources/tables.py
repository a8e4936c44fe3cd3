"""Read the raw property, sale and lookup tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table as Parquet, read with its declared schema.

    Columns keep their declared order, so a file with extra or reordered columns reads the same.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(schema.fieldNames())


def read_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parcels")


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parcel_txns")


def read_lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in schemas.LOOKUPS}
