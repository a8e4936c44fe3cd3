"""Read a query result from a relational database over JDBC in parallel partitions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def query_bounds(spark: SparkSession, url: str, query: str, column: str, properties: Mapping[str, str]) -> tuple:
    """Smallest and largest value of ``column`` in the query result, computed by the database."""
    bounds = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) q) b"
    row = spark.read.jdbc(url, bounds, properties=dict(properties)).first()
    return row["lo"], row["hi"]


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    num_partitions: int,
    properties: Mapping[str, str],
) -> DataFrame:
    """The query's rows, read by ``num_partitions`` tasks over ranges of ``partition_column``.

    Spark turns the bounds into range predicates whose first and last ranges are open, so no
    row is lost or read twice at a boundary, and rows with a null partition value go to the
    first partition.
    """
    lo, hi = query_bounds(spark, url, query, partition_column, properties)
    table = f"({query}) extract_rows"
    if lo is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=dict(properties),
    )
