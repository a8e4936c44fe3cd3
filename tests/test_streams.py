"""The streams over sales that arrive in waves, with a stop after each, against SQL over all of them.

The SQL reads the sales table as the valid, distinct sales (rows equal in id are copies), so
the stream results must equal the batch answers over that table.
"""

from __future__ import annotations

import glob
import os
import uuid

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from homesift.plans import extract
from homesift.session import shared_folder
from homesift.sources.tables import read_parcels, read_sales
from homesift.streaming import jobs, sales
from tests.oracle import assert_same_rows

VALID_SALES = (
    "SELECT DISTINCT * FROM read_parquet('{path}') "
    "WHERE parcelid IS NOT NULL AND logerror IS NOT NULL AND transactiondate IS NOT NULL"
)
LATEST_SQL = f"SELECT id, parcelid, logerror, transactiondate, loaded_at FROM ({extract.LATEST_SALES_SQL})"


def duck_with_valid_sales(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        body = VALID_SALES.format(path=path) if name == "parcel_txns" else f"SELECT * FROM read_parquet('{path}')"
        con.execute(f"CREATE VIEW {name} AS {body}")
    return con


def in_waves(spark, tables_dir: str, order: str, start) -> str:
    """Run a stream once per wave of arriving files on one checkpoint; returns its folder."""
    root = f"{shared_folder(spark)}/waves-{uuid.uuid4().hex}"
    rows = read_sales(spark, tables_dir).withColumn("wave", F.ntile(3).over(Window.orderBy(order, "id")))
    rows.persist()
    for wave in (1, 2, 3):
        part = rows.where(F.col("wave") == wave).drop("wave")
        # Some rows arrive again with the next wave.
        again = rows.where((F.col("wave") == wave - 1) & (F.col("id") % 10 == 0)).drop("wave")
        part.unionAll(again).repartition(2).write.parquet(f"{root}/landing/wave{wave}")
        queries = start(f"{root}/landing/*", root)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
    rows.unpersist()
    return root


def test_ingest_writes_each_valid_sale_once(spark, tables):
    root = in_waves(spark, tables, "loaded_at", lambda source, root: sales.start_ingest(
        spark, source, f"{root}/sales", f"{root}/quarantine", f"{root}/checkpoint"))
    assert_same_rows(sales.read_sales(spark, f"{root}/sales"), duck_with_valid_sales(tables), "SELECT * FROM parcel_txns")
    reasons = {r["reason"] for r in spark.read.parquet(f"{root}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {reason for _, reason in sales.REASONS} and reasons


@pytest.mark.parametrize("order", ["loaded_at", "transactiondate"])
def test_latest_sales_in_any_order_of_arrival(spark, tables, order):
    # Sales sorted by falling date arrive latest first, so that most of them change nothing.
    order = F.col(order) if order == "loaded_at" else F.desc(order)
    root = in_waves(spark, tables, order, lambda source, root: sales.start_latest(
        spark, source, f"{root}/latest", f"{root}/checkpoint", files_per_batch=1))
    assert_same_rows(sales.read_latest(spark, f"{root}/latest"), duck_with_valid_sales(tables), LATEST_SQL)


def test_extract_follows_the_latest_sales(spark, tables):
    parcels, lookups = read_parcels(spark, tables), extract.lookup_specs(spark, tables)
    root = in_waves(spark, tables, "loaded_at", lambda source, root: sales.start_extract(
        spark, source, parcels, lookups, f"{root}/homes", f"{root}/checkpoint"))
    assert_same_rows(sales.read_extract(spark, f"{root}/homes"), duck_with_valid_sales(tables), extract.EXTRACT_SQL)


@pytest.mark.parametrize("order", ["loaded_at", "transactiondate"])
def test_monitor_counts_new_sales_by_month(spark, tables, order):
    predictions, baseline = jobs.monitor_inputs(spark, tables)
    order = F.col(order) if order == "loaded_at" else F.desc(order)
    root = in_waves(spark, tables, order, lambda source, root: sales.start_monitor(
        spark, source, predictions, baseline, f"{root}/months", f"{root}/checkpoint", files_per_batch=1))
    con = duck_with_valid_sales(tables)
    con.register("predictions", predictions.toPandas())
    assert_same_rows(sales.read_monitor(spark, f"{root}/months"), con, f"""
        SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS month, count(*) AS n, avg(logerror) AS mean_logerror,
            sqrt(avg((logerror - {baseline!r}) ** 2)) AS baseline_rmse, sqrt(avg((logerror - predicted) ** 2)) AS ols_rmse
        FROM parcel_txns JOIN predictions USING (parcelid)
        WHERE transactiondate > DATE '2017-12-31' AND NOT isnan(predicted) GROUP BY 1""", places=9)


def test_a_replayed_batch_changes_nothing(spark, tables):
    """Every row of a finished table is written twice, as after a stop between the write and its checkpoint."""
    root = in_waves(spark, tables, "loaded_at", lambda source, root: sales.start_latest(spark, source, f"{root}/latest", f"{root}/checkpoint"))
    spark.read.parquet(f"{root}/latest").write.parquet(f"{root}/twice")
    spark.read.parquet(f"{root}/latest").write.mode("append").parquet(f"{root}/twice")
    assert_same_rows(sales.read_latest(spark, f"{root}/twice"), duck_with_valid_sales(tables), LATEST_SQL)


def test_the_jobs_read_the_whole_table(spark, tables):
    con = duck_with_valid_sales(tables)
    assert_same_rows(jobs.txn_stream_ingest(spark, tables), con, "SELECT * FROM parcel_txns")
    assert_same_rows(jobs.latest_txn_stream(spark, tables), con, LATEST_SQL)
    assert_same_rows(jobs.extract_stream(spark, tables), con, extract.EXTRACT_SQL)
    assert jobs.new_sales_monitor_stream(spark, tables).columns == ["month", "n", "mean_logerror", "baseline_rmse", "ols_rmse"]
