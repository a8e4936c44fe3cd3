"""The streaming jobs over a folder of tables: each reads all sales as a stream and returns what it kept.

The streams read every file that is there and stop; a scheduler starts them again when more sales have
arrived, with the same checkpoint. These jobs take a new folder each time, so they begin at the first sale.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.plans import extract, samples, scoring
from homesift.session import save_once, shared_folder, stage_folder
from homesift.sources import tables
from homesift.streaming import sales


def _source(tables_dir: str) -> str:
    # A pattern, as a stream's source may then be a single file as well as a folder.
    return f"{tables.table_path(tables_dir, 'parcel_txns')}*"


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/homesift-streams/{name}-{uuid.uuid4().hex}"


def txn_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid sale once."""
    root = _new_folder(spark, "ingest")
    for query in sales.start_ingest(spark, _source(tables_dir), f"{root}/sales", f"{root}/quarantine", f"{root}/checkpoint"):
        query.awaitTermination()
    return sales.read_sales(spark, f"{root}/sales")


def latest_txn_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parcel's valid sales on its latest date."""
    root = _new_folder(spark, "latest")
    sales.start_latest(spark, _source(tables_dir), f"{root}/sales", f"{root}/checkpoint").awaitTermination()
    return sales.read_latest(spark, f"{root}/sales")


def extract_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home-sales extract of the valid sales."""
    root = _new_folder(spark, "extract")
    parcels, lookups = tables.read_parcels(spark, tables_dir), extract.lookup_specs(spark, tables_dir)
    sales.start_extract(spark, _source(tables_dir), parcels, lookups, f"{root}/homes", f"{root}/checkpoint").awaitTermination()
    return sales.read_extract(spark, f"{root}/homes")


def monitor_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, float]:
    """(the prediction of each parcel's first record, the mean error of the train sample)."""
    def first_records() -> DataFrame:
        return scoring.scored_parcels(spark, tables_dir).groupBy("parcelid").agg(F.min_by("OLS_pred", "id").alias("predicted"))

    mean = samples.train_of(samples.split(spark, tables_dir)).agg(F.avg(preset.TARGET)).first()[0]
    return save_once(spark, stage_folder(spark, tables_dir, "parcel-predictions"), first_records), mean


def new_sales_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly errors of the saved model on sales after the cutoff, which it never saw."""
    root = _new_folder(spark, "monitor")
    predictions, baseline = monitor_inputs(spark, tables_dir)
    sales.start_monitor(spark, _source(tables_dir), predictions, baseline, f"{root}/months", f"{root}/checkpoint").awaitTermination()
    return sales.read_monitor(spark, f"{root}/months")
