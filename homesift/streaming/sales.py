"""Recorded sales as a stream: a clean sales table, and tables that follow from it kept current.

* ``start_ingest`` reads arriving sale files with the declared schema, quarantines rows that
  miss a required value (with the first failing reason) and appends each sale once to a table.
* ``start_latest`` keeps each parcel's sales on its latest date, ``start_extract`` the home-sales extract,
  and ``start_monitor`` monthly errors of saved predictions on new sales.

What has been seen stays in Spark's own streaming state: the sales of each parcel and date, or the sums
of each month. Every batch appends the groups that it changed to a Parquet table, with the batch's number,
and a reader takes each group's newest row. A batch that is replayed after a stop appends the same rows again,
which changes nothing. State grows with the number of sales, as late ones must still be told from
repeats; on a cluster the RocksDB state store keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homesift import preset, schemas
from homesift.plans import extract as ex

REASONS = [("logerror", "null logerror"), ("transactiondate", "null transactiondate"), ("parcelid", "null parcelid")]
SALE_FIELDS = ["id", "logerror", "loaded_at"]


def sale_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PARCEL_TXNS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def invalid_reason() -> Column:
    expr = None
    for column, reason in REASONS:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def valid_sales(stream: DataFrame) -> DataFrame:
    """Rows with every required value, each sale id once (streaming deduplication state)."""
    return stream.where(invalid_reason().isNull()).dropDuplicates(["id"])


def start_ingest(spark: SparkSession, source: str, sales_path: str, quarantine_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Start the ingest queries; they process every file present and then stop."""
    stream = sale_stream(spark, source)
    bad = stream.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    return [rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start(path)
            for rows, name, path in ((bad, "quarantine", quarantine_path), (valid_sales(stream), "sales", sales_path))]


def read_sales(spark: SparkSession, sales_path: str) -> DataFrame:
    return spark.read.schema(schemas.PARCEL_TXNS).parquet(sales_path)


def _start(changes: DataFrame, path: str, checkpoint: str, derive=lambda rows: rows) -> StreamingQuery:
    """Append what each batch changed to the table at ``path``; ``derive`` turns it into the rows to keep."""
    def write(rows: DataFrame, batch: int) -> None:
        derive(rows).withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(path)

    return (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def _sales_by_date(stream: DataFrame) -> DataFrame:
    """The distinct valid sales of each parcel and date; a repeated sale falls together with the first."""
    return stream.where(invalid_reason().isNull()).groupBy("parcelid", "transactiondate").agg(
        F.collect_set(F.struct(*SALE_FIELDS)).alias("sales"))


def _latest(changes: DataFrame, value: str) -> DataFrame:
    """Each parcel's newest ``value`` of its latest date; earlier dates never count, however late they arrive."""
    return changes.groupBy("parcelid").agg(F.max_by(value, F.struct("transactiondate", "batch")).alias(value),
                                           F.max("transactiondate").alias("transactiondate"))


def start_latest(spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep each parcel's sales on its latest date; processes every file present and then stops."""
    return _start(_sales_by_date(sale_stream(spark, source, files_per_batch)), path, checkpoint)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return _latest(spark.read.parquet(path), "sales").select("parcelid", "transactiondate", F.inline("sales")).select(
        *schemas.PARCEL_TXNS.fieldNames())


def start_extract(spark: SparkSession, source: str, parcels: DataFrame, lookups: dict, path: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the extract rows of each parcel; processes every file present and then stops.

    A parcel whose latest sale gives no row, being after the cutoff or of no suitable home, has an empty
    list, which takes the place of its earlier rows.
    """
    def homes(changed: DataFrame) -> DataFrame:
        newest = changed.groupBy("parcelid").agg(F.max("transactiondate").alias("transactiondate"))
        sales = changed.select("parcelid", "transactiondate", F.inline("sales"))
        rows = ex.build_extract(parcels.join(newest.select("parcelid"), "parcelid", "left_semi"), sales, lookups)
        kept = rows.groupBy("parcelid").agg(F.collect_list(F.struct(*schemas.EXTRACT_COLUMNS)).alias("homes"))
        return newest.join(kept, "parcelid", "left").withColumn("homes", F.coalesce("homes", F.array()))

    return _start(_sales_by_date(sale_stream(spark, source, files_per_batch)), path, checkpoint, homes)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return _latest(spark.read.parquet(path), "homes").select(F.inline("homes")).select(*schemas.EXTRACT_COLUMNS)


def start_monitor(spark: SparkSession, source: str, predictions: DataFrame, baseline: float, path: str, checkpoint: str,
                  after=preset.SALE_CUTOFF, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep monthly sums of the errors on sales after a date; processes every file present and then stops.

    ``predictions`` has one row per ``parcelid`` with its ``predicted`` value; sales without one are left out. A
    sale counts in the month it was sold in, however late it arrives.
    """
    y = F.col(preset.TARGET)
    new = valid_sales(sale_stream(spark, source, files_per_batch)).where(F.col("transactiondate") > F.lit(after))
    sums = new.join(predictions.dropna(), "parcelid").groupBy(F.trunc("transactiondate", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(y).alias("total"), F.sum((y - baseline) * (y - baseline)).alias("from_baseline"),
        F.sum((y - F.col("predicted")) * (y - F.col("predicted"))).alias("from_model"))
    return _start(sums, path, checkpoint)


def read_monitor(spark: SparkSession, path: str) -> DataFrame:
    """Per month the count, mean error, and root mean squared errors of the baseline and the model."""
    sums = F.struct("n", "total", "from_baseline", "from_model")
    newest = spark.read.parquet(path).groupBy("month").agg(F.max_by(sums, "batch").alias("s")).select("month", "s.*")
    return newest.select("month", "n", (F.col("total") / F.col("n")).alias("mean_logerror"),
                         F.sqrt(F.col("from_baseline") / F.col("n")).alias("baseline_rmse"), F.sqrt(F.col("from_model") / F.col("n")).alias("ols_rmse"))
