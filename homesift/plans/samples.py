"""Samples of the prepared rows: the split, train ranges, scaled samples and outlier removal."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.operators import clean, features, profile, stats
from homesift.operators import quantiles as Q
from homesift.operators.sampling import three_way_split
from homesift.plans.prepare import PREPARED_SQL, prepared
from homesift.session import save_once, stage_folder


def split_rows(prepared_rows: DataFrame, seed: int = preset.SPLIT_SEED) -> DataFrame:
    return three_way_split(prepared_rows, preset.KEY, seed=seed)


def split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with their sample, saved once so every later job sees the same split."""
    folder = stage_folder(spark, tables_dir, "split")
    return save_once(spark, folder, lambda: split_rows(prepared(spark, tables_dir)))


def train_of(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == F.lit("train"))


def fit_scaler(split_rows_df: DataFrame) -> features.MinMaxModel:
    return features.fit_minmax(train_of(split_rows_df), preset.SCALED_COLUMNS)


def scale(split_rows_df: DataFrame) -> DataFrame:
    return fit_scaler(split_rows_df).transform(split_rows_df)


def iqr_fences(train: DataFrame, columns=preset.OUTLIER_COLUMNS, ks=(1.5, 15.0), exact: bool = True) -> DataFrame:
    """Quartiles of each column on train and the fences ``q1 - k iqr`` and ``q3 + k iqr``."""
    spark = train.sparkSession
    if exact:
        qs = Q.exact_quantiles(train, columns, [0.25, 0.75])
        rows = [(c, *qs[(c, None)]) for c in columns]
    else:
        row = train.agg(*Q.approx_quantile_columns(columns, [0.25, 0.75])).first()
        rows = [(c, *(row[f"__q_{i}"] or [None, None])) for i, c in enumerate(columns)]
    quart = spark.createDataFrame(rows, "column string, q1 double, q3 double")
    iqr = F.col("q3") - F.col("q1")
    out = quart.withColumn("iqr", iqr)
    for k in ks:
        tag = str(k).replace(".", "_").removesuffix("_0")
        out = out.withColumns({
            f"lower_k{tag}": F.col("q1") - F.lit(k) * F.col("iqr"),
            f"upper_k{tag}": F.col("q3") + F.lit(k) * F.col("iqr"),
        })
    return out


def fences_for(train: DataFrame, k: float, columns=preset.OUTLIER_COLUMNS) -> dict[str, tuple[float, float]]:
    qs = Q.exact_quantiles(train, columns, [0.25, 0.75])
    fences = {}
    for c in columns:
        q1, q3 = qs[(c, None)]
        if q1 is not None:
            fences[c] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return fences


# Jobs -------------------------------------------------------------------------------------


def sample_balance(split_rows_df: DataFrame, columns=preset.NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column and sample: non-null count, mean and exact quartiles.

    Moments are one grouped aggregation over the unpivoted rows; quartiles come from
    distributed selection per sample, so no sample is gathered into one task.
    """
    spark = split_rows_df.sparkSession
    samples = ["train", "validate", "test"]
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]
    long = split_rows_df.select("split", F.inline(F.array(*items))).where(F.col("v").isNotNull())
    moments = long.groupBy("column", "split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("v").alias("mean")
    )
    qs = Q.exact_quantiles(split_rows_df, list(columns), [0.25, 0.5, 0.75], by="split", groups=samples)
    quart = spark.createDataFrame(
        [(c, g, *qs[(c, g)]) for c in columns for g in samples],
        "column string, split string, q25 double, q50 double, q75 double",
    )
    return moments.join(F.broadcast(quart), ["column", "split"]).select(
        "column", "split", "n", "mean", "q25", "q50", "q75"
    )


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the three samples are: count, mean and quartiles of every numeric column."""
    return sample_balance(split(spark, tables_dir))


def split_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows split into train, validate and test of fixed, repeatable sizes."""
    return split(spark, tables_dir)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts overall and per sample, with the column count."""
    return profile.table_shape(split(spark, tables_dir))


def scaler_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train ranges used to min-max scale every sample."""
    return fit_scaler(split(spark, tables_dir)).ranges_frame(spark)


def scale_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All samples min-max scaled with train ranges."""
    return scale(split(spark, tables_dir))


def iqr_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interquartile fences of the checked columns on train, k 1.5 and 15."""
    return iqr_fences(train_of(split(spark, tables_dir)))


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interquartile fences from approximate quartiles, for large columns."""
    return iqr_fences(train_of(split(spark, tables_dir)), exact=False)


def remove_outliers_k15(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All samples without rows outside the k = 15 train fences."""
    rows = split(spark, tables_dir)
    return clean.remove_outliers(rows, fences_for(train_of(rows), 15.0))


def remove_outliers_k1_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All samples without rows outside the k = 1.5 train fences."""
    rows = split(spark, tables_dir)
    return clean.remove_outliers(rows, fences_for(train_of(rows), 1.5))


def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql", name), encoding="utf-8") as handle:
        return handle.read()


TABLE_SHAPE_SQL = f"WITH prepared_rows AS ({PREPARED_SQL}),\n" + _sql("table_shape.sql").split("WITH ", 1)[1]


def joint_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes whose bedrooms, bathrooms, area and value per square foot are implausible together.

    Distances are taken from the train rows. The bar is the 99.9% point of the chi-squared
    distribution with 4 degrees of freedom; rows without a distance are no outliers.
    """
    rows = split(spark, tables_dir)
    columns = ["bedroomcnt", "bathroomcnt", "sq_ft", "taxval_sqft"]
    distance = stats.joint_distance(rows.where(F.col("split") == "train"), columns)
    return rows.select(*preset.KEY, "split", distance.alias("distance")).withColumn(
        "outlier", F.coalesce(F.col("distance") * F.col("distance") > F.lit(18.4668), F.lit(False))
    )
