"""Segmentations of the scaled samples: the four labelled clusterings, sweeps over k, tests.

Fits see train rows only; labels are one projection over every sample with the fitted
centroids as literals. The labelled samples are saved once, so every later job uses the same
fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift import preset
from homesift.operators import fits as fit_tables
from homesift.operators import stats
from homesift.operators import kmeans as km
from homesift.plans.samples import scale, split, train_of
from homesift.session import save_once, stage_folder

SWEEP_KS = range(3, 9)
ELBOW_KS = range(2, 11)


def cluster_names(fit: km.KMeansFit, naming: str) -> list[str]:
    """The name of each centre by the segmentation's naming rule."""
    if naming == "size":
        return km.size_names(fit, preset.SIZE_NAMES)
    if naming == "index":
        return km.size_names(fit, [str(i) for i in range(len(fit.centers))])
    return km.compass_names(fit)


def _fit_named(train: DataFrame, features: list[str], k: int, naming: str) -> tuple[km.KMeansFit, list[str]]:
    fit = km.fit_kmeans(train, features, k, starts=preset.KMEANS_STARTS, max_iter=preset.KMEANS_MAX_ITER)
    return fit, cluster_names(fit, naming)


def fit_segmentations(train: DataFrame, specs=preset.CLUSTER_SPECS) -> dict[str, tuple[km.KMeansFit, list[str]]]:
    """Fit each segmentation on train and name its clusters.

    The segmentations are independent, so their Lloyd rounds are submitted from one thread
    each and Spark's scheduler runs their small jobs side by side.
    """
    with ThreadPoolExecutor(max_workers=max(len(specs), 1)) as pool:
        futures = {label: pool.submit(_fit_named, train, list(features), k, naming) for label, features, k, naming in specs}
        return {label: future.result() for label, future in futures.items()}


def fit_labels(scaled: DataFrame, specs=preset.CLUSTER_SPECS) -> dict[str, tuple[km.KMeansFit, list[str]]]:
    """The named segmentations of the train rows of ``scaled``."""
    train = train_of(scaled).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_segmentations(train, specs)
    finally:
        train.unpersist()


def add_labels(scaled: DataFrame, fits: dict[str, tuple[km.KMeansFit, list[str]]]) -> DataFrame:
    """The name of the nearest centroid per segmentation; null where one of its inputs is null."""
    return scaled.withColumns({label: km.label_expr(fit, names) for label, (fit, names) in fits.items()})


def label_samples(scaled: DataFrame, specs=preset.CLUSTER_SPECS) -> DataFrame:
    return add_labels(scaled, fit_labels(scaled, specs))


def saved_labels(spark: SparkSession, tables_dir: str) -> dict[str, tuple[km.KMeansFit, list[str]]]:
    """The four segmentations, fitted once per input and code version and then read back."""
    folder = stage_folder(spark, tables_dir, "segmentations")
    build = lambda: fit_tables.segmentation_rows(spark, fit_labels(scale(split(spark, tables_dir))))
    return fit_tables.read_segmentations(save_once(spark, folder, build))


def clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled samples with the four cluster labels, saved once per input and code version."""
    folder = stage_folder(spark, tables_dir, "clustered")
    return save_once(spark, folder, lambda: add_labels(scale(split(spark, tables_dir)), saved_labels(spark, tables_dir)))


def centroid_table(labelled_train: DataFrame, specs=preset.CLUSTER_SPECS) -> DataFrame:
    """Centroid (member mean), size and within-cluster sum of squares of every named cluster."""
    spark = labelled_train.sparkSession
    frames = []
    for label, features, k, _ in specs:
        members = labelled_train.where(F.col(label).isNotNull())
        rows = members.groupBy(label).agg(
            F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]
        ).collect()
        centers = {r[label]: [r[f"m{i}"] for i in range(len(features))] for r in rows}
        wcss_expr = None
        for name, center in centers.items():
            d = sum(((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(features, center)), F.lit(0.0))
            wcss_expr = F.when(F.col(label) == F.lit(name), d) if wcss_expr is None else wcss_expr.when(F.col(label) == F.lit(name), d)
        wcss = {r[label]: r["w"] for r in members.groupBy(label).agg(F.sum(wcss_expr).alias("w")).collect()}
        for r in rows:
            frames.append((label, r[label], k, r["size"], centers[r[label]], float(wcss[r[label]])))
    return spark.createDataFrame(
        frames, "clustering string, cluster string, k int, size bigint, centroid array<double>, wcss double"
    )


def swept(train: DataFrame, features: Sequence[str], ks=SWEEP_KS, keep: Sequence[str] = preset.KEY) -> DataFrame:
    """One row per train row with its cluster for each k in ``clusters``, numbered by ascending centroid position."""
    rows = train.dropna(subset=list(features))
    fits = km.fit_kmeans_many(rows, features, list(ks), starts=preset.KMEANS_STARTS, max_iter=preset.KMEANS_MAX_ITER)
    items = [F.struct(F.lit(k).alias("k"), km.cluster_number_expr(fit).alias("cluster")) for k, fit in fits.items()]
    return rows.select(*keep, F.array(*items).alias("clusters"))


def sweep(train: DataFrame, features: Sequence[str], ks=SWEEP_KS) -> DataFrame:
    """One row per train row and k with its cluster."""
    return swept(train, features, ks).select(*preset.KEY, F.inline("clusters"))


def elbow(train: DataFrame, features: Sequence[str], ks=ELBOW_KS) -> DataFrame:
    """Within-cluster sum of squares of the best fit for each k."""
    spark = train.sparkSession
    fits = km.fit_kmeans_many(train, features, list(ks), starts=preset.KMEANS_STARTS, max_iter=preset.KMEANS_MAX_ITER)
    return spark.createDataFrame([(k, fits[k].cost) for k in ks], "k int, inertia double")


def geo_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geographic sweep, with each row's logerror carried for the tests by k.

    It is saved with one row per home and expanded to one per k when it is read.
    """
    keep = [*preset.KEY, preset.TARGET]
    folder = stage_folder(spark, tables_dir, "geo_sweep")
    build = lambda: swept(train_of(scale(split(spark, tables_dir))), ["latitude", "longitude"], keep=keep)
    return save_once(spark, folder, build).select(*keep, F.inline("clusters"))


# Jobs -------------------------------------------------------------------------------------


def add_cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample labelled with the four named segmentations fitted on scaled train rows."""
    return clustered(spark, tables_dir)


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centroid_table(train_of(clustered(spark, tables_dir)))


def cluster_group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean and sample spread of logerror per cluster of each segmentation on train."""
    train = train_of(clustered(spark, tables_dir)).where(F.col(preset.TARGET).isNotNull())
    labels = [spec[0] for spec in preset.CLUSTER_SPECS]
    items = [F.struct(F.lit(c).alias("clustering"), F.col(c).alias("cluster")) for c in labels]
    long = train.select(preset.TARGET, F.inline(F.array(*items))).where(F.col("cluster").isNotNull())
    return long.groupBy("clustering", "cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(preset.TARGET).alias("mean_logerror"),
        F.stddev_samp(preset.TARGET).alias("std_logerror"),
    )


def cluster_anova_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of logerror across the clusters of three segmentations on train."""
    train = train_of(clustered(spark, tables_dir))
    labels = ["cluster_BedBathSqft", "cluster_BedBath", "cluster_LatLong"]
    items = [F.struct(F.lit(c).alias("clustering"), F.col(c).alias("cluster")) for c in labels]
    long = train.select(preset.TARGET, F.inline(F.array(*items)))
    return stats.anova(long, "cluster", preset.TARGET, by=["clustering"]).select(
        "clustering", F.col("groups").alias("k"), "n", "ssb", "ssw", "f_stat", "p_value", "reject"
    )


def kmeans_sweep_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_sweep(spark, tables_dir).select(*preset.KEY, "k", "cluster")


def kmeans_sweep_age_logerror(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweep(train_of(scale(split(spark, tables_dir))), ["age", "logerror"])


def kmeans_sweep_logerror_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweep(train_of(scale(split(spark, tables_dir))), ["logerror", "sq_ft"])


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia on raw bathroom and bedroom counts for k from 2 to 10."""
    return elbow(train_of(split(spark, tables_dir)), ["bathroomcnt", "bedroomcnt"])


def anova_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ANOVA of logerror across each k's own geographic clusters."""
    rows = geo_sweep(spark, tables_dir)
    return stats.anova(rows, "cluster", preset.TARGET, by=["k"]).select(
        F.lit("geo").alias("clustering"), "k", "n", "ssb", "ssw", "f_stat", "p_value", "reject"
    )


def profile_clusters(labelled_train: DataFrame, raw_train: DataFrame, specs=preset.CLUSTER_SPECS) -> DataFrame:
    """Per clustering and cluster: size, mean of each numeric column in original units, and the
    most common county (ties to the smallest name) with its share of the cluster.

    Labels are unpivoted to one row per (row, clustering) and joined to the unscaled rows on the
    row key; every mean is then one grouped aggregation over the joined rows.
    """
    labels = [spec[0] for spec in specs]
    items = [F.struct(F.lit(c).alias("clustering"), F.col(c).alias("cluster")) for c in labels]
    long = labelled_train.select(*preset.KEY, F.inline(F.array(*items))).where(F.col("cluster").isNotNull())
    joined = long.join(raw_train.select(*preset.KEY, "county", *preset.NUMERIC_COLUMNS), preset.KEY)
    keys = ["clustering", "cluster"]
    means = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in preset.NUMERIC_COLUMNS]
    )
    by_county = joined.where(F.col("county").isNotNull()).groupBy(*keys, "county").agg(F.count(F.lit(1)).alias("k"))
    # One row per cluster and county: a bounded window.
    order = Window.partitionBy(*keys).orderBy(F.col("k").desc(), F.col("county"))
    top = by_county.withColumn("r", F.row_number().over(order)).where(F.col("r") == 1).select(
        *keys, F.col("county").alias("top_county"), F.col("k").alias("top_count")
    )
    return means.join(top, keys, "left").select(
        *keys, "n", *[f"mean_{c}" for c in preset.NUMERIC_COLUMNS], "top_county",
        (F.col("top_count") / F.col("n")).alias("top_county_share"),
    )


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each named cluster of the four segmentations looks like in original units."""
    return profile_clusters(train_of(clustered(spark, tables_dir)), train_of(split(spark, tables_dir)))
