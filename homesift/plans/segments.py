"""Where the estimate errs: groups of alike homes, spots on the map, and homes that the models never saw."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.functions.special import normal_p_value
from homesift.operators import clean, quantiles, running, segments
from homesift.operators import relational as rel
from homesift.plans import extract, prepare, samples
from homesift.session import save_once, stage_folder
from homesift.sources import tables

CELL_MICRODEGREES = 50_000


def segment_table(rows: DataFrame, columns=preset.SCALED_COLUMNS, target: str = preset.TARGET) -> DataFrame:
    """A tree of three levels of splits grown on train, one row per node, with its means on train and validate."""
    splits = segments.grow(samples.train_of(rows), columns, target)
    means = segments.node_means(rows.where(F.col("split").isin("train", "validate")), splits, target, "split")
    out = [(node, *splits.get(node, (None, None)), *means[node, "train"], *means.get((node, "validate"), (0, None)))
           for node, sample in sorted(means) if sample == "train"]
    return rows.sparkSession.createDataFrame(
        out, "node int, column string, threshold double, n bigint, mean_logerror double, n_validate bigint, mean_logerror_validate double")


def cell_scores(rows: DataFrame, target: str = preset.TARGET) -> DataFrame:
    """Per map cell, how far the share of high errors in it and the eight cells around it is from the overall share.

    An error is high above the median of all. The z-score is that of a draw without replacement.
    """
    median = quantiles.exact_quantiles(rows, [target], [0.5])[(target, None)][0]
    high = (F.col(target) > F.lit(median)).cast("bigint")
    total, all_high = rows.agg(F.count(F.lit(1)), F.sum(high)).first()
    cell = {name: F.floor(F.round(F.col(c) * 1_000_000) / CELL_MICRODEGREES).cast("int") for name, c in (("lat", "latitude"), ("lon", "longitude"))}
    cells = rows.groupBy(*[c.alias(name) for name, c in cell.items()]).agg(F.count(F.lit(1)).alias("n"), F.sum(high).alias("n_high"))
    # Every cell adds its counts to the nine cells it touches; those that hold no row themselves drop out.
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    around = cells.select("*", F.inline(steps)).groupBy((F.col("lat") + F.col("a")).alias("lat_cell"), (F.col("lon") + F.col("b")).alias("lon_cell")).agg(
        F.sum("n").alias("n"), F.sum("n_high").alias("n_high"), F.max((F.col("a") == 0) & (F.col("b") == 0)).alias("own")).where("own")
    share = (all_high or 0) / total if total else 0.0
    n = F.col("n")
    variance = n * share * (1 - share) * (total - n) / max(total - 1, 1)
    z = F.when(variance > 0, (F.col("n_high") - n * share) / F.sqrt(variance))
    return around.select("lat_cell", "lon_cell", "n", "n_high", z.alias("z_score")).withColumn("p_value", normal_p_value(F.col("z_score")))


def mark_hot_spots(scores: DataFrame, rate: float = 0.05) -> DataFrame:
    """Scored cells with the verdict 'high' or 'low' where it holds at the given false discovery rate."""
    cutoff = running.discovery_cutoff(scores, "p_value", rate)
    side = F.when(F.col("z_score") > 0, "high").otherwise("low")
    return scores.withColumn("hot_spot", F.when(F.col("p_value") <= F.lit(cutoff).cast("double"), side))


def single_family_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct single-family record with the numeric features of the prepared rows, unscaled."""
    land_uses = extract.lookup_specs(spark, tables_dir)["propertylandusetype"][0]
    described = tables.read_parcels(spark, tables_dir).join(rel.broadcast_if_small(land_uses), "propertylandusetypeid")
    homes = rel.filter_equals(described, "propertylandusedesc", preset.SINGLE_FAMILY).select(
        "id", "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "fireplacecnt", "garagecarcnt", "garagetotalsqft", "hashottuborspa",
        "latitude", "longitude", "poolcnt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "yearbuilt").dropDuplicates(["id"])
    filled = clean.fill_missing(homes, {c: 0.0 for c in preset.ZERO_FILL_COLUMNS})
    return prepare.derive(filled).select("id", *preset.SCALED_COLUMNS)


# Jobs -------------------------------------------------------------------------------------


def error_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of homes in which the estimate errs alike, checked on sales not used to find them."""
    return segment_table(samples.split(spark, tables_dir))


def error_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells where the estimate errs high or low more often than chance allows."""
    folder = stage_folder(spark, tables_dir, "cell-scores")
    return mark_hot_spots(save_once(spark, folder, lambda: cell_scores(prepare.prepared(spark, tables_dir))))


def sold_home_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the homes behind the prepared rows resemble the other single-family homes, feature by feature."""
    used = prepare.prepared(spark, tables_dir).select(F.col("record_id").alias("id")).distinct().withColumn("used", F.lit(True))
    homes = single_family_features(spark, tables_dir).join(used, "id", "left").withColumn("used", F.coalesce("used", F.lit(False)))
    return running.compare_groups(homes, preset.SCALED_COLUMNS, "used")


with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql", "sold_home_bias.sql"), encoding="utf-8") as _handle:
    SOLD_HOME_BIAS_SQL = f"WITH prepared AS ({prepare.PREPARED_SQL}),\n" + _handle.read()
