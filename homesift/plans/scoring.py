"""Scores for every single-family home, sold or not, from the models fitted to the sold ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.functions import scalar
from homesift.operators import fits
from homesift.operators import kmeans as km
from homesift.operators import relational as rel
from homesift.operators.features import MinMaxModel
from homesift.operators.regression import LinearModel
from homesift.plans import extract, modeling, samples
from homesift.plans.clustering import add_labels, saved_labels
from homesift.session import save_once, stage_folder
from homesift.sources import tables

LABELS = [label for label, *_ in preset.CLUSTER_SPECS]


@dataclass
class Fitted:
    """All that is needed to score a home: scaling ranges, named centroids and coefficients."""

    scaler: MinMaxModel
    segmentations: dict[str, tuple[km.KMeansFit, list[str]]]
    models: dict[str, LinearModel]


def fitted(spark: SparkSession, tables_dir: str) -> Fitted:
    """The models of the train sample, each fitted once per input and code version and then read back."""
    def save(stage: str, build) -> DataFrame:
        return save_once(spark, stage_folder(spark, tables_dir, stage), build)

    def linear_models() -> DataFrame:
        found = modeling.fitted_models(modeling.encoded(spark, tables_dir))
        return fits.model_rows(spark, {name: found[name] for name in ("ols", "lasso")})

    return Fitted(
        fits.read_scaler(save("ranges", lambda: samples.scaler_ranges(spark, tables_dir))),
        saved_labels(spark, tables_dir),
        fits.read_models(save("coefficients", linear_models)))


def homes(parcels: DataFrame, land_uses: DataFrame, land_use: str = preset.SINGLE_FAMILY) -> DataFrame:
    """Distinct property records of one land use, with the features that the clusters use."""
    features = {
        "sq_ft": F.col("calculatedfinishedsquarefeet"),
        "taxval_sqft": scalar.safe_ratio(F.col("taxvaluedollarcnt"), F.col("calculatedfinishedsquarefeet")),
        "latitude": scalar.rescale(F.col("latitude"), 1_000_000), "longitude": scalar.rescale(F.col("longitude"), 1_000_000)}
    described = parcels.join(rel.broadcast_if_small(land_uses), "propertylandusetypeid")
    return rel.filter_equals(described, "propertylandusedesc", land_use).select(
        "id", "parcelid", "bedroomcnt", "bathroomcnt", *[c.alias(name) for name, c in features.items()]).dropDuplicates(["id"])


def score(rows: DataFrame, models: Fitted) -> DataFrame:
    """Labels and predictions of rows with unscaled features.

    A label is null where one of its inputs is, and both predictions are null where a label is.
    """
    used = {c for fit, _ in models.segmentations.values() for c in fit.features}
    scaler = MinMaxModel({c: r for c, r in models.scaler.ranges.items() if c in used})
    labelled = modeling.encode(add_labels(scaler.transform(rows), models.segmentations))
    complete = F.array_size(F.array_compact(F.array(*LABELS))) == len(LABELS)
    return labelled.withColumns({
        "OLS_pred": F.when(complete, models.models["ols"].predict()), "lasso_pred": F.when(complete, models.models["lasso"].predict())})


def scored_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores as a table, written once per input and code version."""
    def build() -> DataFrame:
        land_uses = extract.lookup_specs(spark, tables_dir)["propertylandusetype"][0]
        return score(homes(tables.read_parcels(spark, tables_dir), land_uses), fitted(spark, tables_dir)).select(
            "id", "parcelid", *LABELS, "OLS_pred", "lasso_pred")

    return save_once(spark, stage_folder(spark, tables_dir, "parcel-scores"), build)


# Jobs -------------------------------------------------------------------------------------


def score_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster labels and predicted error of every single-family property."""
    return scored_parcels(spark, tables_dir)
