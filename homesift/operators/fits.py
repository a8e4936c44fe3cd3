"""Fitted models as small tables, so that a later job scores new rows without fitting again.

Values are stored as doubles and read back bit for bit: a saved model gives the same labels
and predictions as the one that was fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift.operators.features import MinMaxModel
from homesift.operators.kmeans import KMeansFit
from homesift.operators.regression import LinearModel


def segmentation_rows(spark: SparkSession, fits: dict[str, tuple[KMeansFit, list[str]]]) -> DataFrame:
    """One row per centre, in the order in which ties between centres are resolved."""
    rows = [(label, fit.features, fit.cost, i, name, center) for label, (fit, names) in fits.items()
            for i, (name, center) in enumerate(zip(names, fit.centers, strict=True))]
    return spark.createDataFrame(
        rows, "label string, features array<string>, cost double, position int, name string, centre array<double>")


def read_segmentations(table: DataFrame) -> dict[str, tuple[KMeansFit, list[str]]]:
    found: dict[str, tuple[KMeansFit, list[str]]] = {}
    for r in sorted(table.collect(), key=lambda r: (r.label, r.position)):
        fit, names = found.setdefault(r.label, (KMeansFit(list(r.features), [], r.cost), []))
        fit.centers.append(list(r.centre))
        names.append(r["name"])
    return found


def read_scaler(ranges: DataFrame) -> MinMaxModel:
    """From the rows that ``MinMaxModel.ranges_frame`` gives."""
    return MinMaxModel({r["column"]: (r["min"], r["max"]) for r in ranges.collect()})


def model_rows(spark: SparkSession, models: dict[str, LinearModel]) -> DataFrame:
    rows = [(name, i, term, value) for name, m in models.items() for i, (term, value) in enumerate(m.rows())]
    return spark.createDataFrame(rows, "model string, position int, term string, coefficient double")


def read_models(table: DataFrame) -> dict[str, LinearModel]:
    found: dict[str, LinearModel] = {}
    for r in sorted(table.collect(), key=lambda r: (r.model, r.position)):
        if r.position == 0:
            found[r.model] = LinearModel([], r.coefficient, [])
        else:
            found[r.model].features.append(r.term)
            found[r.model].coefficients.append(r.coefficient)
    return found
