"""What drives the error when all features of a home are considered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.operators import least_squares as ls
from homesift.operators.features import monomials
from homesift.plans.prepare import prepared
from homesift.plans.samples import split, train_of

# The features that the study concludes with.
REPORT_FEATURES = ["bedroomcnt", "bathroomcnt", "sq_ft", "latitude", "longitude", "taxvaluedollarcnt"]


def joint_regression(rows: DataFrame, columns=preset.SCALED_COLUMNS) -> DataFrame:
    """Least squares of logerror on all numeric features and a term per county but the first."""
    used = rows.dropna(subset=[*columns, "county", preset.TARGET])
    counties = sorted(r[0] for r in used.select("county").distinct().collect())[1:]
    terms = used.select(preset.TARGET, *columns, *[(F.col("county") == F.lit(c)).cast("double").alias(c) for c in counties])
    return ls.regression_table(terms, [*columns, *counties], preset.TARGET)


def compare_degrees(rows: DataFrame, features=REPORT_FEATURES, degrees=range(4)) -> DataFrame:
    """Polynomials of rising degree in the homes' own features, fitted on train and compared on all samples.

    One pass reduces each sample to a small factor over the terms of the highest degree; the terms of
    lower degrees are its first columns, so all fits and errors follow from these. The degree with the
    lowest error on validate is chosen, and its gain over the mean is read off on test.
    """
    complete = rows.dropna(subset=[*features, preset.TARGET])
    scaling = ls.fit_scaling(train_of(complete), features)
    samples = ls.factors(complete, scaling, preset.TARGET, max(degrees), by="split")
    out = []
    for degree in degrees if "train" in samples else []:
        kept = samples["train"].independent(len(monomials(features, degree)))
        fit = samples["train"].solve(kept)
        errors = [(f.squared_error(kept, fit) / f.n) ** 0.5 if (f := samples.get(s)) else None for s in ("train", "validate", "test")]
        out.append((degree, len(kept), *errors))
    ranked = [(r[3], r[0]) for r in out if r[3] is not None]
    base = out[0][4] if out else None
    return rows.sparkSession.createDataFrame(
        [(*r, bool(ranked) and r[0] == min(ranked)[1], 1 - r[4] / base if base else None) for r in out],
        "degree int, n_terms int, rmse_train double, rmse_validate double, rmse_test double, chosen boolean, improvement_test double")


# Jobs -------------------------------------------------------------------------------------


def error_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joint regression of logerror with standard errors and tests."""
    return joint_regression(prepared(spark, tables_dir))


def feature_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models of rising degree on the homes' own features against the mean."""
    return compare_degrees(split(spark, tables_dir))
