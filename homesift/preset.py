"""The housing workflow's constants: cutoffs, column lists, cluster specs and model names.

Operators take these as parameters; this module is the one place the housing study fixes them.
"""

from __future__ import annotations

import datetime as dt

SALE_CUTOFF = dt.date(2017, 12, 31)
SINGLE_FAMILY = "Single Family Residential"
AS_OF_YEAR = 2017
SPLIT_SEED = 77
TARGET = "logerror"
KEY = ["record_id", "sale_id"]

# Unused property columns dropped by the cleaning step.
UNUSED_COLUMNS = [
    "calculatedbathnbr", "finishedfloor1squarefeet", "finishedsquarefeet12", "regionidcity",
    "landtaxvaluedollarcnt", "taxamount", "rawcensustractandblock", "roomcnt", "regionidcounty",
    "propertycountylandusecode", "regionidzip", "transactiondate", "censustractandblock",
    "threequarterbathnbr", "assessmentyear",
]

# Columns where a missing value means "none": numeric ones take 0, the flag takes '0'.
ZERO_FILL_COLUMNS = ["fireplacecnt", "garagecarcnt", "garagetotalsqft", "hashottuborspa", "poolcnt"]
ZERO_FILL_TEXT_COLUMNS = ["taxdelinquencyflag"]

MAX_NULL_SHARE = 0.05

# County codes and their names.
COUNTY_NAMES = {6037: "LA County", 6059: "Orange County", 6111: "Ventura County"}

# Numeric prepared features scaled with train ranges (everything numeric but the target,
# the ids and the integer flag).
SCALED_COLUMNS = [
    "bathroomcnt", "bedroomcnt", "sq_ft", "fireplacecnt", "garagecarcnt", "garagetotalsqft",
    "hashottuborspa", "latitude", "longitude", "poolcnt", "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt", "age", "taxval_sqft",
]

# Columns checked for interquartile outliers (the scaled ones minus the coordinates).
OUTLIER_COLUMNS = [c for c in SCALED_COLUMNS if c not in ("latitude", "longitude")]

# Numeric prepared columns used by the correlation and distribution summaries.
NUMERIC_COLUMNS = [
    "bathroomcnt", "bedroomcnt", "sq_ft", "fireplacecnt", "garagecarcnt", "garagetotalsqft",
    "hashottuborspa", "latitude", "longitude", "poolcnt", "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt", "logerror", "age", "taxval_sqft",
]

# The four segmentations: label column, inputs, k and naming rule.
CLUSTER_SPECS = [
    ("cluster_BedBath", ["bedroomcnt", "bathroomcnt"], 3, "size"),
    ("cluster_BedBathSqft", ["bedroomcnt", "bathroomcnt", "sq_ft"], 3, "size"),
    ("cluster_BedBathTaxvaluepersqft", ["bedroomcnt", "bathroomcnt", "taxval_sqft"], 3, "index"),
    ("cluster_LatLong", ["latitude", "longitude"], 4, "compass"),
]
SIZE_NAMES = ["low", "mid", "high"]

KMEANS_STARTS = 10
KMEANS_MAX_ITER = 300

# One-hot levels kept for the regressions: every level but the first in sorted order.
CLUSTER_LEVELS = {
    "cluster_BedBath": ["high", "low", "mid"],
    "cluster_BedBathSqft": ["high", "low", "mid"],
    "cluster_BedBathTaxvaluepersqft": ["0", "1", "2"],
    "cluster_LatLong": ["central", "east", "north", "west"],
}
INDICATOR_COLUMNS = [
    f"{label}_{level}" for label, levels in CLUSTER_LEVELS.items() for level in levels[1:]
]

MODEL_COLUMNS = {
    "baseline_mean": "baseline_mean",
    "ols_regression": "OLS_pred",
    "poly_regressor": "poly_pred",
    "LassoLars": "lasso_pred",
}
LASSO_ALPHA = 1.0
POLY_DEGREE = 3
