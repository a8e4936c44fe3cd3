"""How well the model would have predicted each month, had it been refitted on all sales before it.

Every month needs its own scaling ranges, clusters and regressions. None of them reads the history again:
ranges accumulate from one row per month, the clusterings of all months advance in the same passes over one
table of points, and a single pass then counts every sale in the cells of each month's clusters. The
regressions and their errors follow from those counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.operators import kmeans as km
from homesift.operators import regression as reg
from homesift.plans.clustering import cluster_names
from homesift.plans.prepare import dated

MONTHS = [dt.date(2017, month, 1) for month in range(1, 13)]
RESULT = "month date, n_train bigint, n_test bigint, baseline_rmse double, ols_rmse double, poly_rmse double, lasso_rmse double"


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def _ranges_before(rows: DataFrame, columns: list[str], months: list[int]) -> dict[int, dict[str, tuple[float, float]]]:
    """Per month, (min, divisor) of each column over all earlier rows; months without earlier rows are left out."""
    ends = [f(F.col(c)).alias(f"{c}_{n}") for c in columns for n, f in (("low", F.min), ("high", F.max))]
    by_month = rows.groupBy("month").agg(*ends).toPandas()
    found = {}
    for month in months:
        past = by_month[by_month["month"] < month]
        if len(past):
            found[month] = {}
            for c in columns:
                low, high = past[f"{c}_low"].min(), past[f"{c}_high"].max()
                found[month][c] = (float(low), float(high - low) or 1.0)
    return found


def _codes_by_centre(fit: km.KMeansFit, label: str, naming: str) -> np.ndarray:
    """The indicator bits that each centre of a clustering sets, in the order of the regressions' columns."""
    columns = [f"{label}_{name}" for name in cluster_names(fit, naming)]
    return np.array([1 << preset.INDICATOR_COLUMNS.index(c) if c in preset.INDICATOR_COLUMNS else 0 for c in columns])


def _cells(rows: DataFrame, fits: dict[int, list[tuple[km.KMeansFit, km.View, np.ndarray]]]) -> pd.DataFrame:
    """Count, sum and sum of squares of the target per model month, part (train or test) and indicator cell."""
    size = 1 << len(preset.INDICATOR_COLUMNS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {(month, test): np.zeros((3, size)) for month in fits for test in (False, True)}
        for pdf in batches:
            for month, models in fits.items():
                for test in (False, True):
                    own = pdf[pdf["month"] == month if test else pdf["month"] < month]
                    code = np.zeros(len(own), np.int64)
                    for fit, view, bits in models:
                        x = (own[fit.features].to_numpy(float) - view.low) / view.divisor
                        nearest = km.sq_dist(x, np.array(fit.centers)).argmin(axis=1) if len(x) else np.zeros(0, int)
                        code += np.where(np.isnan(x).any(axis=1), 0, bits[nearest])
                    y = own[preset.TARGET].to_numpy(float)
                    totals[month, test] += [np.bincount(code, weights=v, minlength=size) for v in (np.ones(len(y)), y, y * y)]
        for (month, test), (n, sum_y, sum_yy) in totals.items():
            cell = np.flatnonzero(n)
            yield pd.DataFrame({"month": month, "test": test, "cell": cell, "n": n[cell], "sum_y": sum_y[cell], "sum_yy": sum_yy[cell]})

    sums = ["n", "sum_y", "sum_yy"]
    return rows.mapInPandas(count, "month int, test boolean, cell int, n double, sum_y double, sum_yy double").groupBy(
        "month", "test", "cell").agg(*[F.sum(c).alias(c) for c in sums]).toPandas().sort_values("cell")


def _errors(train: pd.DataFrame, test: pd.DataFrame) -> list[float]:
    """Root mean squared error on ``test`` of the mean, OLS, polynomial and Lasso fits to ``train``."""
    def indicators(cells: pd.DataFrame) -> np.ndarray:
        return (cells["cell"].to_numpy()[:, None] >> np.arange(len(preset.INDICATOR_COLUMNS)) & 1).astype(float)

    cells = reg.Cells(preset.INDICATOR_COLUMNS, indicators(train), *[train[c].to_numpy() for c in ("n", "sum_y", "sum_yy")])
    linear = [reg.ols(cells), reg.lasso(cells, preset.LASSO_ALPHA)]
    ols, lasso = [m.intercept + indicators(test) @ m.coefficients for m in linear]
    poly = test["cell"].map(reg.polynomial_fit(cells, preset.POLY_DEGREE).fitted).to_numpy()
    n, sum_y, sum_yy = (test[c].to_numpy() for c in ("n", "sum_y", "sum_yy"))
    return [float(np.sqrt(max((sum_yy - 2 * p * sum_y + p * p * n).sum() / n.sum(), 0.0))) for p in (cells.mean_y, ols, poly, lasso)]


def backtest(sales: DataFrame, months: Sequence[dt.date] = MONTHS, specs=preset.CLUSTER_SPECS) -> DataFrame:
    """Per month the errors on its sales of models fitted to all earlier ones.

    ``sales`` are prepared rows with their ``transactiondate``; rows without a date or target take no part. A
    month without sales, or without earlier ones, gives no row. Sales of a month or later never change
    that month's fits.
    """
    columns = sorted({c for _, features, _, _ in specs for c in features})
    rows = sales.dropna(subset=["transactiondate", preset.TARGET]).select(
        (F.year("transactiondate") * 12 + F.month("transactiondate") - 1).alias("month"), preset.TARGET,
        *[F.col(c).cast("double").alias(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = _ranges_before(rows, columns, [_number(m) for m in months])

        def fit(spec) -> dict[int, tuple]:
            label, features, k, naming = spec
            views = [km.View(m, *zip(*[r[c] for c in features], strict=True)) for m, r in ranges.items()]
            found = km.fit_kmeans_until(rows, features, k, "month", views, preset.KMEANS_STARTS, preset.KMEANS_MAX_ITER)
            return {v.until: (found[v.until], v, _codes_by_centre(found[v.until], label, naming)) for v in views}

        out = []
        if ranges:
            with ThreadPoolExecutor(max_workers=len(specs)) as pool:
                fits = list(pool.map(fit, specs))
            cells = _cells(rows, {m: [f[m] for f in fits] for m in ranges})
            for month in months:
                train, test = (cells[(cells["month"] == _number(month)) & (cells["test"] == t)] for t in (False, True))
                if len(train) and len(test):
                    out.append((month, int(train["n"].sum()), int(test["n"].sum()), *_errors(train, test)))
        return sales.sparkSession.createDataFrame(out, RESULT)
    finally:
        rows.unpersist()


# Jobs -------------------------------------------------------------------------------------


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the model in each month of 2017, refitted on the sales before that month."""
    return backtest(dated(spark, tables_dir))
