"""Fits on numeric columns against NumPy on collected rows."""

from __future__ import annotations

import numpy as np
import pytest

from homesift import preset
from homesift.operators import least_squares as ls
from homesift.plans import drivers, samples


def test_a_small_regression_by_hand(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0), (None, 9.0), (9.0, None)], "x double, y double")
    rows = {r["term"]: r for r in ls.regression_table(df, ["x"], "y").collect()}
    assert rows["x"]["coefficient"] == pytest.approx(0.8) and rows["x"]["std_error"] == pytest.approx(0.18**0.5)
    assert rows["x"]["p_value"] == pytest.approx(0.2) and rows["x"]["beta"] == pytest.approx(0.8) and rows["x"]["reject"] is False
    assert rows["intercept"]["coefficient"] == pytest.approx(0.5) and rows["intercept"]["beta"] is None


def test_dependent_terms_and_no_degrees_of_freedom(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(1e6, 3, (40, 2))
    y = x @ [2.0, -1.0] + rng.normal(size=40)
    rows = [(*map(float, a), float(a[0] - 3 * a[1] + 7), 5.0, float(b)) for a, b in zip(x, y, strict=True)]
    df = spark.createDataFrame(rows, "a double, b double, both double, same double, y double").repartition(5)
    got = {r["term"]: r for r in ls.regression_table(df, ["same", "a", "b", "both"], "y").collect()}
    assert [t for t, r in got.items() if r["coefficient"] is None] == ["same", "both"]
    assert tuple(got["both"])[1:] == (None,) * 6
    centred = np.column_stack([np.ones(40), x - x.mean(axis=0)])
    beta, rss, *_ = np.linalg.lstsq(centred, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(centred.T @ centred)) * rss / 37)
    for i, term in enumerate(["a", "b"], 1):
        assert (got[term]["coefficient"], got[term]["std_error"]) == (pytest.approx(beta[i]), pytest.approx(error[i]))
    two = ls.regression_table(df.limit(2), ["a"], "y").collect()
    assert all(r["coefficient"] is not None and r["std_error"] is None and r["p_value"] is None and r["reject"] is None for r in two)
    assert all(tuple(r)[1:] == (None,) * 6 for r in ls.regression_table(df.where("false"), ["a"], "y").collect())


def test_error_drivers_equal_numpy(spark, tables):
    got = {r["term"]: r for r in drivers.error_drivers(spark, tables).collect()}
    rows = samples.split(spark, tables).toPandas().dropna(subset=preset.SCALED_COLUMNS)
    counties = sorted(rows["county"].unique())[1:]
    assert list(got) == ["intercept", *preset.SCALED_COLUMNS, *counties]
    kept = [t for t, r in got.items() if r["coefficient"] is not None and t != "intercept"]
    x = np.column_stack([rows[t] if t in rows else rows["county"] == t for t in kept]).astype(float)
    z = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    assert np.linalg.matrix_rank(z) == len(kept) + 1
    beta, rss, *_ = np.linalg.lstsq(z, rows["logerror"].to_numpy(), rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(z.T @ z)) * rss / (len(z) - z.shape[1]))
    for i, term in enumerate(kept, 1):
        assert got[term]["t_stat"] == pytest.approx(beta[i] / error[i], rel=1e-6)
        assert got[term]["coefficient"] == pytest.approx(beta[i] / x.std(axis=0)[i - 1], rel=1e-6)
        assert got[term]["beta"] == pytest.approx(beta[i] / rows["logerror"].std(ddof=0), rel=1e-6)
