"""Approximate jobs against exact answers: quartiles within the sketch's rank error, distinct
counts within the sketch's relative error, and everything else equal."""

from __future__ import annotations

import numpy as np
import pytest

from homesift import preset
from homesift.plans import extract, profiling, samples

ACCURACY = 10_000


def _within_rank(values: np.ndarray, q: float, p: float) -> bool:
    """``q`` could be the p-quantile of ``values`` up to a rank error of n / ACCURACY."""
    n = len(values)
    eps = 1.0 / ACCURACY + 1.0 / n
    below = np.count_nonzero(values < q) / n
    at_or_below = np.count_nonzero(values <= q) / n
    return below <= p + eps and at_or_below >= p - eps


def test_approx_describe_agrees_with_exact(spark, tables):
    approx = {r.column: r for r in profiling.approx_describe(spark, tables).collect()}
    exact = {r.column: r for r in profiling.describe_numeric(spark, tables).collect()}
    raw = extract.acquire_extract(spark, tables).toPandas()
    assert approx.keys() == exact.keys()
    for column, e in exact.items():
        a = approx[column]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert (a.mean is None and e.mean is None) or a.mean == pytest.approx(e.mean, rel=1e-9, abs=1e-12)
        values = raw[column].dropna().to_numpy(dtype=float)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            if len(values) == 0:
                assert a[name] is None
            else:
                assert _within_rank(values, a[name], p), (column, name)


def test_approx_distinct_counts_are_close(spark, tables):
    raw = extract.acquire_extract(spark, tables).toPandas()
    got = {r[0]: r[1] for r in profiling.approx_distinct_counts(spark, tables).collect()}
    assert list(got) == list(raw.columns)
    for column in raw.columns:
        exact = raw[column].dropna().nunique()
        assert abs(got[column] - exact) <= max(2, 0.06 * exact), (column, got[column], exact)


def test_approx_fences_come_from_quartiles_within_rank_error(spark, tables):
    train = samples.train_of(samples.split(spark, tables)).toPandas()
    rows = {r.column: r for r in samples.approx_iqr_fences(spark, tables).collect()}
    for column in preset.OUTLIER_COLUMNS:
        r = rows[column]
        values = train[column].dropna().to_numpy(dtype=float)
        assert _within_rank(values, r.q1, 0.25) and _within_rank(values, r.q3, 0.75)
        assert r.iqr == pytest.approx(r.q3 - r.q1)
        assert (r.lower_k1_5, r.upper_k1_5) == pytest.approx((r.q1 - 1.5 * r.iqr, r.q3 + 1.5 * r.iqr))
        assert (r.lower_k15, r.upper_k15) == pytest.approx((r.q1 - 15 * r.iqr, r.q3 + 15 * r.iqr))
