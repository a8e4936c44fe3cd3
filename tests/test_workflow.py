"""Workflow jobs on the sf0.01 tables, each checked by recomputing its result from collected rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from homesift import preset
from homesift.operators import sampling
from homesift.plans import clustering, prepare, samples


@pytest.fixture(scope="module")
def split_rows(spark, sf01) -> pd.DataFrame:
    return samples.split_prepared(spark, sf01).toPandas()


def test_split_keeps_every_prepared_row_once_with_exact_sizes(spark, sf01, split_rows):
    prepared = prepare.prepare_extract(spark, sf01).toPandas()
    assert len(split_rows) == len(prepared)
    assert not split_rows.duplicated(preset.KEY).any()
    assert set(map(tuple, split_rows[preset.KEY].values)) == set(map(tuple, prepared[preset.KEY].values))
    train, val, test = sampling.split_sizes(len(prepared))
    assert split_rows["split"].value_counts().to_dict() == {"train": train, "validate": val, "test": test}


def test_scaling_uses_train_ranges(spark, sf01, split_rows):
    ranges = {r.column: r for r in samples.scaler_ranges(spark, sf01).collect()}
    train = split_rows[split_rows.split == "train"]
    scaled = samples.scale_splits(spark, sf01).toPandas().set_index(preset.KEY).sort_index()
    raw = split_rows.set_index(preset.KEY).sort_index()
    for c in preset.SCALED_COLUMNS:
        lo, hi = train[c].min(), train[c].max()
        assert ranges[c].min == pytest.approx(lo) and ranges[c].max == pytest.approx(hi)
        want = (raw[c] - lo) / (hi - lo) if hi > lo else raw[c] * 0.0
        assert np.allclose(scaled[c].to_numpy(dtype=float), want.to_numpy(dtype=float), equal_nan=True)


def test_outlier_removal_matches_train_fences(spark, sf01, split_rows):
    train = split_rows[split_rows.split == "train"]
    kept = samples.remove_outliers_k1_5(spark, sf01).toPandas()
    mask = pd.Series(True, index=split_rows.index)
    for c in preset.OUTLIER_COLUMNS:
        q1, q3 = train[c].dropna().quantile([0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        outside = (split_rows[c] < lo) | (split_rows[c] > hi)
        mask &= ~outside.fillna(False)
    want = set(map(tuple, split_rows.loc[mask, preset.KEY].values))
    assert set(map(tuple, kept[preset.KEY].values)) == want


def test_cluster_labels_are_the_nearest_fitted_centroids(spark, sf01):
    labelled = clustering.add_cluster_labels(spark, sf01).toPandas()
    train = labelled[labelled.split == "train"]
    for label, features, k, _ in preset.CLUSTER_SPECS:
        assert labelled[label].nunique() == k
        # Each centroid is the mean of its train members, and every row of every sample sits
        # nearest its own cluster's centroid.
        centers = train.groupby(label)[features].mean()
        complete = labelled[features].notna().all(axis=1)
        assert labelled.loc[~complete, label].isna().all()
        x = labelled.loc[complete, features].to_numpy(dtype=float)
        d = ((x[:, None, :] - centers.to_numpy()[None, :, :]) ** 2).sum(axis=2)
        nearest = centers.index.to_numpy()[d.argmin(axis=1)]
        assert (nearest == labelled.loc[complete, label].to_numpy()).all()


def _term_value(row, term: str) -> float:
    value = 1.0
    if term == "1":
        return value
    for factor in term.split(" "):
        name, _, power = factor.partition("^")
        value *= float(row[name]) ** int(power or 1)
    return value


def test_cluster_profiles_recompute_from_rows(spark, sf01, split_rows):
    labelled = clustering.add_cluster_labels(spark, sf01).toPandas()
    train = labelled[labelled.split == "train"]
    raw = split_rows[split_rows.split == "train"]
    got = {(r.clustering, r.cluster): r for r in clustering.cluster_profiles(spark, sf01).collect()}
    for label, _, k, _ in preset.CLUSTER_SPECS:
        joined = train[[*preset.KEY, label]].merge(raw, on=preset.KEY)
        for cluster, rows in joined.dropna(subset=[label]).groupby(label):
            r = got[(label, cluster)]
            assert r.n == len(rows)
            for c in preset.NUMERIC_COLUMNS:
                want = rows[c].mean()
                have = getattr(r, f"mean_{c}")
                assert (have is None and np.isnan(want)) or have == pytest.approx(want, rel=1e-9, abs=1e-12)
            counts = rows.county.value_counts()
            top = sorted(counts[counts == counts.max()].index)[0]
            assert r.top_county == top and r.top_county_share == pytest.approx(counts.max() / len(rows))


def test_split_balance_recomputes(spark, sf01, split_rows):
    got = {(r.column, r.split): r for r in samples.split_balance(spark, sf01).collect()}
    assert len(got) == 3 * len(preset.NUMERIC_COLUMNS)
    for c in preset.NUMERIC_COLUMNS:
        for split, rows in split_rows.groupby("split"):
            values = rows[c].dropna().astype(float)
            r = got[(c, split)]
            assert r.n == len(values) and r.mean == pytest.approx(values.mean(), rel=1e-9, abs=1e-12)
            assert (r.q25, r.q50, r.q75) == pytest.approx(tuple(values.quantile([0.25, 0.5, 0.75])), rel=1e-12, abs=1e-12)


def test_county_anova_recomputes(spark, sf01, split_rows):
    from homesift.plans import analysis

    train = split_rows[(split_rows.split == "train")].dropna(subset=["county", "logerror"])
    groups = [g.logerror.to_numpy() for _, g in train.groupby("county")]
    grand = train.logerror.mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(train)
    r = analysis.county_anova(spark, sf01).first()
    assert (r.k, r.n) == (k, n)
    assert r.f_stat == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    assert 0.0 <= r.p_value <= 1.0 and r.reject == (r.p_value < 0.05)
