"""Tables about the clusters, recomputed from the labelled rows."""

from __future__ import annotations

import numpy as np
import pytest

from homesift import preset
from homesift.plans import clustering


def test_centroids_means_and_names_follow_from_the_labels(spark, sf01):
    rows = clustering.add_cluster_labels(spark, sf01).toPandas()
    train = rows[rows["split"] == "train"]
    centroids = {(r["clustering"], r["cluster"]): r for r in clustering.cluster_centroids(spark, sf01).collect()}
    means = {(r["clustering"], r["cluster"]): r for r in clustering.cluster_group_means(spark, sf01).collect()}
    assert set(centroids) == set(means) and len(means) == sum(k for _, _, k, _ in preset.CLUSTER_SPECS)
    for label, features, _, naming in preset.CLUSTER_SPECS:
        own = {}
        for name, members in train.groupby(label):
            found, x = centroids[label, name], members[features].to_numpy(float)
            own[name] = x.mean(axis=0)
            assert found["size"] == len(x) and found["centroid"] == pytest.approx(own[name].tolist())
            assert found["wcss"] == pytest.approx(((x - own[name]) ** 2).sum())
            y = members["logerror"]
            assert tuple(means[label, name])[2:] == pytest.approx((len(y), y.mean(), y.std()))
        if naming == "compass":
            assert max(own, key=lambda n: own[n][0]) == "north"
            assert sorted(set(own) - {"north"}, key=lambda n: own[n][1]) == ["west", "central", "east"]
        else:
            names = preset.SIZE_NAMES if naming == "size" else ["0", "1", "2"]
            assert sorted(own, key=lambda n: np.sum(own[n])) == names


def test_a_saved_sweep_holds_one_row_per_home(spark):
    rows = [(i, i, float(i % 7), float(i % 11)) for i in range(60)] + [(60, 60, None, 1.0)]
    train = spark.createDataFrame(rows, "record_id long, sale_id long, a double, b double")
    saved = clustering.swept(train, ["a", "b"], [3, 4]).collect()
    assert len(saved) == 60 and all([c.k for c in r.clusters] == [3, 4] for r in saved)
    found = {(r.record_id, r.k): r.cluster for r in clustering.sweep(train, ["a", "b"], [3, 4]).collect()}
    assert found == {(r.record_id, c.k): c.cluster for r in saved for c in r.clusters}
