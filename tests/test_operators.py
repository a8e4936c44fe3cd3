"""Operators against brute-force NumPy versions on small hand-built rows with odd cases."""

from __future__ import annotations

import contextlib
import io
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from homesift.operators import kmeans as km
from homesift.operators import quantiles as qt
from homesift.operators import clean, features, sampling


def _np_quantile(values, p):
    arr = np.sort(np.asarray([v for v in values if v is not None], dtype=float))
    return float(np.quantile(arr, p)) if arr.size else None


def test_exact_quantiles_match_numpy_with_nulls_ties_and_groups(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        g = "a" if i % 3 else "b"
        # Heavy ties, a long tail, a few nulls and negative zeros.
        x = float(rng.integers(0, 4)) if i % 2 else float(rng.lognormal(3, 2))
        y = None if i % 11 == 0 else (-0.0 if i % 97 == 0 else float(rng.normal()))
        rows.append((g, x, y))
    rows.append(("c", None, 7.0))  # a group with one value in y and none in x
    df = spark.createDataFrame(rows, "g string, x double, y double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = qt.exact_quantiles(df, ["x", "y"], probs, by="g")
    for col_i, col in enumerate(["x", "y"]):
        for g in ["a", "b", "c"]:
            vals = [r[col_i + 1] for r in rows if r[0] == g]
            want = [_np_quantile(vals, p) for p in probs]
            have = got[(col, g)]
            for h, w in zip(have, want):
                if w is None:
                    assert h is None
                else:
                    assert h == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_order_statistics_on_a_single_repeated_value(spark):
    df = spark.createDataFrame([(5.0,)] * 500, "x double")
    got = qt.exact_quantiles(df, ["x"], [0.1, 0.5, 0.9])
    assert got[("x", None)] == [5.0, 5.0, 5.0]


def _brute_assign(x, centers):
    d = ((x[:, None, :] - np.asarray(centers)[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_kmeans_fit_is_a_lloyd_fixed_point_with_exact_cost(spark):
    rng = np.random.default_rng(11)
    blobs = [rng.normal(loc, 0.3, size=(200, 2)) for loc in ([0, 0], [3, 3], [0, 4])]
    x = np.vstack(blobs + [np.array([[1.0, 1.0]] * 50)])  # repeated points weigh in
    rows = [tuple(map(float, p)) for p in x] + [(None, 1.0)]  # incomplete rows are skipped
    df = spark.createDataFrame(rows, "a double, b double")
    fit = km.fit_kmeans(df, ["a", "b"], 3, starts=4, max_iter=100)
    assign, d2 = _brute_assign(x, fit.centers)
    assert fit.cost == pytest.approx(float(d2.sum()), rel=1e-9)
    for c in range(3):
        members = x[assign == c]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), fit.centers[c], atol=1e-9)
    # Labels computed in Spark agree with the brute-force nearest centre.
    idx = df.select(km.nearest(["a", "b"], fit.centers).alias("i")).collect()
    assert [r.i for r in idx[:-1]] == list(assign) and idx[-1].i is None


def test_kmeans_with_fewer_points_than_k(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "a double")
    fit = km.fit_kmeans(df, ["a"], 3, starts=2, max_iter=10)
    assert fit.cost == pytest.approx(0.0)
    assert sorted({c[0] for c in fit.centers}) == [1.0, 2.0]


def _indicator_rows(rng, n=400):
    rows = []
    for _ in range(n):
        a, b, c = (int(v) for v in rng.integers(0, 2, size=3))
        y = 0.3 * a - 0.2 * b + 0.05 * a * c + rng.normal(0, 0.1)
        rows.append((float(a), float(b), float(c), float(y)))
    rows.append((1.0, 0.0, 1.0, None))  # no target: not fitted
    return rows


def test_split_sizes_are_exact_disjoint_and_repeatable(spark):
    rows = [(i, i % 7) for i in range(1237)]
    df = spark.createDataFrame(rows, "k long, other int")
    first = sampling.three_way_split(df, ["k"], seed=77)
    second = sampling.three_way_split(df.repartition(5), ["k"], seed=77)
    a = {r.k: r.split for r in first.collect()}
    b = {r.k: r.split for r in second.collect()}
    assert a == b and len(a) == 1237
    train, val, test = sampling.split_sizes(1237)
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validate", "test")}
    assert counts == {"train": train, "validate": val, "test": test}
    assert (train, val, test) == (692, 297, 248)


def test_split_orders_equal_positions_by_a_second_hash(spark, monkeypatch):
    """With only four positions, the exact sizes rest on the second hash."""
    fine = sampling.hash_position

    def coarse(key, seed):
        return F.floor(fine(key, seed) * 4) / 4 if seed == 77 else fine(key, seed)

    monkeypatch.setattr(sampling, "hash_position", coarse)
    df = spark.range(1000).withColumnRenamed("id", "k")
    sizes = {r.split: r["count"] for r in sampling.three_way_split(df, ["k"], seed=77).groupBy("split").count().collect()}
    assert (sizes["train"], sizes["validate"], sizes["test"]) == sampling.split_sizes(1000)


def test_an_emptied_cluster_takes_the_farthest_point(spark):
    rows = [(float(v),) for v in (0, 1, 2, 10, 11, 12, 50)]
    points = km.weighted_points(spark.createDataFrame(rows, "a double"), ["a"])
    # No point is nearest to the third centre.
    centers, costs = km._lloyd(points, ["a"], {0: [[1.0], [11.0], [900.0]]}, 50, 1e-9)
    assert sorted(c[0] for c in centers[0]) == [1.0, 11.0, 50.0]
    assert costs[0] == pytest.approx(4.0)


def test_fits_come_within_one_percent_of_a_long_search(spark):
    """Repeated room counts have many poor optima: compare with 1,500 plain starts in NumPy."""
    rng = np.random.default_rng(8)
    baths = np.clip(np.round(rng.gamma(5, 0.45, 4000) * 2) / 2, 0, 9)
    beds = np.clip(np.round(baths * 0.6 + rng.normal(1.8, 0.9, 4000)), 0, 10)
    df = spark.createDataFrame(list(zip(baths.tolist(), beds.tolist())), "a double, b double")
    fits = km.fit_kmeans_many(df, ["a", "b"], [3, 6, 9])
    x, w = np.unique(np.stack([baths, beds], axis=1), axis=0, return_counts=True)
    for k, fit in fits.items():
        best = np.inf
        for _ in range(1500):
            centers = x[rng.choice(len(x), k, replace=False, p=w / w.sum())]
            for _ in range(40):
                member = _brute_assign(x, centers)[0]
                moved = np.array([np.average(x[member == c], axis=0, weights=w[member == c])
                                  if (member == c).any() else centers[c] for c in range(k)])
                if np.array_equal(moved, centers):
                    break
                centers = moved
            best = min(best, float(_brute_assign(x, centers)[1] @ w))
        assert fit.cost <= best * 1.01
        assert len(set(_brute_assign(x, np.array(fit.centers))[0])) == k


def test_missing_thresholds_round_half_to_even_and_count_columns_after_rows(spark):
    """Both thresholds are round(2.5) = 2; column c reaches it only with a row that is dropped first."""
    rows = [(1, 1, None, None, None), (2, None, None, None, 1), (None, None, 1, None, None),
            (4, 4, 1, None, None), (None,) * 5]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    kept = clean.missing_thresholds(df, 0.5, 0.5)
    assert kept.columns == ["a", "b"]
    assert sorted(map(tuple, kept.collect())) == [(1, 1), (2, None), (4, 4)]


def test_blocks_of_points_give_the_sums_of_single_points(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(0, 1, (3000, 2)), rng.normal(6, 2, (2000, 2))])
    points = km.weighted_points(spark.createDataFrame(x.tolist(), "a double, b double"), ["a", "b"])
    centers = np.array([[0.0, 0.0], [6.0, 6.0], [2.0, 5.0]])
    blocks = km._blocks(points, ["a", "b"])
    bounds = blocks.select("low0", "low1", "high0", "high1").toPandas().to_numpy()
    # Most blocks need no look at their points.
    assert (km._whole(bounds[:, :2], bounds[:, 2:], centers) >= 0).mean() > 0.5
    d = ((x[:, None] - centers) ** 2).sum(axis=2)
    rows = sorted(km._round_sums(blocks, ["a", "b"], {0: centers.tolist()}), key=lambda r: r.c)
    assert rows[0].cost == pytest.approx(d.min(axis=1).sum())
    for r in rows:
        own = x[d.argmin(axis=1) == r.c]
        assert (r.w, r.s0, r.s1) == (len(own), pytest.approx(own[:, 0].sum()), pytest.approx(own[:, 1].sum()))


def test_one_job_advances_a_fit_by_many_exact_rounds(spark, monkeypatch):
    rng = np.random.default_rng(12)
    x = rng.random((20_000, 2))
    points = km.weighted_points(spark.createDataFrame(x.tolist(), "a double, b double"), ["a", "b"]).persist()
    monkeypatch.setattr(km, "BORDER_POINTS", 4000)
    passes, advance = [], km._advance
    monkeypatch.setattr(km, "_advance", lambda *args: passes.append(advance(*args)) or passes[-1])
    centers, costs = km._lloyd(points, ["a", "b"], {0: x[:4].tolist()}, 300, 1e-9)
    member, least = _brute_assign(x, centers[0])
    assert costs[0] == pytest.approx(least.sum(), rel=1e-9)
    for c in range(4):
        assert np.allclose(x[member == c].mean(axis=0), centers[0][c], atol=1e-7)
    rounds, cur = 0, x[:4]
    while rounds < 300:
        member = _brute_assign(x, cur)[0]
        new = np.array([x[member == c].mean(axis=0) for c in range(4)])
        if np.allclose(new, cur, atol=1e-9):
            break
        cur, rounds = new, rounds + 1
    assert len(passes) < rounds / 2
    points.unpersist()


def _longest_method(df) -> int:
    """Bytes of the longest method that Spark generates for ``df``; the JVM leaves those above 8,000 uncompiled."""
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue()))


def test_polynomial_terms_have_right_values_in_short_methods(spark):
    names = [f"x{i}" for i in range(9)]
    rows = [(1, *[float(i + 2) for i in range(9)]), (2, None, *[0.5] * 8)]
    df = spark.createDataFrame(rows, ", ".join(["id long", *[f"{c} double" for c in names]])).coalesce(1)
    terms = features.polynomial_terms(df, names, 3, ["id"])
    assert _longest_method(terms) < 8000
    got = {(r.id, r.term): r.value for r in terms.collect()}
    assert len(got) == 2 * 220
    for row in rows:
        for combo in features.monomials(names, 3):
            factors = [row[i + 1] for i in combo]
            expected = None if None in factors else math.prod(factors)
            assert got[(row[0], features.term_name(names, combo))] == expected


def test_labels_of_many_fits_in_one_projection(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.random((200, 2)), [[0.5, 0.5]]])
    fits = [km.KMeansFit(["a", "b"], [*rng.random((k - 2, 2)).tolist(), [0.25, 0.5], [0.75, 0.5]], 0.0) for k in range(3, 9)]
    df = spark.createDataFrame([*map(tuple, x.tolist()), (None, 1.0)], "a double, b double").coalesce(1)
    labelled = df.select(*[km.cluster_number_expr(fit).alias(f"c{i}") for i, fit in enumerate(fits)])
    assert _longest_method(labelled) < 8000
    got = labelled.collect()
    for i, fit in enumerate(fits):
        numbers = km.numbered_by_position(fit)
        assert [r[i] for r in got] == [*[numbers[c] for c in _brute_assign(x, np.array(fit.centers))[0]], None]


def test_smallest_keys_are_gathered_without_a_share_from_every_task(spark):
    df = spark.range(0, 40_000, 1, 20).select(((F.col("id") * 7919) % 40_000 + 1).cast("double").alias("key"))
    got = sorted(km._smallest(df, "key", 1000)["key"])
    assert got[:1000] == [float(i) for i in range(1, 1001)] and len(got) < 1200
    assert len(km._smallest(df.where("key <= 30"), "key", 1000)) == 30


def test_assignment_in_stretches_equals_the_plain_one():
    rng = np.random.default_rng(5)
    x, centers = rng.integers(0, 9, (20_000, 3)).astype(float), rng.integers(0, 9, (8, 3)).astype(float)
    found, least = km._assign(x, centers)
    d = km.sq_dist(x, centers)
    assert (found == d.argmin(axis=1)).all() and (least == d.min(axis=1)).all()


def test_number_of_tasks_follows_the_rows(spark, monkeypatch):
    monkeypatch.setattr(km, "TASK_ROWS", 10)
    assert km._tasks(spark.range(1000)) == 100
    assert km._tasks(spark.range(3)) == spark.sparkContext.defaultParallelism
