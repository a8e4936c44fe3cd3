"""Error groups, hot spots and the sold homes' bias, against SQL and plain Python on all rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from homesift import preset
from homesift.operators import running
from homesift.plans import prepare, samples, segments
from tests.oracle import assert_same_rows, duck


def test_sold_home_bias_equals_the_sql(spark, tables):
    assert_same_rows(segments.sold_home_bias(spark, tables), duck(tables), segments.SOLD_HOME_BIAS_SQL, places=9)


def test_distribution_distance_of_small_groups(spark):
    """Made-up values: one column without values in a group, and one without any."""
    rows = [(True, 1.0, None, 5.0), (True, 2.0, None, 6.0), (True, 3.0, None, None),
            (False, 2.0, None, None), (False, 3.0, None, None), (False, 4.0, None, None)]
    frame = spark.createDataFrame(rows, "sold boolean, a double, b double, c double")
    a, b, c = running.compare_groups(frame, ["a", "b", "c"], "sold").collect()
    assert a["d_stat"] == pytest.approx(1 / 3) and a["reject"] is False and (a["mean_used"], a["mean_other"]) == (2.0, 3.0)
    assert tuple(b) == ("b", 0, 0, None, None, None, None)
    assert tuple(c) == ("c", 2, 0, 5.5, None, None, None)


def test_running_totals_cross_bins(spark):
    rng = np.random.default_rng(3)
    pairs = Counter((int(s), float(v)) for s, v in zip(rng.integers(0, 3, 5000), rng.normal(size=5000).round(2)))
    counts = spark.createDataFrame([(s, v, n) for (s, v), n in pairs.items()], "s int, v double, n long").persist()
    found = {(r["s"], r["v"]): r["n"] for r in running.running_totals(counts, ["s"], "v", ["n"], bins=16).collect()}
    assert found == {(s, v): sum(n for (t, w), n in pairs.items() if t == s and w <= v) for s, v in pairs}
    counts.unpersist()


def test_distribution_distance_deals_values_to_more_tasks_as_they_grow(spark, monkeypatch):
    rng = np.random.default_rng(9)
    v, sold = rng.normal(size=3000).round(2), rng.random(3000) < 0.3
    frame = spark.createDataFrame(list(zip(v.tolist(), sold.tolist())), "v double, sold boolean")
    monkeypatch.setattr(running, "TASK_VALUES", 100)
    tasks, totals = [], running.running_totals
    monkeypatch.setattr(running, "running_totals", lambda counts, *a, **k: tasks.append(counts.rdd.getNumPartitions()) or totals(counts, *a, **k))
    found = running.compare_groups(frame, ["v"], "sold").first()
    gaps = [abs((v[sold] <= x).mean() - (v[~sold] <= x).mean()) for x in v]
    assert tasks == [30] and found["d_stat"] == pytest.approx(max(gaps))
    assert (found["n_used"], found["mean_other"]) == (sold.sum(), pytest.approx(v[~sold].mean()))


def test_discovery_cutoff_counts_ties(spark):
    ps = [0.001, 0.02, 0.02, 0.02, 0.9, None]
    frame = spark.createDataFrame([(p,) for p in ps], "p double")
    assert running.discovery_cutoff(frame, "p") == 0.02
    assert running.discovery_cutoff(frame.where("p > 0.5 OR p IS NULL"), "p") is None
    assert running.discovery_cutoff(frame.where("p IS NULL"), "p") is None


def hot_spots(rows):
    median = float(np.median([r["logerror"] for r in rows]))
    cells, high = Counter(), Counter()
    for r in rows:
        cell = tuple(math.floor(round(r[c] * 1_000_000) / 50_000) for c in ("latitude", "longitude"))
        cells[cell] += 1
        high[cell] += r["logerror"] > median
    total, share = len(rows), sum(high.values()) / len(rows)
    out = {}
    for a, b in cells:
        around = [(a + i, b + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        n, h = sum(cells[c] for c in around), sum(high[c] for c in around)
        variance = n * share * (1 - share) * (total - n) / (total - 1)
        z = (h - n * share) / math.sqrt(variance) if variance else None
        out[a, b] = [n, h, z, None if z is None else math.erfc(abs(z) / math.sqrt(2)), None]
    ranked = sorted(v[3] for v in out.values() if v[3] is not None)
    passing = [p for i, p in enumerate(ranked, 1) if p <= 0.05 * i / len(ranked)]
    for v in out.values():
        if passing and v[3] is not None and v[3] <= passing[-1]:
            v[4] = "high" if v[2] > 0 else "low"
    return out


def assert_same_spots(found, rows):
    want = hot_spots(rows)
    got = {(r["lat_cell"], r["lon_cell"]): list(r)[2:] for r in found.collect()}
    assert got.keys() == want.keys()
    for cell, (n, h, z, p, spot) in want.items():
        assert got[cell][:2] == [n, h] and got[cell][4] == spot
        assert got[cell][2:4] == (pytest.approx([z, p], rel=1e-9) if z is not None else [None, None])


def test_hot_spots_equal_plain_python(spark, tables):
    assert_same_spots(segments.error_hot_spots(spark, tables), prepare.prepared(spark, tables).collect())


def test_a_planted_hot_spot_is_found(spark):
    """Made-up errors: high in one corner of the map, low in another, random between."""
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), float(rng.normal() + (3 if a > 34.4 and b > -117.6 else -3 if a < 34.1 and b < -117.9 else 0)))
            for a, b in zip(rng.uniform(34, 34.5, 3000).round(6), rng.uniform(-118, -117.5, 3000).round(6))]
    frame = spark.createDataFrame(rows, "latitude double, longitude double, logerror double").persist()
    spots = segments.mark_hot_spots(segments.cell_scores(frame))
    assert_same_spots(spots, frame.collect())
    assert {r["hot_spot"] for r in spots.collect()} == {"high", "low", None}
    frame.unpersist()


def tree(rows, columns):
    """The same tree by trying every threshold in memory."""
    train = [r for r in rows if r["split"] == "train"]
    y = np.array([r["logerror"] for r in train])
    values = {c: np.array([np.nan if r[c] is None else r[c] for r in train], float) for c in columns}
    members, out = {1: np.ones(len(train), bool)}, {}
    for node in range(1, 16):
        if node not in members:
            continue
        inside, best = members[node], []
        for place, c in enumerate(columns if node < 8 else []):
            for threshold in np.unique(values[c][inside & ~np.isnan(values[c])]):
                left = inside & (values[c] <= threshold)
                right = inside & ~left
                if min(left.sum(), right.sum()) * 20 >= len(train):
                    gain = left.sum() * right.sum() / inside.sum() * (y[left].mean() - y[right].mean()) ** 2
                    best.append((gain, place, threshold))
        top = max((b[0] for b in best), default=0)
        out[node] = (None, None)
        if top > 1e-15:
            _, place, threshold = min((b for b in best if b[0] >= top * (1 - 1e-9)), key=lambda b: b[1:])
            out[node] = (columns[place], threshold)
            left = inside & (values[columns[place]] <= threshold)
            members[2 * node], members[2 * node + 1] = left, inside & ~left
    return {n: (*out[n], int(m.sum()), y[m].mean()) for n, m in members.items()}


def assert_same_tree(found, rows, columns):
    want = tree(rows, columns)
    got = {r["node"]: r for r in found.collect()}
    assert {n: (r["column"], r["threshold"], r["n"]) for n, r in got.items()} == {n: t[:3] for n, t in want.items()}
    assert [got[n]["mean_logerror"] for n in want] == pytest.approx([t[3] for t in want.values()], abs=1e-12)
    for node, r in got.items():
        assert r["column"] is None or r["n_validate"] == got[2 * node]["n_validate"] + got[2 * node + 1]["n_validate"]
    assert got[1]["n_validate"] == sum(r["split"] == "validate" for r in rows)


def test_segments_equal_a_search_in_memory(spark, tables):
    rows = samples.split(spark, tables).collect()
    assert_same_tree(segments.error_segments(spark, tables), rows, preset.SCALED_COLUMNS)


def test_segments_with_nulls_and_ties(spark):
    """Made-up homes: b repeats a, c is null where the error is high, and the target is flat within its groups."""
    rows = [("train" if i % 5 else "validate", float(i % 10), float(i % 10), None if i % 3 == 0 else 1.0, 1.0 if i % 3 == 0 else 0.1 * (i % 10 > 6))
            for i in range(300)]
    frame = spark.createDataFrame(rows, "split string, a double, b double, c double, logerror double")
    found = segments.segment_table(frame, ["a", "b", "c"])
    assert_same_tree(found, frame.collect(), ["a", "b", "c"])
    assert [tuple(r)[1:3] for r in found.orderBy("node").collect()][:2] == [("c", 1.0), ("a", 6.0)]
    assert segments.segment_table(frame.limit(0), ["a", "b", "c"]).count() == 0
