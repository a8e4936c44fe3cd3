"""The nearest earlier events against a full table of distances."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from homesift.operators import nearest

START = dt.date(2016, 1, 1)


def haversine(a, b) -> int:
    lat1, lon1, lat2, lon2 = (math.radians(v) for v in (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(h)))


def made_up_sales(n: int) -> list[tuple[int, dt.date, float, float, float]]:
    """A third of all sales at one place, a grid with many equal distances, and some far away."""
    rnd = random.Random(n)
    rows = []
    for i in rnd.sample(range(10 * n), n):
        day = START + dt.timedelta(days=min(rnd.randrange(200), rnd.randrange(200)))
        kind = rnd.random()
        place = (34.0, -118.0) if kind < 0.33 else (34 + rnd.randrange(9) / 100, -118 + rnd.randrange(9) / 100) if kind < 0.9 else (
            rnd.uniform(-89, 89), rnd.choice([-179.99, 179.99, 0.0]))
        rows.append((i, day, *place, float(i % 7)))
    return rows


@pytest.mark.parametrize(("least_block", "n"), [(4, 400), (256, 1500)])
def test_neighbours_equal_the_full_table(spark, monkeypatch, least_block, n):
    monkeypatch.setattr(nearest, "LEAST_BLOCK", least_block)
    rows = made_up_sales(n)
    points = spark.createDataFrame(rows, "id long, date date, latitude double, longitude double, value double")
    odd = spark.createDataFrame([(-1, None, 34.0, -118.0), (-2, START, None, 1.0), (-3, dt.date(2030, 1, 1), 34.0, -118.0), (-4, dt.date(1990, 1, 1), 34.0, -118.0)],
                                "event long, date date, latitude double, longitude double")
    events = points.select(points.id.alias("event"), "date", "latitude", "longitude").unionAll(odd)
    found = {r["event"]: [tuple(v) for v in r["neighbours"]] for r in nearest.nearest_earlier(events, points, 5).collect()}
    asked = [(i, d, a, b) for i, d, a, b, _ in rows] + [(-3, dt.date(2030, 1, 1), 34.0, -118.0)]
    expected = {}
    for i, day, lat, lon in asked:
        near = sorted((haversine((lat, lon), (a, b)), j, v) for j, d, a, b, v in rows if d < day)
        if near:
            expected[i] = near[:5]
    assert found == expected


def test_no_points_and_no_events(spark):
    points = spark.createDataFrame([(1, START, 1.0, 2.0, 3.0)], "id long, date date, latitude double, longitude double, value double")
    events = points.withColumnRenamed("id", "event")
    assert nearest.nearest_earlier(events, points).collect() == []
    assert nearest.nearest_earlier(events, points.where("false")).collect() == []
    assert nearest.nearest_earlier(events.where("false"), points).collect() == []


def test_blocks_do_not_grow_with_the_points(spark, monkeypatch):
    """Made-up sales: four times as many points are cut into more blocks, not into larger ones."""
    monkeypatch.setattr(nearest, "LEAST_BLOCK", 16)
    largest = []
    cut = nearest._cut_into_blocks

    def seen(*args):
        blocks = cut(*args)
        largest.append(max(len(r["id"]) for r in blocks.select("id").collect()))
        return blocks

    monkeypatch.setattr(nearest, "_cut_into_blocks", seen)
    for n in (500, 2000):
        points = spark.createDataFrame(made_up_sales(n), "id long, date date, latitude double, longitude double, value double")
        assert nearest.nearest_earlier(points.withColumnRenamed("id", "event"), points, 5).count() > 0
    assert largest == [16, 16]
