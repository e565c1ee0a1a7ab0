"""Neighbours and grid cells on the sphere, against brute force."""

from __future__ import annotations

import math
import random

import pytest

from stationflow.operators.climate_map import cells_near
from stationflow.operators.neighbours import nearest, neighbour_check

from .helpers import readings


def km(a, b):
    """Distance of two (lon, lat)."""
    (x, y), (u, v) = [map(math.radians, p) for p in (a, b)]
    square = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(square, 1)))


def positions():
    """A town, stations all over the world, at both poles, along the date line, and many at one spot."""
    draw = random.Random(3)
    town = [(draw.gauss(13.4, 0.05), draw.gauss(52.5, 0.03)) for _ in range(120)]
    world = [(draw.uniform(-180, 180), math.degrees(math.asin(draw.uniform(-1, 1)))) for _ in range(60)]
    edges = [(180.0, 10.0), (-180.0, 10.2), (179.9, 9.9), (-179.9, 10.1), (0.0, 90.0), (120.0, 89.9), (-60.0, 89.9), (5.0, -90.0), (90.0, 0.0)]
    return [*town, *world, *edges, *[(30.0, -20.0)] * 25]


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_equal_brute_force(spark, k):
    places = positions()
    days = {"2024-01-01": range(len(places)), "2024-01-02": range(0, len(places), 40), "2024-01-03": [7], "2024-01-04": [7, 150]}
    rows = [(i, day, *places[i], float(i)) for day, there in days.items() for i in there]
    points = spark.createDataFrame(rows, "device_id long, day string, lon double, lat double, temperature_c double")
    found = {}
    for r in nearest(points, k).collect():
        found.setdefault((r.day, r.device_id), []).append((r.km, int(r.neighbour_c)))
    for day, there in days.items():
        for i in there:
            wanted = sorted((km(places[i], places[j]), j) for j in there if j != i)[:k]
            got = sorted(found.pop((day, i), []))
            assert [j for _, j in got] == [j for _, j in wanted]
            assert [d for d, _ in got] == pytest.approx([d for d, _ in wanted], abs=1e-4)
    assert not found


def test_stations_without_place_or_value_are_left_out(spark):
    temperatures = {1: 10.0, 2: 12.0, 3: 20.0, 4: 99.0, 5: None, 6: 99.0}
    rows = readings(spark, [dict(reading_id=i, device_id=i, time="2024-01-01 12:00:00", temperature_c=t) for i, t in temperatures.items()])
    places = [(1, 8.0, 50.0), (2, 8.1, 50.0), (3, 8.2, 50.0), (4, 0.0, 0.0), (5, 8.0, 50.1), (6, None, 50.0)]
    devices = spark.createDataFrame(places, "device_id long, lon double, lat double")
    found = {r.device_id: (r.neighbours, r.neighbour_median_c, r.difference_c) for r in neighbour_check(rows, devices).collect()}
    assert found == {1: (2, 16.0, -6.0), 2: (2, 15.0, -3.0), 3: (2, 11.0, 9.0)}
    with pytest.raises(ValueError):
        neighbour_check(rows, devices, 0)


@pytest.mark.parametrize("radius", [60.0, 400.0])
def test_cells_near_equal_brute_force(spark, radius):
    places = [(13.4, 52.5), (179.95, 10.0), (-180.0, -40.0), (20.0, 89.5), (0.0, 90.0), (77.0, -88.9), (10.0, 86.3)]
    stations = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "device_id long, lon double, lat double")
    found = [(r.device_id, r.cell_lon, r.cell_lat) for r in cells_near(stations, radius).collect()]
    centres = [(x / 4 - 179.875, y / 4 - 89.875) for x in range(1440) for y in range(720)]
    wanted = {(i, *c) for i, p in enumerate(places) for c in centres if abs(c[1] - p[1]) < 4 and km(p, c) <= radius}
    assert len(found) == len(set(found)) and set(found) == wanted
