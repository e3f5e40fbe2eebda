"""Device tracks against a comparison of all positions of an id, on stored readings and on rows made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest

from fleetlens.operators.tracks import _around, device_tracks, run_starts
from fleetlens.sources import tables
from tests.compare import assert_same_rows
from tests.test_runs import kilometres

SCHEMA = "vehicle_id string, timestamp timestamp, location struct<latitude: double, longitude: double>"
BASE = dt.datetime(2025, 3, 10, 9, 0, 0)


def tracks_of(rows):
    places = {}
    for vehicle, at, where in rows:
        if vehicle is None or at is None or where is None or None in tuple(where) or tuple(where) == (0, 0):
            continue
        if abs(where[0]) <= 90 and abs(where[1]) <= 180:
            places.setdefault(vehicle, set()).add((at, *where))
    found = []
    for vehicle, own in places.items():
        left, parts = sorted(own), []
        while left:
            part, new = [], [left.pop(0)]
            while new:
                now = new.pop()
                part.append(now)
                near = [p for p in left if abs(p[0] - now[0]) <= dt.timedelta(minutes=5) and kilometres(p[1:], now[1:]) <= 1 + 200 * abs(p[0] - now[0]).total_seconds() / 3600]
                new += near
                left = [p for p in left if p not in set(near)]
            parts.append((min(part), max(part)[0], len(part)))
        for i, (start, end, n) in enumerate(parts):
            shared = any(i != j and other[0][0] <= end and start[0] <= other[1] for j, other in enumerate(parts))
            found.append((vehicle, start[0], end, start[1], start[2], n, shared))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_readings(spark, data_root, folder):
    readings = tables.readings(spark, f"{data_root}/{folder}")
    want = tracks_of(readings.select("vehicle_id", "timestamp", "location").collect())
    assert want
    assert_same_rows(device_tracks(readings).collect(), want)


def test_edges_of_groups(spark):
    rng = random.Random(8)
    rows = []
    # Around a corner of regions, the date line and both poles; steps of up to 20 km and 6 minutes.
    for vehicle, (lat, lon, wide) in {"A": (19.0, -99.0, 0.2), "B": (10.0, 180.0, 0.2), "C": (89.95, 0.0, 180), "D": (-80.0, 5.0, 1.0), "E": (80.0, -180.0, 1.0)}.items():
        for _ in range(120):
            at = BASE + dt.timedelta(seconds=rng.randrange(0, 9000))
            east = (lon + rng.uniform(-wide, wide) + 180) % 360 - 180
            rows.append((vehicle, at, (min(lat + rng.uniform(-0.2, 0.2), 90.0), east)))
    rows += rows[::9] + [(None, BASE, (1.0, 1.0)), ("A", None, (1.0, 1.0)), ("A", BASE, None), ("A", BASE, (0.0, 0.0)), ("A", BASE, (91.0, 0.0)), ("A", BASE, (None, 1.0))]
    want = tracks_of(rows)
    assert len(want) > 20 and len({row[-1] for row in want}) == 2
    assert_same_rows(device_tracks(spark.createDataFrame(rows, SCHEMA)).collect(), want)
    assert device_tracks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_positions_reach_regions_to_the_north_and_east_only(spark):
    places = spark.createDataFrame([(10.5, 20.5), (10.95, 20.95), (10.05, 20.05), (10.5, 179.95)], "lat double, lon double")
    found = [sorted(map(tuple, r.regions)) for r in places.select(_around(18.0).alias("regions")).collect()]
    assert found == [[(10, 200)], [(10, 200), (10, 201), (11, 200), (11, 201)], [(10, 200)], [(10, 0), (10, 359)]]


def test_a_steady_drive_is_one_run_until_its_groups_change():
    at, lat = np.arange(100) * 1_000_000, 10 + np.arange(100) * 1e-4
    groups = np.repeat([1, 2], 50)
    assert run_starts(at, lat, np.zeros(100), groups, 300_000_000, 1.0, 200.0).tolist() == [0, 50]
    lat[70:] += 1.0  # another device, too far away to be the same one
    assert run_starts(at, lat, np.zeros(100), groups, 300_000_000, 1.0, 200.0).tolist() == [0, 50, 70]


def test_parallel_drives_across_groups(spark):
    # Made-up drives of two devices under one id, through several regions and periods, with repeated and simultaneous readings.
    rows = [("V", BASE + dt.timedelta(seconds=20 * i), (10.7 + 0.003 * i + 2 * k, 20.8 + 0.002 * i)) for i in range(200) for k in range(2)]
    rows += rows[::7]
    want = tracks_of(rows)
    assert [row[-2:] for row in want] == [(200, True)] * 2
    assert_same_rows(device_tracks(spark.createDataFrame(rows, SCHEMA)).collect(), want)
