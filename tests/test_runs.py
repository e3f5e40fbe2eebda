"""Trips and incidents against a plain loop, on small made-up rows."""

import datetime as dt
import math
import random

from fleetlens.operators.runs import incidents, trips
from tests.compare import assert_same_rows

READINGS = (
    "vehicle_id string, timestamp timestamp, engine_temperature double, vehicle_speed double, "
    "fuel_level double, location struct<latitude: double, longitude: double>"
)
BASE = dt.datetime(2025, 3, 10, 9, 0, 0)


def runs_of(rows, key, gap):
    """Rows of each run; a run ends where the next row of the same key is more than ``gap`` minutes later."""
    found = {}
    for row in rows:
        own = found.setdefault(key(row), [[]])
        if own[-1] and row[1] - own[-1][-1][1] > dt.timedelta(minutes=gap):
            own.append([])
        own[-1].append(row)
    return [(k, run) for k, own in found.items() for run in own]


def kilometres(a, b):
    """By the angle between the two directions from the Earth's centre."""
    point = lambda p: (math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0])))
    return 6371 * 2 * math.asin(math.dist(point(a), point(b)) / 2)


def test_trips(spark):
    rng = random.Random(5)
    places = [None, (0.0, 0.0), (95.0, 10.0), (None, 10.0), (19.4, -99.1), (19.5, -99.2), (20.0, -99.0)]
    rows, now = [], BASE
    for _ in range(300):
        now += dt.timedelta(seconds=rng.choice([0, 20, 299, 300, 301, 1500]))
        value = lambda: rng.choice([None, math.nan, 50.0, 70.5])
        rows.append((rng.choice(["A", "B"]), now, value(), value(), value(), rng.choice(places)))
    want = []
    seen = {repr(r): r for r in rows}
    for vehicle, run in runs_of(sorted(seen.values(), key=lambda r: r[1]), lambda r: r[0], 5):
        real = lambda k: [r[k] for r in run if r[k] is not None and not math.isnan(r[k])]
        path = sorted((r[1], *r[5]) for r in run if r[5] in places[4:])
        km = sum(kilometres(a[1:], b[1:]) for a, b in zip(path, path[1:], strict=False))
        fuel = max(real(4)) - min(real(4)) if real(4) else None
        want.append((vehicle, run[0][1], run[-1][1], len(run), max(real(3), default=None), max(real(2), default=None), fuel, km))
    rows += [rows[0], (None, BASE, 1.0, 1.0, 1.0, None), ("A", None, 1.0, 1.0, 1.0, None)]
    assert_same_rows(trips(spark.createDataFrame(rows, READINGS)).collect(), want, rel=1e-6)
    assert trips(spark.createDataFrame([], READINGS)).count() == 0


def test_incidents(spark):
    rng = random.Random(6)
    rows, now = [], BASE
    for i in range(300):
        now += dt.timedelta(seconds=rng.choice([0, 60, 600, 601, 1200]))
        rows.append((rng.choice(["A", "B"]), now, rng.choice(["LOW_FUEL", "SPEED_LIMIT"]), f"message {i % 2}", str(i)))
    once = {r[:4]: r for r in rows}
    want = [(*key, run[0][1], run[-1][1], len(run)) for key, run in runs_of(sorted(once, key=lambda r: r[1]), lambda r: (r[0], r[2]), 10)]
    again = [(*r[:4], f"again-{r[4]}") for r in rows[::7]] + [(None, BASE, "LOW_FUEL", "m", "x"), ("A", None, "LOW_FUEL", "m", "y")]
    df = spark.createDataFrame(rows + again, "vehicle_id string, timestamp timestamp, alert_type string, alert_message string, alert_id string")
    assert_same_rows(incidents(df).collect(), want)
