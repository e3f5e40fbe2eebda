"""Dashboard figures from day summaries against all readings of each span."""

import datetime as dt
import math

import pytest

from fleetlens.operators import dashboard
from fleetlens.sources import tables
from fleetlens.workspace import run_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_within_their_errors(spark, data_root, folder):
    readings = tables.readings(spark, f"{data_root}/{folder}").select("vehicle_id", "timestamp", "engine_temperature")
    path = f"{run_folder(spark, 'summaries')}/days"
    # Three deliveries; each adds summaries of its own days.
    for part in readings.randomSplit([0.5, 0.3, 0.2], seed=4):
        dashboard.add_summaries(part, path)
    days = {}
    for vehicle, at, temperature in readings.filter("timestamp is not null").collect():
        days.setdefault(at.date(), []).append((vehicle, temperature))
    found = {(r.day, r.span_days): r for r in dashboard.span_figures(dashboard.read_summaries(spark, path)).collect()}
    assert found.keys() == {(day, span) for day in days for span in (1, 7, 28)}
    for (day, span), row in found.items():
        rows = [x for back in range(span) for x in days.get(day - dt.timedelta(days=back), [])]
        vehicles = {v for v, _ in rows if v is not None}
        temperatures = [t for _, t in rows if t is not None and not math.isnan(t)]
        assert row.readings == len(rows) and abs(row.active_vehicles - len(vehicles)) <= 0.05 * len(vehicles)
        for p, value in ((0.5, row.median_temp), (0.99, row.p99_temp)):
            if not temperatures:
                assert value is None
                continue
            assert value in temperatures
            assert sum(t < value for t in temperatures) <= (p + 0.01) * len(temperatures)
            assert sum(t <= value for t in temperatures) >= (p - 0.01) * len(temperatures)
