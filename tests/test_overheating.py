"""Overheating warnings: what a minute's probability may depend on, and how well it ranks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.overheating import OverheatModel, overheat_warnings
from fleetlens.plans import batch, params
from fleetlens.schemas import READING
from fleetlens.sources import tables

NOW = dt.datetime(2025, 3, 20)


def reading(minutes, temperature, vehicle="V"):
    """A made-up reading so many minutes after the model has learnt."""
    return (vehicle, NOW + dt.timedelta(minutes=minutes), temperature, 60.0, 50.0, False, None)


def rated(spark, rows):
    found = overheat_warnings(spark.createDataFrame(rows, READING), params.LEARN_UNTIL)
    return {(r.vehicle_id, round((r.minute_start - NOW).total_seconds() / 60)): (r.overheats, r.probability) for r in found.collect()}


def history():
    """Engines that pass 90 degrees a few minutes after 85, and others that stay cool."""
    rows = []
    for trip in range(1, 30):
        for minute in range(8):
            rows.append(reading(minute - 60 * trip, 70.0 + 3.2 * minute, "hot"))
            rows.append(reading(minute - 60 * trip, 70.0 + minute % 3, "cool"))
    return rows


def test_outcome_of_each_minute(spark):
    rows = [*history(), reading(0, 80.0), reading(0.5, 90.0), reading(5, 91.0), reading(6, 80.0), reading(12, 80.0), reading(13, None), reading(14, float("nan")), reading(17, 90.0), reading(30, 70.0)]
    found = rated(spark, [*rows, (None, NOW, 95.0, 1.0, 1.0, False, None), ("V", None, 95.0, 1.0, 1.0, False, None)])
    assert {minute: overheats for (_, minute), (overheats, _) in found.items()} == {0: True, 6: None, 12: False, 17: None, 30: None}
    assert all(0 <= p <= 1 for _, p in found.values())
    assert found["V", 0][1] > found["V", 30][1]


def test_later_readings_change_no_probability(spark):
    rows = [*history(), *(reading(m, 78.0 + m) for m in range(12))]
    before = rated(spark, rows)
    after = rated(spark, [*rows, *(reading(m + 0.5, 99.0) for m in range(12, 40)), *(reading(m, 120.0, "new") for m in range(30))])
    assert before and all(after[key][1] == pytest.approx(p, abs=1e-12) for key, (_, p) in before.items())


def test_past_without_a_case_gives_its_share(spark):
    assert rated(spark, [reading(0, 80.0)]) == {("V", 0): (None, 0.5)}
    cool = [reading(m - 50, 70.0) for m in range(10)]
    assert rated(spark, [*cool, reading(0, 80.0)])["V", 0][1] == pytest.approx(1 / 11)
    assert rated(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_readings_are_ranked_well(spark, data_root, folder):
    rows = batch.overheat_warning(spark, f"{data_root}/{folder}").collect()
    yes, no = ([r.probability for r in rows if r.overheats is outcome] for outcome in (True, False))
    better = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert len(yes) >= 20 and len(no) >= 20 and better >= 0.7 * len(yes) * len(no)
    # One row per vehicle and minute without a reading above the limit.
    minute = F.date_trunc("minute", "timestamp")
    temps = tables.readings(spark, f"{data_root}/{folder}").filter("vehicle_id is not null and timestamp is not null and engine_temperature is not null and not isnan(engine_temperature)")
    quiet = temps.groupBy("vehicle_id", minute.alias("m")).agg(F.max("engine_temperature").alias("t")).filter(F.col("t") <= OverheatModel().limit)
    assert {(r.vehicle_id, r.minute_start) for r in rows} == {(r.vehicle_id, r.m) for r in quiet.filter("m >= timestamp'2025-03-20 00:00:00'").collect()} and len(rows) == len({(r.vehicle_id, r.minute_start) for r in rows})
