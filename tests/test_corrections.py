"""Published windows are corrected when readings arrive late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.corrections import corrected_windows, first_published, read_window_store, schema_text, store_windows
from fleetlens.plans import batch
from fleetlens.schemas import READING
from fleetlens.sources import tables
from fleetlens.sources.topic import decode_readings
from fleetlens.workspace import run_folder
from tests.compare import assert_same_rows

BASE = dt.datetime(2025, 3, 10, 9)


def reading(minute, speed, delay, vehicle="V"):
    """A made-up reading that the broker stores ``delay`` minutes after its time."""
    at = BASE + dt.timedelta(minutes=minute)
    return (vehicle, at, 80.0, speed, 50.0, False, None, at + dt.timedelta(minutes=delay))


def test_store_after_late_readings(spark):
    analysis = batch.PUBLISHED["driving_patterns"]
    rows = [reading(1, 80.0, 0), reading(2, 110.0, 8), reading(3, 130.0, 8), reading(11, 50.0, 60), reading(21, 60.0, 1), reading(1, 20.0, 30, None)]
    readings = spark.createDataFrame(rows, T.StructType([*READING.fields, T.StructField("broker_ts", T.TimestampType())]))
    path = f"{run_folder(spark, 'windows')}/driving"
    published = first_published(readings, analysis)
    assert store_windows(published, path, 0) == 2
    corrected = corrected_windows(readings, analysis)
    state = {(r.window_start.minute, r.vehicle_id): (r.avg_speed, r.late_readings, r.published) for r in corrected.collect()}
    # A reading stored exactly at the end of the lateness (minute 2 + 8) is not late.
    assert state == {(0, "V"): (320 / 3, 1, True), (10, "V"): (50.0, 1, False), (0, None): (20.0, 1, False)}
    values = corrected.drop("late_readings", "published")
    assert store_windows(values, path, 1) == 3 and store_windows(values, path, 2) == 0
    stored = read_window_store(spark, path, schema_text(values))
    assert_same_rows(stored.collect(), analysis.compute(readings).collect(), rel=0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_windows_equal_a_full_run(spark, data_root, folder):
    found = batch.window_corrections(spark, f"{data_root}/{folder}").cache()
    assert found.count()
    decoded = decode_readings(tables.topic_records(spark, f"{data_root}/{folder}"), keep=("broker_ts",))
    decoded = decoded.filter("timestamp is not null and timestamp <= broker_ts + interval 5 minutes").cache()
    for name, analysis in batch.PUBLISHED.items():
        counts = decoded.groupBy(F.window("timestamp", analysis.size).alias("w"), "vehicle_id").agg(F.count("*").alias("all"), F.collect_list("broker_ts").alias("stored"))
        counts = counts.select("w.start", F.coalesce("vehicle_id", F.lit("-")).alias("v"), "all", F.size(F.filter("stored", lambda t: t > F.col("w.end") + F.expr(f"interval {analysis.lateness}"))).alias("late"))
        want = {(r.start, r.v): (r.late, r.all > r.late) for r in counts.filter("late > 0").collect()}
        got = found.filter(F.col("analysis") == name)
        assert {(r.window_start, r.vehicle_id or "-"): (r.late_readings, r.published) for r in got.collect()} == want
        full = analysis.compute(decoded)
        rows = [r for r in full.collect() if (r.window_start, r.vehicle_id or "-") in want]
        assert_same_rows(got.select(*full.columns).collect(), rows)
