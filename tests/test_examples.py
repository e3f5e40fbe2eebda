"""Worked examples of the alert rules and window analyses, and their edge cases, on small built rows."""

import datetime as dt
import math

import pytest

from fleetlens.functions.time import with_time_columns
from fleetlens.operators import alerts as al
from fleetlens.operators import quality, reports
from fleetlens.settings import FUEL_RULE, SPEED_RULE, TEMPERATURE_RULE

FLAT = (
    "vehicle_id string, timestamp timestamp, engine_temperature double, vehicle_speed double, "
    "fuel_level double, brake_status boolean, location struct<latitude: double, longitude: double>"
)
T0 = dt.datetime(2025, 3, 25, 13, 45, 30)
QUIET = ("VIN-987654321", T0 + dt.timedelta(seconds=1), 88.2, 75.3, 60.1, True, (19.4327, -99.1333))


def readings(spark, rows):
    return with_time_columns(spark.createDataFrame(rows, FLAT))


def first(temp, speed, fuel):
    return ("VIN-123456789", T0, temp, speed, fuel, False, (19.4326, -99.1332))


def types(df):
    return sorted((r.alert_type, r.severity) for r in df.collect())


def test_time_columns_example(spark):
    df = readings(spark, [first(92.5, 65.7, 45.3), QUIET])
    assert df.select("year", "month", "day").distinct().collect() == [("2025", "03", "25")]
    assert df.filter("vehicle_id = 'VIN-123456789'").first().partition_key == "2025/03/25/13/45"


@pytest.mark.parametrize(
    "values,rule,expected",
    [
        ((95.5, 65.7, 45.3), TEMPERATURE_RULE, ("HIGH_TEMPERATURE", "HIGH")),
        ((92.5, 125.7, 45.3), SPEED_RULE, ("SPEED_LIMIT", "MEDIUM")),
        ((92.5, 65.7, 15.3), FUEL_RULE, ("LOW_FUEL", "LOW")),
    ],
)
def test_single_rule_examples(spark, values, rule, expected):
    df = readings(spark, [first(*values), QUIET])
    assert types(al.detect_alerts(df, [rule])) == [expected]
    assert types(al.detect_alerts(df)) == [("HIGH_TEMPERATURE", "HIGH")]


def test_pipeline_example_one_alert_per_reading(spark):
    rows = [
        ("VIN-123", T0, 105.5, 65.0, 45.3, False, None),
        ("VIN-456", T0, 85.0, 125.0, 15.3, False, None),
        ("VIN-789", T0, 85.0, 65.0, 15.3, False, None),
    ]
    got = {r.vehicle_id: (r.alert_type, r.severity) for r in al.detect_alerts(readings(spark, rows)).collect()}
    assert got == {"VIN-123": ("HIGH_TEMPERATURE", "HIGH"), "VIN-456": ("SPEED_LIMIT", "MEDIUM"), "VIN-789": ("LOW_FUEL", "LOW")}


def test_drop_invalid_example(spark):
    rows = [("VIN-123", None, 105.5, 65.0, 45.3, False, None), ("VIN-456", T0, math.nan, 125.0, 15.3, False, None), QUIET]
    assert [r.vehicle_id for r in quality.drop_invalid(readings(spark, rows)).collect()] == ["VIN-987654321"]


def test_thresholds_are_strict_and_messages_print_doubles(spark):
    rows = [
        ("A", T0, 90.0, 120.0, 20.0, False, None),
        ("B", T0, 91.0, 121.0, 19.0, False, None),
        ("C", T0, None, 125.0, 50.0, False, None),
        ("D", T0, math.nan, 50.0, 50.0, False, None),
        ("E", T0, 50.0, 50.0, math.nan, False, None),
        ("F", T0, 100.0, 50.0, 50.0, False, None),
    ]
    got = {r.vehicle_id: r.alert_message for r in al.detect_alerts(readings(spark, rows)).collect()}
    assert got == {
        "B": "High engine temperature: 91.0°C",
        "C": "Speed limit exceeded: 125.0 km/h",
        "D": "High engine temperature: NaN°C",
        "F": "High engine temperature: 100.0°C",
    }


def minute_rows(values):
    start = dt.datetime(2024, 3, 29, 10, 0, 0)
    return [("VIN-001", start + dt.timedelta(minutes=i), *v) for i, v in enumerate(values)]


def test_daily_reports_sample_size_and_triple_counting(spark):
    day = dt.datetime(2025, 3, 22, 0, 0)
    rows = [("A", day + dt.timedelta(seconds=i), 80.0, 50.0, 50.0, False, None) for i in range(100)]
    rows += [("B", day + dt.timedelta(seconds=i), 80.0, 50.0, 50.0, False, None) for i in range(101)]
    rows += [("C", day, 96.0, 121.0, 19.0, False, None)] * 2
    df = readings(spark, rows)
    fuel = reports.daily_fuel_usage(df, "2025-03-20", "2025-03-25", 100).collect()
    assert [r.vehicle_id for r in fuel] == ["B"]
    [v] = reports.daily_violations(df, "2025-03-20", "2025-03-25", 5).collect()
    assert (v.vehicle_id, v.total_anomalies) == ("C", 6)


def test_validation_lists_violations_in_field_order(spark):
    rows = [
        ("V", dt.datetime(2023, 12, 31, 23, 59), 250.0, -1.0, 101.0, None, (0.0, 0.0)),
        (None, None, math.nan, 50.0, 50.0, True, None),
        ("V", T0, 90.0, 100.0, 50.0, True, (19.43, -99.13)),
    ]
    got = [(r.violations, r.is_valid) for r in quality.validate_readings(spark.createDataFrame(rows, FLAT)).collect()]
    assert got == [
        (["timestamp", "engine_temperature", "vehicle_speed", "fuel_level", "brake_status"], False),
        (["vehicle_id", "timestamp", "engine_temperature", "latitude", "longitude"], False),
        ([], True),
    ]


def test_validation_can_reject_far_future_clock_faults(spark):
    rows = [("V", dt.datetime(2038, 1, 19, 3, 14, 7), 90.0, 100.0, 50.0, True, (19.43, -99.13)), ("V", T0, 90.0, 100.0, 50.0, True, (19.43, -99.13))]
    ranges = quality.ValidRanges(max_timestamp="2025-04-30T00:00:00Z")
    got = [r.violations for r in quality.validate_readings(spark.createDataFrame(rows, FLAT), ranges).collect()]
    assert got == [["timestamp"], []]
    assert [r.violations for r in quality.validate_readings(spark.createDataFrame(rows, FLAT)).collect()] == [[], []]



def test_time_parts_before_1970_and_at_day_edges(spark):
    rows = [
        ("V", dt.datetime(1969, 12, 31, 23, 59, 59, 500000), 1.0, 1.0, 1.0, True, None),
        ("V", dt.datetime(2038, 1, 19, 0, 0, 0), 1.0, 1.0, 1.0, True, None),
        ("V", None, 1.0, 1.0, 1.0, True, None),
    ]
    got = [tuple(r) for r in readings(spark, rows).select("year", "month", "day", "hour", "minute", "date_partition", "partition_key").collect()]
    assert got == [
        ("1969", "12", "31", "23", "59", "1969-12-31", "1969/12/31/23/59"),
        ("2038", "01", "19", "00", "00", "2038-01-19", "2038/01/19/00/00"),
        (None,) * 7,
    ]
