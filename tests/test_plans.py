"""Physical plans: filters reach the scan, day folders are pruned, and no Python runs per row."""

import contextlib
import io
import re

import pytest

from fleetlens.operators import reports
from fleetlens.plans import batch
from fleetlens.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def test_report_reads_only_the_columns_it_needs(spark, sf):
    plan = plan_text(reports.maintenance_candidates(tables.readings(spark, sf), "2025-03-01", "2025-03-25"))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "location" not in schema and "partition_key" not in schema and "brake_status" not in schema
    assert re.search(r"PushedFilters: \[.*date_partition", plan)


BATCH_QUERIES = [
    "alerts", "stable_alert_ids", "alert_records", "route_alerts", "alerts_by_type", "csv_ingest",
    "encode_messages", "time_columns", "flatten_location", "drop_invalid", "select_readings",
    "retention_tiers", "distinct_values", "flow_audit", "temperature_outliers", "speed_profile",
    "maintenance_candidates", "topic_maintenance_candidates", "daily_fuel_usage", "daily_violations",
    "vehicle_summary", "sensor_distribution", "sensor_distribution_approx", "position_density",
    "vehicle_report", "decode_readings", "driving_patterns", "window_anomalies",
    "maintenance_forecast", "rolling_metrics", "arrival_delays", "duplicate_deliveries",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation_in_plan(spark, sf, name):
    plan = plan_text(getattr(batch, name)(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_report_uses_a_bounded_sort(spark, sf):
    plan = plan_text(batch.temperature_outliers(spark, sf))
    assert "TakeOrderedAndProject" in plan
