"""Streaming jobs store exactly what the batch operators compute over the same records."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import alerts as al
from fleetlens.operators.quality import with_violations
from fleetlens.plans import streams
from fleetlens.schemas import READING_COLUMNS
from fleetlens.sources import tables
from fleetlens.sources.topic import decode_readings
from fleetlens.streaming.jobs import processed_readings, record_alerts
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def topic(spark, sf):
    return tables.topic_records(spark, sf)


def test_ingest_readings_stores_every_record_once(spark, sf, topic):
    stored = streams.ingest_readings(spark, sf)
    assert stored.columns == processed_readings(topic).columns
    assert_same_rows(stored.collect(), processed_readings(topic).collect(), rel=0)


def test_ingest_alerts_match_batch_rules_with_distinct_ids(spark, sf, topic):
    stored = streams.ingest_alerts(spark, sf)
    expected = record_alerts(processed_readings(topic, keep_offsets=True)).drop("kafka_partition", "kafka_offset")
    assert_same_rows(stored.drop("alert_id").collect(), expected.drop("alert_id").collect(), rel=0)
    assert stored.select("alert_id").distinct().count() == stored.count()


def test_pipeline_counts_each_sink(spark, sf, topic):
    counts = {r.sink: r.row_count for r in streams.telemetry_stream(spark, sf).collect()}
    assert counts["readings"] == topic.count()
    assert counts["alerts"] == al.detect_alerts(processed_readings(topic)).count()


def test_validated_ingest_keeps_only_clean_records(spark, sf, topic):
    stored = streams.validated_ingest(spark, sf)
    checked = with_violations(decode_readings(topic), corrupt="corrupt_record")
    expected = checked.filter("is_valid").withColumn(
        "date_partition", F.date_format(F.col("timestamp"), "yyyy-MM-dd")
    ).select("kafka_partition", "kafka_offset", *READING_COLUMNS, "date_partition")
    assert_same_rows(stored.collect(), expected.collect(), rel=0)
    assert checked.filter(F.col("corrupt_record").isNotNull()).filter(
        F.col("violations")[0] != "corrupt_record"
    ).count() == 0


def test_stream_to_table_is_readable_by_name_with_unique_offsets(spark, sf, topic):
    stored = streams.stream_to_table(spark, sf)
    expected = decode_readings(topic).drop("corrupt_record")
    assert_same_rows(stored.collect(), expected.collect(), rel=0)
    assert stored.select("kafka_partition", "kafka_offset").distinct().count() == stored.count()


def test_stream_alert_routing_matches_batch_routing(spark, sf, topic):
    stored = streams.stream_alert_routing(spark, sf)
    alerts = record_alerts(processed_readings(topic, keep_offsets=True))
    expected = al.route_alerts(
        alerts.select("kafka_partition", "kafka_offset", "vehicle_id", "timestamp", "alert_type", "alert_message", "severity")
    ).select("kafka_partition", "kafka_offset", "topic", "vehicle_id", "timestamp", "alert_type", "alert_message", "severity")
    assert_same_rows(stored.collect(), expected.collect(), rel=0)


def test_stream_alert_counts_match_batch_counts(spark, sf, topic):
    stored = streams.stream_alert_counts(spark, sf)
    expected = al.alert_counts(al.detect_alerts(processed_readings(topic)), "alert_type")
    assert_same_rows(stored.collect(), expected.collect(), rel=0)


def test_live_application_prints_every_alert(spark, data_root, capfd):
    counts = {}
    for row in streams.live_application(spark, f"{data_root}/sf0.001").collect():
        counts[row.output] = counts.get(row.output, 0) + row.row_count
    printed = [line for line in capfd.readouterr().out.splitlines() if " | " in line and ("HIGH_TEMPERATURE" in line or "SPEED_LIMIT" in line or "LOW_FUEL" in line)]
    assert len(printed) == counts["alerts"] > 0


def test_counts_observed_while_streaming_equal_a_recount(spark, sf, topic):
    rows = {r.stage: (r.row_count, r.passed) for r in streams.stream_flow_audit(spark, sf).collect()}
    decoded = decode_readings(topic)
    alerts = al.detect_alerts(processed_readings(topic))
    want = {
        "stored_readings": topic.count(),
        "decoded": decoded.filter("vehicle_id is not null and timestamp is not null").count(),
        "stored_alerts": alerts.count(),
        "critical_alerts": alerts.filter("severity = 'HIGH'").count(),
    }
    assert rows == {stage: (n, n > 0) for stage, n in want.items()}


def test_batch_over_many_days_writes_few_files_per_day(spark, data_root):
    import re

    stored = streams.ingest_readings(spark, f"{data_root}/sf0.01")
    files = {}
    for path in stored.inputFiles():
        day = re.search("date_partition=([^/]+)", path)[1]
        files[day] = files.get(day, 0) + 1
    assert len(files) > 30 and max(files.values()) <= streams.BACKFILL.files_per_folder
