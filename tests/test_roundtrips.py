"""Round trips through storage and messages give back exactly what went in."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.time import with_time_columns
from fleetlens.plans import batch
from fleetlens.schemas import PROCESSED_COLUMNS, READING_COLUMNS, TOPIC_RECORD
from fleetlens.sources import tables
from fleetlens.sources.topic import decode_readings
from tests.compare import assert_same_rows
from tests.plain_decoder import decode, parse_ts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


def _utc_parts(ts):
    if ts is None:
        return (None,) * 7
    y, m, d, h, mi = (ts.strftime(f) for f in ("%Y", "%m", "%d", "%H", "%M"))
    return (y, m, d, h, mi, f"{y}-{m}-{d}", f"{y}/{m}/{d}/{h}/{mi}")


def test_time_columns_match_python_formatting_in_any_session_zone(spark, sf):
    rows = pq.read_table(f"{sf}/telemetry_topic.parquet", columns=["kafka_partition", "kafka_offset", "value"]).to_pylist()
    expected = []
    for r in rows:
        ts = decode(r["value"])[1]
        expected.append((r["kafka_partition"], r["kafka_offset"], ts, *_utc_parts(ts)))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        actual = batch.time_columns(spark, sf).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(actual, expected, rel=0)


def test_parquet_roundtrip_keeps_schema_and_rows(spark, sf):
    source = tables.readings(spark, sf)
    back = batch.parquet_roundtrip(spark, sf)
    assert back.schema == source.schema
    assert_same_rows(back.collect(), source.collect(), rel=0)


def test_encoded_messages_decode_back_to_the_reading(spark, sf):
    source = tables.readings(spark, sf)
    messages = batch.encode_messages(spark, sf)
    assert messages.filter(F.col("value").isNull()).count() == 0
    records = messages.select(F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"), F.col("key"), F.col("value").cast("binary").alias("value"))
    decoded = decode_readings(records, keep=("key",))
    assert decoded.filter(F.col("corrupt_record").isNotNull()).count() == 0
    assert decoded.filter(~F.col("key").eqNullSafe(F.col("vehicle_id"))).count() == 0
    assert_same_rows(decoded.select(*READING_COLUMNS).collect(), source.select(*READING_COLUMNS).collect(), rel=0)


def test_encoded_alert_messages_parse_back(spark, sf):
    source = {r.alert_id: r for r in tables.alerts(spark, sf).collect()}
    for key, value in batch.encode_alert_messages(spark, sf).collect():
        obj = json.loads(value)
        row = source[obj["alert_id"]]
        assert key == row.vehicle_id
        for f in ("vehicle_id", "alert_type", "alert_message", "severity"):
            assert obj.get(f) == row[f]
        ts = obj.get("timestamp")
        assert (parse_ts(ts) if ts else None) == (row.timestamp.replace(tzinfo=dt.timezone.utc) if row.timestamp else None)


def test_json_archive_reads_back_every_record_by_arrival_day(spark, sf):
    rows = pq.read_table(f"{sf}/telemetry_topic.parquet", columns=["value", "broker_ts"]).to_pylist()
    expected = []
    for r in rows:
        arrived = r["broker_ts"].astimezone(dt.timezone.utc)
        expected.append((*decode(r["value"])[:7], arrived.strftime("%Y"), arrived.strftime("%m"), arrived.strftime("%d")))
    assert_same_rows(batch.json_archive(spark, sf).collect(), expected, rel=0)


def test_minute_layout_returns_the_selected_day(spark, sf):
    processed = with_time_columns(decode_readings(tables.topic_records(spark, sf))).select(*PROCESSED_COLUMNS)
    expected = processed.filter(F.col("date_partition") == "2025-03-25")
    actual = batch.minute_layout_ingest(spark, sf)
    assert actual.count() > 0
    assert_same_rows(actual.collect(), expected.collect(), rel=0)


@pytest.mark.parametrize("times, hours", [(["2025-03-25T07:05:00Z", "2025-03-25T07:05:00Z", "2025-03-25T23:59:59Z", "2025-03-26T07:05:00Z", None], ["07", "07", "23"]), (["2025-03-26T07:05:00Z", None], []), ([], [])])
def test_minute_layout_lists_only_the_selected_day(spark, tmp_path, times, hours):
    at = dt.datetime(2025, 3, 26)
    rows = [(0, i, "made-up", None, json.dumps({"vehicle_id": "V", "timestamp": time}).encode() if time else None, at) for i, time in enumerate(times)]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{tmp_path}/telemetry_topic.parquet")
    actual = batch.minute_layout_ingest(spark, str(tmp_path))
    assert sorted(r.hour for r in actual.collect()) == hours
    assert all("/year=2025/month=03/day=25/" in file for file in actual.inputFiles())
    assert actual.columns == PROCESSED_COLUMNS


UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_stable_alert_ids_repeat_exactly_for_the_same_alert(spark, sf):
    rows = batch.stable_alert_ids(spark, sf).collect()
    again = batch.stable_alert_ids(spark, sf).collect()
    assert sorted(rows) == sorted(again)
    by_id, by_key = {}, {}
    for r in rows:
        assert UUID.match(r.alert_id)
        key = (r.vehicle_id, r.timestamp, r.alert_type)
        assert by_id.setdefault(r.alert_id, key) == key
        assert by_key.setdefault(key, r.alert_id) == r.alert_id


def test_approximate_box_plot_stays_within_rank_error(spark, sf):
    values = {}
    for r in tables.readings(spark, sf).collect():
        if r.vehicle_id is None:
            continue
        for s in ("engine_temperature", "vehicle_speed", "fuel_level"):
            v = r[s]
            if v is not None and v == v:
                values.setdefault((r.vehicle_id, s), []).append(v)
    rows = batch.sensor_distribution_approx(spark, sf).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[(r.vehicle_id, r.sensor)])
        n = len(vals)
        assert r.n == n and r.q1 <= r.median <= r.q3
        tol = max(1, 0.01 * n)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= tol + 1
        lo, hi = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.lower_whisker == min(v for v in vals if v >= lo)
        assert r.upper_whisker == max(v for v in vals if v <= hi)
        assert r.outlier_count == sum(1 for v in vals if v < lo or v > hi)


def test_arrival_delays_count_late_records_per_arrival_day(spark, sf):
    rows = pq.read_table(f"{sf}/telemetry_topic.parquet", columns=["value", "broker_ts"]).to_pylist()
    days = {}
    for r in rows:
        arrived = r["broker_ts"].astimezone(dt.timezone.utc)
        ts = decode(r["value"])[1]
        d = days.setdefault(arrived.strftime("%Y-%m-%d"), [0, 0, 0, 0, 0, 0, 0, 0, None])
        d[0] += 1
        if ts is None:
            continue
        delay = (arrived - ts) / dt.timedelta(seconds=1)
        d[1] += 1
        d[2] += delay < 0
        if delay > 30 * 86400:
            d[3] += 1
            continue
        for i, limit in enumerate((60, 300, 600, 86400)):
            d[4 + i] += delay > limit
        d[8] = delay if d[8] is None else max(d[8], delay)
    expected = [(day, *vals) for day, vals in days.items()]
    assert_same_rows(batch.arrival_delays(spark, sf).collect(), expected, rel=1e-12)


def test_duplicate_deliveries_match_sorting_each_message_group(spark, sf):
    rows = pq.read_table(f"{sf}/telemetry_topic.parquet", columns=["msg_key", "value", "broker_ts"]).to_pylist()
    groups = {}
    for r in rows:
        groups.setdefault((r["msg_key"], r["value"]), []).append(r["broker_ts"].astimezone(dt.timezone.utc))
    days = {}
    for times in groups.values():
        times.sort()
        for i, t in enumerate(times):
            d = days.setdefault(t.strftime("%Y-%m-%d"), [0, 0])
            d[0] += 1
            d[1] += i > 0 and t - times[i - 1] <= dt.timedelta(seconds=30)
    expected = [(day, *v) for day, v in days.items()]
    actual = batch.duplicate_deliveries(spark, sf)
    assert_same_rows(actual.collect(), expected, rel=0)
    assert sum(v[1] for v in days.values()) > 0
