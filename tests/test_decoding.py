"""Decoding topic payloads: Spark's decoder against a plain-Python statement of the rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from fleetlens.plans import batch
from fleetlens.sources.topic import decode_readings
from tests.compare import assert_same_rows
from tests.plain_decoder import decode


def _expected(path):
    rows = pq.read_table(path, columns=["kafka_partition", "kafka_offset", "value"]).to_pylist()
    return [(r["kafka_partition"], r["kafka_offset"], *decode(r["value"])) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_plain_python_over_whole_topic(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    actual = batch.decode_readings(spark, data_dir).collect()
    assert_same_rows(actual, _expected(f"{data_dir}/telemetry_topic.parquet"), rel=0)


# Made-up payloads for the test, covering every decoding rule.
CASES = [
    None,
    b"",
    b"{}",
    b'{"vehicle_id": "VIN-000000001", "timestamp": "2025-03-10T09:41:03.123456+00:00", "engine_temperature": 92.5,'
    b' "vehicle_speed": 100.0, "fuel_level": 15.0, "brake_status": true, "location": {"latitude": 19.4326, "longitude": -99.1332}}',
    b'{"vehicle_id": "VIN-000000002", "timestamp": "2025-03-10T09:41:03Z", "engine_temperature": NaN, "vehicle_speed": "NaN"}',
    b'{"vehicle_id": "VIN-000000003", "engine_temperature": "2.5", "brake_status": 1}',
    b'{"vehicle_id": "VIN-000000004", "timestamp": ""}',
    b'{"vehicle_id": "VIN-000000005", "timestamp": "not-a-time", "fuel_level": 50.0}',
    b'{"vehicle_id": "VIN-000000006", "timestamp": "2025-03',
    b'{"vehicle_id": "VIN-00000000\xff\xfe", "timestamp": "2025-03-10T09:41:03Z"}',
    b'{"timestamp": "1970-01-01T00:00:00Z", "location": null, "extra": {"a": [1, 2]}}',
    b'{"vehicle_id": "VIN-000000007", "location": {"latitude": null, "longitude": 0.0}}',
    b"[1, 2]",
    b"null",
    b'{"vehicle_id": "VIN-000000008"} trailing',
    b"   ",
    b'  {"vehicle_id": "VIN-000000009"}\n',
    b'{"Vehicle_ID": "VIN-000000010", "TIMESTAMP": "2025-03-10T09:41:03Z", "vehicle_speed": 50.0}',
    b'{"vehicle_id": 123, "vehicle_speed": 50.0}',
    b'{"vehicle_id": {"vin": "VIN-000000011"}, "fuel_level": 50.0}',
    b'{"vehicle_id": null, "fuel_level": 50.0}',
]


def test_decode_edge_cases(spark):
    df = spark.createDataFrame([(0, i, c) for i, c in enumerate(CASES)], "kafka_partition int, kafka_offset long, value binary")
    actual = decode_readings(df).collect()
    expected = [(0, i, *decode(c)) for i, c in enumerate(CASES)]
    assert_same_rows(actual, expected, rel=0)
    by_offset = {r.kafka_offset: r for r in actual}
    assert by_offset[3].timestamp == dt.datetime(2025, 3, 10, 9, 41, 3, 123456)
    assert by_offset[3].corrupt_record is None
    assert by_offset[5].engine_temperature is None and by_offset[5].corrupt_record is not None
    assert by_offset[9].vehicle_id == "VIN-00000000��"
    assert all(by_offset[i].corrupt_record is None for i in (0, 1, 2))


def test_decode_does_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame(
        [(0, 0, b'{"timestamp": "2025-03-10 09:41:03"}'), (0, 1, b'{"timestamp": "2025-03-10T23:59:59.5+00:00"}')],
        "kafka_partition int, kafka_offset long, value binary",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = [r.timestamp for r in decode_readings(df).orderBy("kafka_offset").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    plain = [r.timestamp for r in decode_readings(df).orderBy("kafka_offset").collect()]
    assert shifted == plain == [dt.datetime(2025, 3, 10, 9, 41, 3), dt.datetime(2025, 3, 10, 23, 59, 59, 500000)]


def test_flow_audit_counts_each_stage(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = pq.read_table(f"{data_dir}/telemetry_topic.parquet", columns=["value"]).to_pylist()
    decoded = sum(1 for r in rows if (lambda d: d[0] is not None and d[1] is not None)(decode(r["value"])))
    readings = pq.read_metadata(f"{data_dir}/vehicle_telemetry.parquet").num_rows
    alerts = pq.read_table(f"{data_dir}/vehicle_alerts.parquet", columns=["severity"]).to_pylist()
    expected = [
        ("topic", len(rows), True),
        ("decoded", decoded, decoded > 0),
        ("stored_readings", readings, True),
        ("stored_alerts", len(alerts), True),
        ("critical_alerts", sum(1 for a in alerts if a["severity"] == "HIGH"), True),
    ]
    assert_same_rows(batch.flow_audit(spark, data_dir).collect(), expected, rel=0)



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_maintenance_report_matches_sql_over_plain_python_decoding(spark, data_root, folder):
    import duckdb
    import pyarrow as pa

    from fleetlens.plans import sql_text

    data_dir = f"{data_root}/{folder}"
    rows = []
    for r in pq.read_table(f"{data_dir}/telemetry_topic.parquet", columns=["value"]).to_pylist():
        vid, ts, temp, speed, fuel = decode(r["value"])[:5]
        if ts is not None:
            rows.append((vid, temp, speed, fuel, ts.strftime("%Y-%m-%d")))
    names = ["vehicle_id", "engine_temperature", "vehicle_speed", "fuel_level", "date_partition"]
    types = [pa.string(), pa.float64(), pa.float64(), pa.float64(), pa.string()]
    readings = pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, types))})
    con = duckdb.connect()
    con.register("vehicle_telemetry", readings)
    expected = con.execute(sql_text("maintenance_candidates")).fetchall()
    assert_same_rows(batch.topic_maintenance_candidates(spark, data_dir).collect(), expected)
