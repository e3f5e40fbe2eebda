"""Watermarks, triggers, restarts and source options of the streaming jobs, on small built topics."""

import datetime as dt
import json

from pyspark.sql import functions as F
from fleetlens.schemas import READING_COLUMNS, TOPIC_RECORD
from fleetlens.settings import StreamSettings
from fleetlens.sources.topic import TopicSource, decode_readings, kafka_options, read_topic
from fleetlens.streaming import jobs
from fleetlens.workspace import run_folder

BASE = dt.datetime(2025, 3, 10, 9, 0, 0)


def record(offset, minutes, vehicle="VIN-000000001", speed=80.0):
    """A topic record made up for the test: one reading, ``minutes`` after 09:00."""
    ts = BASE + dt.timedelta(minutes=minutes)
    payload = {
        "vehicle_id": vehicle,
        "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z",
        "engine_temperature": 91.0,
        "vehicle_speed": speed,
        "fuel_level": 50.0,
        "brake_status": False,
        "location": {"latitude": 19.43, "longitude": -99.13},
    }
    return (0, offset, "vehicle-telemetry", vehicle, json.dumps(payload).encode(), ts + dt.timedelta(seconds=1))


def land(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def test_processing_time_trigger_runs_until_stopped(spark):
    root = run_folder(spark, "trigger")
    landing = f"{root}/landing"
    land(spark, landing, [record(i, i) for i in range(30)])
    settings = StreamSettings(trigger_interval="1 second")
    paths = jobs.PipelinePaths(f"{root}/readings", f"{root}/alerts", f"{root}/ck")
    queries = jobs.start_pipeline(spark, TopicSource(kind="files", path=landing), paths, settings, console=False)
    try:
        for q in queries:
            q.processAllAvailable()
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    assert spark.read.parquet(paths.readings).count() == 30
    assert spark.read.parquet(paths.alerts).count() == 30


def test_restart_on_the_same_checkpoint_adds_only_new_records(spark):
    root = run_folder(spark, "restart")
    landing, out, ck = f"{root}/landing", f"{root}/readings", f"{root}/ck"
    source = TopicSource(kind="files", path=landing)
    settings = StreamSettings(backfill=True)
    for batch in ([record(i, i) for i in range(10)], [record(i, i) for i in range(10, 25)]):
        land(spark, landing, batch)
        q = jobs.start_parquet_sink(jobs.processed_readings(read_topic(spark, source, settings)), out, ck, settings, ["date_partition"])
        jobs.await_all([q])
    stored = spark.read.parquet(out)
    assert stored.count() == 25 and stored.select("timestamp").distinct().count() == 25


def test_kafka_options_follow_the_settings():
    opts = kafka_options(
        TopicSource(servers="broker:9092", security={"security.protocol": "SSL"}),
        StreamSettings(max_offsets_per_trigger=10_000, min_partitions=10),
    )
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "vehicle-telemetry",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10000",
        "minPartitions": "10",
        "kafka.security.protocol": "SSL",
    }


def test_decode_works_on_a_stream_and_a_batch_alike(spark):
    root = run_folder(spark, "decode-stream")
    landing = f"{root}/landing"
    rows = [record(i, i) for i in range(5)]
    land(spark, landing, rows)
    stream = decode_readings(read_topic(spark, TopicSource(kind="files", path=landing))).select(*READING_COLUMNS)
    q = stream.writeStream.format("memory").queryName("decoded_stream").trigger(availableNow=True).start()
    q.awaitTermination()
    batch = decode_readings(spark.createDataFrame(rows, TOPIC_RECORD)).select(*READING_COLUMNS)
    assert sorted(spark.table("decoded_stream").collect()) == sorted(batch.collect())
    assert spark.table("decoded_stream").filter(F.col("timestamp").isNull()).count() == 0


def test_validated_ingest_quarantines_with_text_and_reasons(spark):
    root = run_folder(spark, "validated")
    landing = f"{root}/landing"
    good = record(0, 1, speed=80.0)
    cold = record(1, 2, speed=80.0)
    cold = cold[:4] + (cold[4].replace(b'"engine_temperature": 91.0', b'"engine_temperature": 20.0'),) + cold[5:]
    # A made-up broken payload for the test.
    broken = (0, 2, "vehicle-telemetry", None, b'{"vehicle_id": "VIN-000000001", "timestamp": "2025-03', BASE)
    land(spark, landing, [good, cold, broken])
    queries = jobs.start_validated_ingest(
        spark, TopicSource(kind="files", path=landing), f"{root}/valid", f"{root}/quarantine", f"{root}/ck",
        StreamSettings(backfill=True),
    )
    jobs.await_all(queries)
    assert [r.kafka_offset for r in spark.read.parquet(f"{root}/valid").collect()] == [0]
    bad = {r.kafka_offset: r for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert bad[1].violations == ["engine_temperature"] and "20.0" in bad[1].value_text
    assert bad[2].violations[0] == "corrupt_record" and bad[2].value_text.endswith('"2025-03')


def test_one_failing_sink_stops_the_others(spark):
    import pytest
    from pyspark.errors import StreamingQueryException

    root = run_folder(spark, "failing")
    landing = f"{root}/landing"
    land(spark, landing, [record(i, i) for i in range(5)])
    source = TopicSource(kind="files", path=landing)
    steady = StreamSettings(trigger_interval="1 second")
    healthy = jobs.start_parquet_sink(
        jobs.processed_readings(read_topic(spark, source, steady)), f"{root}/readings", f"{root}/ck1", steady, ["date_partition"]
    )

    def fail(batch, batch_id):
        raise RuntimeError("sink unavailable")

    broken = jobs.start_foreach_batch(jobs.processed_readings(read_topic(spark, source, steady)), fail, f"{root}/ck2", steady)
    with pytest.raises(StreamingQueryException):
        jobs.await_all([healthy, broken])
    assert not healthy.isActive and not broken.isActive


def test_bounded_kafka_read_options_and_file_fallback(spark):
    from fleetlens.sources.topic import kafka_batch_options, read_topic_batch

    opts = kafka_batch_options(TopicSource(servers="broker:9092"))
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["subscribe"] == "vehicle-telemetry" and opts["kafka.bootstrap.servers"] == "broker:9092"
    root = run_folder(spark, "topic-batch")
    land(spark, f"{root}/landing", [record(i, i) for i in range(3)])
    assert read_topic_batch(spark, TopicSource(kind="files", path=f"{root}/landing")).count() == 3


def test_window_stream_with_no_closed_window_returns_an_empty_table(spark):
    from fleetlens.plans import streams

    root = run_folder(spark, "open-window")
    land(spark, f"{root}/telemetry_topic.parquet", [record(0, 1), record(1, 2)])
    result = streams.stream_driving_patterns(spark, root)
    assert result.count() == 0
    assert result.columns[:3] == ["window_start", "window_end", "vehicle_id"]


def test_alert_counts_of_a_topic_without_alerts(spark):
    root = run_folder(spark, "no-alerts")
    quiet = [r[:4] + (r[4].replace(b'"engine_temperature": 91.0', b'"engine_temperature": 80.0'),) + r[5:] for r in (record(0, 1), record(1, 2))]
    land(spark, f"{root}/landing", quiet)
    q = jobs.start_alert_counts(spark, TopicSource(kind="files", path=f"{root}/landing"), f"{root}/counts", f"{root}/ck", StreamSettings(backfill=True))
    jobs.await_all([q])
    assert jobs.latest_alert_counts(spark, f"{root}/counts").count() == 0
    assert jobs.latest_alert_counts(spark, f"{root}/never-written").count() == 0



def test_live_application_sets_clock_faults_aside(spark):
    from fleetlens.plans import streams

    root = run_folder(spark, "live")
    years = 13 * 365 * 24 * 60
    ahead = record(9, years)[:5] + (BASE,)  # a made-up clock fault: dated 2038, stored today
    land(spark, f"{root}/telemetry_topic.parquet", [*(record(i, 60 * i) for i in range(5)), ahead])
    found = {(r.output, r.day): r.row_count for r in streams.live_application(spark, root).collect()}
    fault = [day for output, day in found if output == "clock_faults"]
    assert len(fault) == 1 and found["clock_faults", fault[0]] == found["readings", fault[0]] == 1
    assert found["readings", "2025-03-10"] == found["alerts", "2025-03-10"] == 5
    assert {k: v for k, v in found.items() if k[0] in streams.LIVE_ANALYSES} == {("driving_patterns", "2025-03-10"): 4, ("window_anomalies", "2025-03-10"): 4}


def test_published_alerts_and_fleet_status(spark):
    from fleetlens.plans import streams

    root = run_folder(spark, "status")
    rows = [record(0, 5), record(1, 3, speed=130.0), record(2, 4, vehicle="VIN-2"), record(3, 5, speed=99.0), record(4, 5, speed=99.0)]
    land(spark, f"{root}/telemetry_topic.parquet", [*rows, record(9, 13 * 365 * 24 * 60)[:5] + (BASE,)])
    messages = streams.publish_alerts(spark, root).collect()
    assert len(messages) == 6 and {m.topic for m in messages} == {"vehicle-alerts"}
    assert all(m.key == m.vehicle_id and m.alert_message == "High engine temperature: 91.0°C" for m in messages)
    assert len({m.alert_id for m in messages}) == 4
    status = {r.vehicle_id: (r.timestamp, r.vehicle_speed, r.alert_type) for r in streams.fleet_status(spark, root).collect()}
    at = lambda minutes: BASE + dt.timedelta(minutes=minutes)
    assert status == {"VIN-000000001": (at(5), 99.0, "HIGH_TEMPERATURE"), "VIN-2": (at(4), 80.0, "HIGH_TEMPERATURE")}
