"""Streaming jobs run to completion over the topic table below ``data_dir``.

Each job streams the topic's records through the same code a live deployment
runs, with the backfill trigger so it stops once every record is processed,
and returns what its sink stored, read back as a batch table. Outputs and
checkpoints go to a fresh run folder below the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import windows
from fleetlens.plans import params as P
from fleetlens.functions.time import utc_parts
from fleetlens.schemas import PROCESSED, PROCESSED_COLUMNS, READING, READING_COLUMNS, WIDE_ALERT
from fleetlens.settings import ALERTS_TOPIC, StreamSettings
from fleetlens.sources.catalog import create_external_table
from fleetlens.sources.messages import decode_alert
from fleetlens.sources.tables import table_path
from fleetlens.sources.topic import TopicSource, read_topic, stream_path
from fleetlens.streaming import jobs
from fleetlens.streaming.audit import ObservedCounts
from fleetlens.workspace import run_folder

# Process the whole topic and stop; the topic table is one large file, so
# spread its records over the cores before decoding.
BACKFILL = StreamSettings(backfill=True, spread_files=True, min_partitions=8)

# The window analyses of the live application, with their lateness.
LIVE_ANALYSES = {
    "driving_patterns": (windows.driving_patterns, P.DRIVING_LATENESS),
    "window_anomalies": (windows.window_anomalies, P.ANOMALY_LATENESS),
    "maintenance_forecast": (windows.maintenance_forecast, P.FORECAST_LATENESS),
}


def topic_files(data_dir: str) -> TopicSource:
    """The topic table below ``data_dir`` as a file source of topic records."""
    return TopicSource(kind="files", path=stream_path(table_path(data_dir, "telemetry_topic")))


def read_stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """Processed readings stored by a stream, in the processed column order."""
    return spark.read.schema(PROCESSED).parquet(path).select(*PROCESSED_COLUMNS)


def read_stored_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Wide alerts stored by a stream, in the wide alert column order."""
    return spark.read.schema(WIDE_ALERT).parquet(path).select(*WIDE_ALERT.fieldNames())


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic record into stored processed readings partitioned by day."""
    root = run_folder(spark, "ingest-readings")
    processed = jobs.processed_readings(read_topic(spark, topic_files(data_dir), BACKFILL))
    q = jobs.start_parquet_sink(processed, f"{root}/readings", f"{root}/checkpoints/readings", BACKFILL, ["date_partition"])
    jobs.await_all([q])
    return read_stored_readings(spark, f"{root}/readings")


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topic records into stored wide alerts, with the console as a second sink."""
    root = run_folder(spark, "ingest-alerts")
    source = topic_files(data_dir)
    alerts = jobs.record_alerts(
        jobs.processed_readings(read_topic(spark, source, BACKFILL), keep_offsets=True)
    ).select(*WIDE_ALERT.fieldNames())
    queries = [
        jobs.start_parquet_sink(alerts, f"{root}/alerts", f"{root}/checkpoints/alerts", BACKFILL, ["date_partition"]),
        jobs.start_console(alerts, f"{root}/checkpoints/console", BACKFILL),
    ]
    jobs.await_all(queries)
    return read_stored_alerts(spark, f"{root}/alerts")


def telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole streaming application; one row per stored sink with its row count."""
    root = run_folder(spark, "telemetry-stream")
    paths = jobs.PipelinePaths(f"{root}/readings", f"{root}/alerts", f"{root}/checkpoints")
    jobs.await_all(jobs.start_pipeline(spark, topic_files(data_dir), paths, BACKFILL, console=True))
    readings = read_stored_readings(spark, paths.readings).agg(F.count(F.lit(1)).alias("row_count"))
    alerts = read_stored_alerts(spark, paths.alerts).agg(F.count(F.lit(1)).alias("row_count"))
    return readings.select(F.lit("readings").alias("sink"), "row_count").unionByName(
        alerts.select(F.lit("alerts").alias("sink"), "row_count")
    )


def stream_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the streaming application decoded and stored, counted while it ran; a stage passes when it has some."""
    root = run_folder(spark, "flow-audit")
    paths = jobs.PipelinePaths(f"{root}/readings", f"{root}/alerts", f"{root}/checkpoints")
    counts = ObservedCounts()
    spark.streams.addListener(counts)
    try:
        queries = jobs.start_pipeline(spark, topic_files(data_dir), paths, BACKFILL, console=False)
        jobs.await_all(queries)
        counts.await_reports(queries)
    finally:
        spark.streams.removeListener(counts)
    totals = {stage: 0 for stage in (*jobs.READING_COUNTS, *jobs.ALERT_COUNTS)} | counts.totals()
    return spark.createDataFrame([(stage, n, n > 0) for stage, n in totals.items()], "stage string, row_count bigint, passed boolean")


def live_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming application with its window analyses, fed by one decoded stream; rows per output and UTC day."""
    root = run_folder(spark, "live-application")
    paths = jobs.PipelinePaths(f"{root}/readings", f"{root}/alerts", f"{root}/checkpoints", f"{root}/clock-faults", f"{root}/windows", f"{root}/decoded")
    jobs.await_all(jobs.start_pipeline(spark, topic_files(data_dir), paths, BACKFILL, analyses=LIVE_ANALYSES))
    outputs = {
        "readings": read_stored_readings(spark, paths.readings),
        "alerts": read_stored_alerts(spark, paths.alerts),
        "clock_faults": spark.read.schema(READING).parquet(paths.clock_faults),
    }
    outputs |= {name: read_windows(spark, f"{paths.windows}/{name}", analysis) for name, (analysis, _) in LIVE_ANALYSES.items()}

    def per_day(name: str, stored: DataFrame) -> DataFrame:
        day = utc_parts("window_start" if "window_start" in stored.columns else "timestamp")["date_partition"]
        return stored.groupBy(day.alias("day")).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("output"), "day", "row_count")

    return reduce(DataFrame.unionByName, [per_day(*output) for output in outputs.items()])


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts published to their topic as they arise; the messages read back."""
    root = run_folder(spark, "publish-alerts")
    sink = TopicSource(kind="files", path=f"{root}/messages", topic=ALERTS_TOPIC)
    jobs.await_all([jobs.start_alert_publishing(spark, topic_files(data_dir), sink, f"{root}/checkpoints/messages", BACKFILL)])
    messages = spark.read.schema("topic string, key string, value string").parquet(sink.path)
    return messages.select("topic", "key", F.inline(F.array(decode_alert(F.col("value")))))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of every vehicle, and the alert it raises."""
    root = run_folder(spark, "fleet-status")
    jobs.await_all([jobs.start_fleet_status(spark, topic_files(data_dir), f"{root}/status", f"{root}/checkpoints/status", BACKFILL)])
    return jobs.latest_snapshot(spark, f"{root}/status", jobs.FLEET_STATUS)


def validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid readings into storage and quarantine the rest; returns the stored valid readings."""
    root = run_folder(spark, "validated-ingest")
    queries = jobs.start_validated_ingest(
        spark, topic_files(data_dir), f"{root}/valid", f"{root}/quarantine", f"{root}/checkpoints", BACKFILL
    )
    jobs.await_all(queries)
    schema = T.StructType(
        [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())]
        + list(PROCESSED.fields[:7])
        + [T.StructField("date_partition", T.StringType())]
    )
    return spark.read.schema(schema).parquet(f"{root}/valid").select(*schema.fieldNames())


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the decoded stream to the catalog table of streamed readings and read it by name."""
    root = run_folder(spark, "stream-table")
    schema = T.StructType(
        [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())] + list(READING.fields)
    )
    name = create_external_table(spark, P.STREAM_TABLE, schema, f"{root}/table")
    q = jobs.start_table_append(spark, topic_files(data_dir), name, f"{root}/checkpoints/table", BACKFILL)
    jobs.await_all([q])
    return spark.table(name).select("kafka_partition", "kafka_offset", *READING_COLUMNS)


def stream_alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts routed to the notification topics as they arrive, stored partitioned by topic."""
    root = run_folder(spark, "alert-routing")
    q = jobs.start_alert_routing(spark, topic_files(data_dir), f"{root}/routed", f"{root}/checkpoints/routed", BACKFILL)
    jobs.await_all([q])
    schema = (
        "kafka_partition int, kafka_offset bigint, vehicle_id string, timestamp timestamp, "
        "alert_type string, alert_message string, severity string, topic string"
    )
    cols = ["kafka_partition", "kafka_offset", "topic", "vehicle_id", "timestamp", "alert_type", "alert_message", "severity"]
    return spark.read.schema(schema).parquet(f"{root}/routed").select(*cols)


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running alert counts per type, as stored after the last micro-batch."""
    root = run_folder(spark, "alert-counts")
    q = jobs.start_alert_counts(spark, topic_files(data_dir), f"{root}/counts", f"{root}/checkpoints/counts", BACKFILL)
    jobs.await_all([q])
    return jobs.latest_alert_counts(spark, f"{root}/counts")


def read_windows(spark: SparkSession, path: str, analysis: Callable[..., DataFrame]) -> DataFrame:
    """Stored windows of an analysis; a run that closes none writes no file to take the schema from."""
    return spark.read.schema(analysis(spark.createDataFrame([], READING)).schema).parquet(path)


def _window_job(spark: SparkSession, data_dir: str, name: str, analysis: Callable[..., DataFrame], lateness: str) -> DataFrame:
    root = run_folder(spark, name)
    q = jobs.start_window_job(spark, topic_files(data_dir), analysis, lateness, f"{root}/windows", f"{root}/checkpoints/windows", BACKFILL)
    jobs.await_all([q])
    return read_windows(spark, f"{root}/windows", analysis)


def stream_driving_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5-minute driving-pattern windows of the live topic."""
    return _window_job(spark, data_dir, "stream-driving", windows.driving_patterns, P.DRIVING_LATENESS)


def stream_window_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 10-minute anomaly windows of the live topic."""
    return _window_job(spark, data_dir, "stream-anomalies", windows.window_anomalies, P.ANOMALY_LATENESS)


def stream_maintenance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed daily maintenance windows of the live topic."""
    return _window_job(spark, data_dir, "stream-forecast", windows.maintenance_forecast, P.FORECAST_LATENESS)


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sliding one-minute windows of the live topic."""
    return _window_job(spark, data_dir, "stream-rolling", windows.rolling_metrics, P.ROLLING_LATENESS)
