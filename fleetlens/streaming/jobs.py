"""Streaming sinks and the ingest application.

``start_pipeline`` feeds one topic to the stored readings, the stored alerts
and optionally the console, each a query with its own checkpoint. With
``backfill`` the queries process everything available (still in batches of
at most the configured size) and stop; otherwise a micro-batch runs every
trigger interval. ``await_all`` stops every query as soon as one fails.
With many outputs, the topic can be decoded once for all of them.
Window analyses can run beside them; readings from faulty clocks are then set
aside first, since one reading dated years ahead would close every window.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.functions.ids import uuid_from
from fleetlens.functions.time import with_time_columns
from fleetlens.operators.alerts import alert_type, detect_alerts, route_alerts
from fleetlens.operators.quality import with_violations
from fleetlens.schemas import DECODED_RECORD, PROCESSED_COLUMNS, READING_COLUMNS, WIDE_ALERT_COLUMNS
from fleetlens.settings import CLOCK_AHEAD, DEFAULT_RULES, AlertRule, StreamSettings
from fleetlens.sources.messages import encode_alert_messages
from fleetlens.sources.topic import CORRUPT_RECORD, TopicSource, decode_readings, read_topic
from fleetlens.streaming.console import print_rows

OFFSETS = ["kafka_partition", "kafka_offset"]


def processed_readings(records: DataFrame, keep_offsets: bool = False) -> DataFrame:
    """Decoded readings with UTC time columns: the stored processed-readings shape."""
    decoded = with_time_columns(decode_readings(records))
    return decoded.select(*(OFFSETS if keep_offsets else []), *PROCESSED_COLUMNS)


def is_clock_fault(ahead: str = CLOCK_AHEAD) -> Column:
    """True where a reading is dated more than ``ahead`` after the broker stored its record."""
    return F.coalesce(F.col("timestamp") > F.col("broker_ts") + F.expr(f"INTERVAL {ahead}"), F.lit(False))


def record_alerts(processed: DataFrame, rules: Sequence[AlertRule] = DEFAULT_RULES) -> DataFrame:
    """Wide alerts of processed readings that still carry their offsets.

    The id is a hash of the record's partition and offset: distinct per
    record, and the same when a failed micro-batch is replayed.
    """
    ident = uuid_from(F.col("kafka_partition"), F.col("kafka_offset"))
    return detect_alerts(processed, rules, alert_id=ident)


#: What the ingest application counts while it stores readings and alerts.
READING_COUNTS = {"stored_readings": "count(*)", "decoded": "count_if(vehicle_id is not null and timestamp is not null)"}
ALERT_COUNTS = {"stored_alerts": "count(*)", "critical_alerts": "count_if(severity = 'HIGH')"}


def _trigger(writer: DataStreamWriter, settings: StreamSettings) -> DataStreamWriter:
    if settings.backfill:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=settings.trigger_interval)


def _start(spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings) -> StreamingQuery:
    """Start a query whose state has at most ``settings.state_partitions`` partitions; it takes its settings from the session once."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), settings.state_partitions)))
    try:
        return _trigger(writer, settings).start()
    finally:
        spark.conf.set(key, before)


def start_parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    settings: StreamSettings,
    partition_by: Sequence[str] = (),
    name: str | None = None,
    observed: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream to Parquet files at ``path``, exactly once through ``checkpoint``.

    With ``partition_by`` the rows of a folder are brought together first, so
    a micro-batch writes few files per folder, not one per task and folder.
    ``observed`` are SQL aggregates to report for every micro-batch. The tasks
    that write compute them, so rows read again after a failure count once.
    """
    if partition_by:
        place = F.pmod(F.xxhash64(*df.columns), F.lit(settings.files_per_folder))
        df = df.repartition(settings.min_partitions, *partition_by, place)
    if observed:
        df = df.observe("stored", *(F.expr(sql).alias(key) for key, sql in observed.items()))
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _start(df.sparkSession, writer, settings)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch; the handler must be idempotent per batch id."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return _start(df.sparkSession, writer, settings)


def start_console(df: DataFrame, checkpoint: str, settings: StreamSettings) -> StreamingQuery:
    """Print every row of every micro-batch, untruncated, one line per row, on the driver's console.

    Rows travel compressed and are fetched one partition at a time, so the
    driver never holds a whole micro-batch the way Spark's console sink
    gathers it.
    """
    return start_foreach_batch(df, lambda batch, _: print_rows(batch), checkpoint, settings)


def await_all(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query ends; when any one fails, stop all of them and raise its error.

    ``timeout_s`` is how often the queries are polled (default 0.2 s).
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    if (err := q.exception()) is not None:
                        raise err
            if pending:
                pending[0].awaitTermination(timeout_s if timeout_s is not None else 0.2)  # raises when it failed
    except Exception:
        for q in queries:
            q.stop()
        raise


@dataclass(frozen=True)
class PipelinePaths:
    """Output and checkpoint folders of the ingest application.

    ``clock_faults`` and ``windows`` belong to its window analyses. With
    ``decoded``, records are decoded once into that folder, and every output
    reads them there. Keep it as it is while the checkpoints are in use.
    """

    readings: str
    alerts: str
    checkpoints: str
    clock_faults: str = ""
    windows: str = ""
    decoded: str = ""


def start_pipeline(
    spark: SparkSession,
    source: TopicSource,
    paths: PipelinePaths,
    settings: StreamSettings = StreamSettings(),
    console: bool = True,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
    analyses: Mapping[str, tuple[Callable[..., DataFrame], str]] | None = None,
) -> list[StreamingQuery]:
    """Start the ingest application: stored readings, stored alerts and the alert console.

    Readings and alerts are appended as Parquet partitioned by
    ``date_partition`` (one folder per UTC day, which reports prune on). Each
    sink has its own checkpoint, so each stays exactly-once on its own. It
    reads the topic itself, or the records decoded once for all sinks where
    ``paths.decoded`` is set. ``analyses`` gives window analyses and their
    lateness by name; each stores its closed windows below ``paths.windows``,
    and readings from faulty clocks, which they leave out, go to
    ``paths.clock_faults``.
    """
    queries = []

    def from_topic() -> DataFrame:
        return decode_readings(read_topic(spark, source, settings), keep=("broker_ts", *OFFSETS)).select(*DECODED_RECORD.fieldNames())

    readings = from_topic
    if paths.decoded:
        queries.append(start_decoding(from_topic(), paths.decoded, f"{paths.checkpoints}/decoded", settings))
        readings = functools.partial(read_decoded, spark, paths.decoded)

    processed = with_time_columns(readings()).select(*PROCESSED_COLUMNS)
    queries.append(
        start_parquet_sink(processed, paths.readings, f"{paths.checkpoints}/readings", settings, ["date_partition"], "readings", READING_COUNTS)
    )
    alerts = record_alerts(with_time_columns(readings()).select(*OFFSETS, *PROCESSED_COLUMNS), rules).select(*WIDE_ALERT_COLUMNS)
    queries.append(
        start_parquet_sink(alerts, paths.alerts, f"{paths.checkpoints}/alerts", settings, ["date_partition"], "alerts", ALERT_COUNTS)
    )
    if console:
        queries.append(start_console(alerts, f"{paths.checkpoints}/console", settings))
    if analyses:
        faults = readings().filter(is_clock_fault()).select("broker_ts", *READING_COLUMNS)
        queries.append(start_parquet_sink(faults, paths.clock_faults, f"{paths.checkpoints}/clock_faults", settings))
    for name, (analysis, lateness) in (analyses or {}).items():
        sound = readings().filter(~is_clock_fault()).select(*READING_COLUMNS)
        queries.append(start_parquet_sink(analysis(sound, lateness=lateness), f"{paths.windows}/{name}", f"{paths.checkpoints}/{name}", settings))
    return queries


def start_decoding(decoded: DataFrame, path: str, checkpoint: str, settings: StreamSettings) -> StreamingQuery:
    """Store decoded records at ``path`` for the streams that read them with ``read_decoded``.

    A backfill ends before this returns, since those streams then process what
    they find when they start. Files that every stream has read are no longer
    needed.
    """
    query = start_parquet_sink(decoded, path, checkpoint, settings, name="decoded")
    if settings.backfill:
        await_all([query])
    return query


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """The records of ``start_decoding`` as a stream, each once: ``broker_ts``, offsets and the reading's fields."""
    return spark.readStream.schema(DECODED_RECORD).parquet(path)


def start_window_job(
    spark: SparkSession,
    source: TopicSource,
    analysis: Callable[..., DataFrame],
    lateness: str,
    path: str,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
    max_ahead: str | None = None,
) -> StreamingQuery:
    """Run a window analysis on the live topic; each window is appended once, when the watermark closes it.

    With ``max_ahead``, readings dated further ahead of their broker time take no part.
    """
    decoded = decode_readings(read_topic(spark, source, settings), keep=("broker_ts",))
    if max_ahead:
        decoded = decoded.filter(~is_clock_fault(max_ahead))
    return start_parquet_sink(analysis(decoded.select(*READING_COLUMNS), lateness=lateness), path, checkpoint, settings)


def start_alert_publishing(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSource,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Publish each alert as a keyed JSON message to the topic ``sink`` as it arises.

    Copies of an alert carry the same id, so receivers recognise repeats. A
    ``sink`` of files gets the messages as Parquet rows.
    """
    alerts = detect_alerts(processed_readings(read_topic(spark, source, settings)))
    messages = encode_alert_messages(alerts).select(F.lit(sink.topic).alias("topic"), "key", "value")
    if sink.kind == "files":
        return start_parquet_sink(messages, sink.path, checkpoint, settings)
    options = {"kafka.bootstrap.servers": sink.servers} | {f"kafka.{k}": v for k, v in sink.security.items()}
    return _trigger(messages.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint), settings).start()


def start_alert_routing(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Route alerts to the general and critical topics as they arrive; the sink is partitioned by topic."""
    alerts = record_alerts(processed_readings(read_topic(spark, source, settings), keep_offsets=True))
    routed = route_alerts(
        alerts.select(*OFFSETS, "vehicle_id", "timestamp", "alert_type", "alert_message", "severity")
    )
    return start_parquet_sink(routed, path, checkpoint, settings, ["topic"])


def start_alert_counts(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Running alert counts per type, kept as snapshots that ``latest_alert_counts`` reads."""
    alerts = record_alerts(processed_readings(read_topic(spark, source, settings), keep_offsets=True))
    counts = alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("alert_count"))
    return start_snapshots(counts, path, checkpoint, settings)


def start_snapshots(totals: DataFrame, path: str, checkpoint: str, settings: StreamSettings) -> StreamingQuery:
    """Keep a streaming aggregate; after each micro-batch all its rows go to ``path/batch_id=<id>``.

    The aggregate lives in the query's state store (checkpointed), so a
    restart continues from it. Each micro-batch writes its own folder, so a
    replayed batch only rewrites its own attempt.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return start_foreach_batch(totals, write_batch, checkpoint, settings, output_mode="complete")


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that ``start_snapshots`` wrote last (none before the first micro-batch)."""
    try:
        batches = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def latest_alert_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest counts of ``start_alert_counts``."""
    return latest_snapshot(spark, path, "alert_type string, alert_count bigint")


FLEET_STATUS = (
    "vehicle_id string, timestamp timestamp, engine_temperature double, vehicle_speed double, fuel_level double, "
    "brake_status boolean, location struct<latitude: double, longitude: double>, alert_type string"
)


def start_fleet_status(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Keep every vehicle's latest reading and the alert it raises, as snapshots of the columns ``FLEET_STATUS``.

    Readings without vehicle or time and those from faulty clocks are left
    out. The order in which records arrive does not matter.
    """
    decoded = decode_readings(read_topic(spark, source, settings), keep=("broker_ts", *OFFSETS))
    usable = decoded.filter("vehicle_id is not null and timestamp is not null").filter(~is_clock_fault())
    latest = F.max_by(F.struct(*READING_COLUMNS[1:]), F.struct("timestamp", "broker_ts", *OFFSETS))
    status = usable.groupBy("vehicle_id").agg(latest.alias("latest")).select("vehicle_id", "latest.*")
    return start_snapshots(status.withColumn("alert_type", alert_type()), path, checkpoint, settings)


def start_validated_ingest(
    spark: SparkSession,
    source: TopicSource,
    valid_path: str,
    quarantine_path: str,
    checkpoints: str,
    settings: StreamSettings = StreamSettings(),
) -> list[StreamingQuery]:
    """Store valid readings by day; quarantine invalid or undecodable records with their text and reasons."""

    def checked() -> DataFrame:
        records = read_topic(spark, source, settings)
        decoded = decode_readings(records, keep=("kafka_partition", "kafka_offset", "value"))
        return with_violations(decoded, corrupt=CORRUPT_RECORD)

    valid = with_time_columns(checked().filter("is_valid")).select(*OFFSETS, *READING_COLUMNS, "date_partition")
    invalid = checked().filter(~F.col("is_valid")).select(
        *OFFSETS,
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
        *READING_COLUMNS,
        "violations",
    )
    return [
        start_parquet_sink(valid, valid_path, f"{checkpoints}/valid", settings, ["date_partition"]),
        start_parquet_sink(invalid, quarantine_path, f"{checkpoints}/quarantine", settings),
    ]


def start_table_append(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Append decoded readings, with their offsets, to the catalog table ``table``."""
    decoded = decode_readings(read_topic(spark, source, settings)).select(*OFFSETS, *READING_COLUMNS)
    writer = decoded.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, settings).toTable(table)
