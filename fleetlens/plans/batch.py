"""Batch jobs over the stored tables below ``data_dir``; each returns a DataFrame.

Jobs that must write (archives, round trips, catalog tables, quarantines)
write to a fresh run folder below the session's checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.time import utc_parts, with_time_columns
from fleetlens.operators import alerts as al
from fleetlens.operators import dashboard, profiling, quality, reports, runs, selection, tracks, windows
from fleetlens.operators.corrections import WindowAnalysis, corrected_windows, first_published, store_windows
from fleetlens.operators.overheating import overheat_warnings
from fleetlens.plans import params as P
from fleetlens.schemas import (
    ALERT_RECORD,
    PROCESSED,
    PROCESSED_COLUMNS,
    READING,
    READING_COLUMNS,
    STORED_ALERT,
    STORED_ALERT_COLUMNS,
    WINDOW_CORRECTION,
)
from fleetlens.settings import DEFAULT_RULES, FUEL_RULE, SPEED_RULE, TEMPERATURE_RULE
from fleetlens.sources import tables
from fleetlens.sources.archive import archive_json, read_archive
from fleetlens.sources.catalog import read_folders, register_table, write_partitioned
from fleetlens.sources.exports import parse_reading_export
from fleetlens.sources.messages import encode_alert_messages as encode_alerts
from fleetlens.sources.messages import encode_messages as encode_readings
from fleetlens.sources.resends import STORED_ONCE, store_once
from fleetlens.sources.topic import decode_readings as decode
from fleetlens.streaming.jobs import is_clock_fault
from fleetlens.workspace import ensure_checkpoint_dir, run_folder

# ---- decoding and reshaping ----------------------------------------------------


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records decoded into typed readings, with offsets and the corrupt-record text."""
    return decode(tables.topic_records(spark, data_dir))


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic readings with their zero-padded UTC time columns."""
    decoded = with_time_columns(decode(tables.topic_records(spark, data_dir)))
    return decoded.select("kafka_partition", "kafka_offset", "timestamp", *PROCESSED_COLUMNS[7:])


def flatten_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings in the flat catalog shape."""
    return selection.flatten_location(tables.readings(spark, data_dir))


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings without a missing timestamp or unusable temperature."""
    return quality.drop_invalid(tables.readings(spark, data_dir))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with its violations; invalid rows are also written to a quarantine table."""
    checked = quality.validate_readings(tables.readings(spark, data_dir))
    quality.write_quarantine(checked.filter(~F.col("is_valid")), f"{run_folder(spark, 'quarantine')}/readings")
    return checked


def select_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings of the report days for the report vehicles."""
    return selection.select_readings(
        tables.readings(spark, data_dir), P.DAILY_START, P.DAILY_END, P.PROFILE_VEHICLES
    )


def retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored day marked hot, cold or expired."""
    return selection.retention_tiers(tables.readings(spark, data_dir), P.RETENTION_AS_OF, P.RETENTION_DAYS)


# ---- alerts ----------------------------------------------------------------------


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide alerts of the stored readings under the full, ordered rule list."""
    return al.detect_alerts(tables.readings(spark, data_dir), DEFAULT_RULES)


def alerts_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature rule alone over the stored readings."""
    return al.detect_alerts(tables.readings(spark, data_dir), [TEMPERATURE_RULE])


def alerts_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed rule alone over the stored readings."""
    return al.detect_alerts(tables.readings(spark, data_dir), [SPEED_RULE])


def alerts_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fuel rule alone over the stored readings."""
    return al.detect_alerts(tables.readings(spark, data_dir), [FUEL_RULE])


def stable_alert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert ids that repeat for the same vehicle, instant and type."""
    wide = al.detect_alerts(tables.readings(spark, data_dir), DEFAULT_RULES, alert_id="stable")
    return wide.select("alert_id", "vehicle_id", "timestamp", "alert_type")


def validated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised only on valid readings; invalid ones go to a quarantine table."""
    checked = quality.with_violations(tables.readings(spark, data_dir))
    quarantine = checked.filter(~F.col("is_valid")).drop("is_valid")
    quality.write_quarantine(quarantine, f"{run_folder(spark, 'quarantine')}/readings")
    valid = checked.filter(F.col("is_valid")).select(*PROCESSED_COLUMNS)
    return al.detect_alerts(valid, DEFAULT_RULES)


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts in the nine catalog columns."""
    return al.alert_records(tables.alerts(spark, data_dir))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts routed to the notification topics, written partitioned by topic and read back."""
    routed = al.route_alerts(tables.alerts(spark, data_dir))
    path = f"{run_folder(spark, 'routed-alerts')}/alerts"
    routed.write.partitionBy("topic").parquet(path)
    schema = T.StructType(STORED_ALERT.fields + [T.StructField("topic", T.StringType())])
    return spark.read.schema(schema).parquet(path).select("topic", *STORED_ALERT_COLUMNS)


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per type."""
    return al.alert_counts(tables.alerts(spark, data_dir), "alert_type")


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per severity."""
    return al.alert_counts(tables.alerts(spark, data_dir), "severity")


def alerts_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per vehicle."""
    return al.alert_counts(tables.alerts(spark, data_dir), "vehicle_id")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings as keyed JSON topic messages."""
    return encode_readings(tables.readings(spark, data_dir))


def encode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts as keyed JSON messages for the alerts topic."""
    return encode_alerts(tables.alerts(spark, data_dir))


# ---- storage round trips ------------------------------------------------------------


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings overwritten twice as Parquet and read back with their own schema."""
    readings = tables.readings(spark, data_dir)
    path = f"{run_folder(spark, 'roundtrip')}/readings"
    # Overwrite twice: the second write replaces the first, which this run made.
    for _ in range(2):
        tables.save_parquet(readings, path, mode="overwrite")
    return tables.load_parquet(spark, path, PROCESSED)


def json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings archived as JSON by UTC arrival date, then read back."""
    decoded = decode(tables.topic_records(spark, data_dir), keep=("broker_ts",))
    path = f"{run_folder(spark, 'archive')}/readings"
    archive_json(decoded, path, "broker_ts", READING_COLUMNS)
    return read_archive(spark, path, READING)


def deduplicated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic readings stored by day, each once although producers resend messages."""
    path = f"{run_folder(spark, 'deduplicated')}/readings"
    store_once(tables.topic_records(spark, data_dir), path)
    return spark.read.schema(STORED_ONCE).parquet(path).select("kafka_partition", "kafka_offset", *READING_COLUMNS, "date_partition")


def alert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts archived as JSON under the archiving date, then read back."""
    path = f"{run_folder(spark, 'archive')}/alerts"
    ingested_at = F.lit(P.ARCHIVE_INGESTED_AT).cast("timestamp")
    archive_json(tables.alerts(spark, data_dir), path, ingested_at, ALERT_RECORD.fieldNames())
    return read_archive(spark, path, ALERT_RECORD)


def minute_layout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed readings stored in year/month/day/hour/minute folders; one day selected back."""
    processed = with_time_columns(decode(tables.topic_records(spark, data_dir))).select(*PROCESSED_COLUMNS)
    path = f"{run_folder(spark, 'minute-layout')}/readings"
    layout = ["year", "month", "day", "hour", "minute"]
    write_partitioned(processed, path, layout)
    stored = read_folders(spark, path, PROCESSED, selection.minute_layout_folders(P.MINUTE_LAYOUT_DAY))
    return selection.select_minute_layout_day(stored, P.MINUTE_LAYOUT_DAY).select(*PROCESSED_COLUMNS)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and alerts stored by day, registered by name, and counted per day through the names."""
    root = run_folder(spark, "catalog")
    write_partitioned(tables.readings(spark, data_dir), f"{root}/readings", ["date_partition"])
    write_partitioned(tables.alerts(spark, data_dir), f"{root}/alerts", ["date_partition"])
    readings = register_table(spark, P.READINGS_TABLE, f"{root}/readings", PROCESSED, ["date_partition"])
    alerts = register_table(spark, P.ALERTS_TABLE, f"{root}/alerts", STORED_ALERT, ["date_partition"])
    zero = F.lit(0).cast("bigint")
    r = spark.table(readings).groupBy("date_partition").agg(F.count(F.lit(1)).alias("readings"))
    a = spark.table(alerts).groupBy("date_partition").agg(F.count(F.lit(1)).alias("alerts"))
    both = r.withColumn("alerts", zero).unionByName(a.withColumn("readings", zero))
    return both.groupBy("date_partition").agg(
        F.sum("readings").cast("bigint").alias("readings"), F.sum("alerts").cast("bigint").alias("alerts")
    )


# ---- reports ---------------------------------------------------------------------------


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest or most erratic vehicles of the report day."""
    return reports.temperature_outliers(tables.readings(spark, data_dir), P.OUTLIER_DAY, P.OUTLIER_LIMIT)


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed histogram of the report vehicles over the report days."""
    return reports.speed_profile(
        tables.readings(spark, data_dir), P.PROFILE_START, P.PROFILE_END, P.PROFILE_VEHICLES
    )


def maintenance_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles needing maintenance over the report range, with a priority."""
    return reports.maintenance_candidates(tables.readings(spark, data_dir), P.MAINTENANCE_START, P.MAINTENANCE_END)


def topic_maintenance_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance candidates straight from the raw topic, without a stored table."""
    decoded = decode(tables.topic_records(spark, data_dir)).filter(F.col("timestamp").isNotNull())
    days = with_time_columns(decoded).select(*READING_COLUMNS, "date_partition")
    return reports.maintenance_candidates(days, P.MAINTENANCE_START, P.MAINTENANCE_END)


def daily_fuel_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel range and mean speed of well-sampled vehicle-days."""
    return reports.daily_fuel_usage(tables.readings(spark, data_dir), P.DAILY_START, P.DAILY_END, P.FUEL_MIN_READINGS)


def daily_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-days with many threshold breaches."""
    return reports.daily_violations(tables.readings(spark, data_dir), P.DAILY_START, P.DAILY_END, P.VIOLATIONS_MIN)


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, distance, fuel use and peak values of every trip."""
    return runs.trips(tables.readings(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts grouped into incidents, one case to handle each."""
    return runs.incidents(tables.alerts(spark, data_dir))


def device_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each device went, told apart where several report under one vehicle id."""
    return tracks.device_tracks(tables.readings(spark, data_dir))


# ---- windows ---------------------------------------------------------------------------


def driving_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving style and risk per vehicle and 5-minute window."""
    return windows.driving_patterns(tables.readings(spark, data_dir))


def window_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and speed anomaly flags per vehicle and 10-minute window."""
    return windows.window_anomalies(tables.readings(spark, data_dir))


def maintenance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hot and fast counts per vehicle with a maintenance priority."""
    return windows.maintenance_forecast(tables.readings(spark, data_dir))


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute metrics per vehicle, every 30 seconds."""
    return windows.rolling_metrics(tables.readings(spark, data_dir))


def overheat_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each engine is to overheat within five minutes, learnt from earlier readings."""
    return overheat_warnings(tables.readings(spark, data_dir), P.LEARN_UNTIL)


#: The published window analyses: each is published one window size after its end.
PUBLISHED = {
    "driving_patterns": WindowAnalysis(windows.driving_patterns, "5 minutes", P.DRIVING_LATENESS),
    "window_anomalies": WindowAnalysis(windows.window_anomalies, "10 minutes", P.ANOMALY_LATENESS),
    "maintenance_forecast": WindowAnalysis(windows.maintenance_forecast, "24 hours", P.FORECAST_LATENESS),
}


def window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the window analyses without late readings, correct the windows that these belong to, and return those."""
    ensure_checkpoint_dir(spark)
    root = run_folder(spark, "window-corrections")
    decoded = decode(tables.topic_records(spark, data_dir), keep=("broker_ts",)).filter(~is_clock_fault())
    dated = decoded.select("broker_ts", *READING_COLUMNS, utc_parts("timestamp")["date_partition"].alias("date_partition"))
    dated.filter("timestamp is not null").repartition("date_partition").write.partitionBy("date_partition").parquet(f"{root}/readings")
    readings = spark.read.schema(dated.schema).parquet(f"{root}/readings")
    found = []
    for name, analysis in PUBLISHED.items():
        store_windows(first_published(readings, analysis), f"{root}/{name}", revision=0)
        corrected = corrected_windows(readings, analysis).checkpoint()
        store_windows(corrected.drop("late_readings", "published"), f"{root}/{name}", revision=1)
        found.append(corrected.select(F.lit(name).alias("analysis"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).select(*WINDOW_CORRECTION)


def fleet_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, active vehicles and temperatures of the last day, week and four weeks before each day."""
    path = f"{run_folder(spark, 'fleet-dashboard')}/summaries"
    dashboard.add_summaries(tables.readings(spark, data_dir), path)
    return dashboard.span_figures(dashboard.read_summaries(spark, path))


# ---- profiles --------------------------------------------------------------------------


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading export typed into flat readings."""
    return parse_reading_export(tables.reading_exports(spark, data_dir))


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle sensor summary of the export, to two decimals."""
    return profiling.vehicle_summary(parse_reading_export(tables.reading_exports(spark, data_dir)))


def sensor_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot numbers per vehicle and sensor."""
    return profiling.sensor_distribution(tables.readings(spark, data_dir), exact=True)


def sensor_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate box-plot numbers per vehicle and sensor, from a bounded sketch."""
    return profiling.sensor_distribution(tables.readings(spark, data_dir), exact=False)


def position_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per GPS grid cell of the export."""
    return profiling.position_density(tables.reading_exports(spark, data_dir), P.POSITION_CELL)


def vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle export statistics joined with stored alert counts."""
    readings = parse_reading_export(tables.reading_exports(spark, data_dir))
    return profiling.vehicle_report(readings, tables.alerts(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the stored time and alert columns."""
    return profiling.distinct_values(tables.readings(spark, data_dir), tables.alerts(spark, data_dir))


def flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per stage of the data flow."""
    return profiling.flow_audit(
        decode(tables.topic_records(spark, data_dir)),
        tables.readings(spark, data_dir),
        tables.alerts(spark, data_dir),
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late topic records arrive, per UTC arrival day, against each window's lateness."""
    return profiling.arrival_delays(decode(tables.topic_records(spark, data_dir), keep=("broker_ts",)))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records per UTC arrival day, and how many repeat an earlier message within 30 seconds."""
    return profiling.duplicate_deliveries(tables.read_table(spark, data_dir, "telemetry_topic"))

