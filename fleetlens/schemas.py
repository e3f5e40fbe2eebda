"""Explicit schemas for every table the library reads or writes.

Nothing is inferred: sources are read with these schemas so that partition
values stay strings, and streams get a fixed shape from their first batch.
"""

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# One decoded sensor reading, as sent by a vehicle.
READING = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("engine_temperature", T.DoubleType()),
        T.StructField("vehicle_speed", T.DoubleType()),
        T.StructField("fuel_level", T.DoubleType()),
        T.StructField("brake_status", T.BooleanType()),
        T.StructField("location", LOCATION),
    ]
)
READING_COLUMNS = [f.name for f in READING.fields]

TIME_COLUMNS = ["year", "month", "day", "hour", "minute", "date_partition", "partition_key"]

# A reading plus its UTC time strings: the stored ``vehicle_telemetry`` table.
PROCESSED = T.StructType(READING.fields + [T.StructField(c, T.StringType()) for c in TIME_COLUMNS])
PROCESSED_COLUMNS = [f.name for f in PROCESSED.fields]

ALERT_FIELDS = ["alert_id", "alert_type", "alert_message", "severity"]

# A processed reading that raised an alert.
WIDE_ALERT = T.StructType(PROCESSED.fields + [T.StructField(c, T.StringType()) for c in ALERT_FIELDS])
WIDE_ALERT_COLUMNS = [f.name for f in WIDE_ALERT.fields]

# The stored ``vehicle_alerts`` table.
STORED_ALERT = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_message", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("date_partition", T.StringType()),
    ]
)
STORED_ALERT_COLUMNS = [f.name for f in STORED_ALERT.fields]

# The six fields of an alert record as published and archived.
ALERT_RECORD_COLUMNS = ["alert_id", "vehicle_id", "timestamp", "alert_type", "alert_message", "severity"]
ALERT_RECORD = T.StructType([STORED_ALERT[c] for c in ALERT_RECORD_COLUMNS])

# Raw records of the telemetry topic, as a Kafka source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

# A decoded record with its place in the topic, as the outputs of a stream share it.
DECODED_RECORD = T.StructType([TOPIC_RECORD[c] for c in ["broker_ts", "kafka_partition", "kafka_offset"]] + READING.fields)

# The CSV export of readings: every cell is text.
READING_EXPORT = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ["vehicle_id", "timestamp", "engine_temperature", "speed", "fuel_level", "latitude", "longitude"]
    ]
)

# Typed, flat readings parsed from the export.
FLAT_EXPORT_READING = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("engine_temperature", T.DoubleType()),
        T.StructField("vehicle_speed", T.DoubleType()),
        T.StructField("fuel_level", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "telemetry_topic": TOPIC_RECORD,
    "vehicle_telemetry": PROCESSED,
    "vehicle_alerts": STORED_ALERT,
    "reading_exports": READING_EXPORT,
}

#: Columns of a corrected window of any analysis; those that an analysis lacks are null.
WINDOW_CORRECTION = [
    "analysis", "window_start", "window_end", "vehicle_id", "late_readings", "published", "avg_speed", "max_speed", "avg_temp", "max_temp",
    "avg_fuel", "driving_style", "risk_level", "std_temp", "std_speed", "temp_anomaly", "speed_anomaly", "high_temp_count", "high_speed_count",
    "maintenance_priority",
]
