"""The telemetry topic: subscribe to it and decode its JSON payloads.

In production the topic is read with Spark's Kafka source. The same records
can also arrive as files (a topic archived by a connector, or a table of
records); both give the Kafka source's columns, so decoding and everything
after it is the same code for batch and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.text import parse_instant
from fleetlens.schemas import LOCATION, READING_COLUMNS, TOPIC_RECORD
from fleetlens.settings import TELEMETRY_TOPIC, StreamSettings

CORRUPT_RECORD = "corrupt_record"

# The payload as parsed: the timestamp stays text so that it can be checked
# strictly and read as UTC whatever the session time zone, and vehicle_id is
# kept as a variant so that a number or object there is seen as a wrong type
# (Spark's reader would silently turn it into text).
_PAYLOAD = T.StructType(
    [
        T.StructField("vehicle_id", T.VariantType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("engine_temperature", T.DoubleType()),
        T.StructField("vehicle_speed", T.DoubleType()),
        T.StructField("fuel_level", T.DoubleType()),
        T.StructField("brake_status", T.BooleanType()),
        T.StructField("location", LOCATION),
        T.StructField(CORRUPT_RECORD, T.StringType()),
    ]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD, "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``kind="kafka"`` subscribes to ``topic`` on ``servers``; ``kind="files"``
    reads Parquet files of records with the Kafka source's columns from
    ``path`` (a folder or a glob).
    """

    kind: str = "kafka"
    servers: str = ""
    topic: str = TELEMETRY_TOPIC
    path: str = ""
    security: dict[str, str] = field(default_factory=dict)


def kafka_options(source: TopicSource, settings: StreamSettings) -> dict[str, str]:
    """The Kafka source options: earliest offsets, tolerate lost offsets, at least N partitions."""
    opts = {
        "kafka.bootstrap.servers": source.servers,
        "subscribe": source.topic,
        "startingOffsets": settings.starting_offsets,
        "failOnDataLoss": str(settings.fail_on_data_loss).lower(),
        "maxOffsetsPerTrigger": str(settings.max_offsets_per_trigger),
        "minPartitions": str(settings.min_partitions),
    }
    opts.update({f"kafka.{k}": v for k, v in source.security.items()})
    opts.update(settings.extra_options)
    return opts


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("topic"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def read_topic(spark: SparkSession, source: TopicSource, settings: StreamSettings | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of raw records (Kafka source columns)."""
    settings = settings or StreamSettings()
    if source.kind == "kafka":
        raw = spark.readStream.format("kafka").options(**kafka_options(source, settings)).load()
        return _kafka_columns(raw)
    if source.kind == "files":
        reader = spark.readStream.schema(TOPIC_RECORD)
        if settings.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
        records = reader.parquet(source.path)
        if settings.spread_files:
            # Only spread what the scan gives as fewer splits; a large topic keeps a task per split.
            splits = spark.read.schema(TOPIC_RECORD).parquet(source.path).rdd.getNumPartitions()
            if splits < settings.min_partitions:
                records = records.repartition(settings.min_partitions)
        return records
    raise ValueError(f"unknown topic source kind: {source.kind}")


def kafka_batch_options(source: TopicSource, ending_offsets: str = "latest") -> dict[str, str]:
    """Options of a bounded Kafka read: from the earliest offsets to ``ending_offsets``."""
    opts = {
        "kafka.bootstrap.servers": source.servers,
        "subscribe": source.topic,
        "startingOffsets": "earliest",
        "endingOffsets": ending_offsets,
        "failOnDataLoss": "false",
    }
    opts.update({f"kafka.{k}": v for k, v in source.security.items()})
    return opts


def read_topic_batch(spark: SparkSession, source: TopicSource, ending_offsets: str = "latest") -> DataFrame:
    """The topic's records as a batch table (Kafka source columns), for reports run straight from the topic."""
    if source.kind == "kafka":
        return _kafka_columns(spark.read.format("kafka").options(**kafka_batch_options(source, ending_offsets)).load())
    if source.kind == "files":
        return spark.read.schema(TOPIC_RECORD).parquet(source.path)
    raise ValueError(f"unknown topic source kind: {source.kind}")


def stream_path(path: str) -> str:
    """A path a file stream accepts: a folder as is, a single file as a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def decode_readings(records: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Turn topic records into typed readings, keeping undecodable text aside.

    ``value`` is read as UTF-8 (invalid bytes become U+FFFD) and parsed as one
    JSON object. A field of the wrong type (a quoted number, 0/1 for a
    boolean, timestamp text that is not ISO-8601) is null while the other
    fields keep their values, and ``corrupt_record`` holds the whole text.
    Text that is not a JSON object gives all fields null and the text in
    ``corrupt_record``. A null or empty value or ``{}`` gives all fields null
    and no corrupt record. Works on batch and streaming input.
    """
    kept = [F.col(c) for c in keep]
    text = records.select(*kept, F.make_valid_utf8(F.col("value").cast("string")).alias("_text"))
    # The parse is a one-row generator, so later filters on decoded fields
    # cannot be pushed beneath it and the JSON is parsed once per record.
    parsed = text.select(*kept, "_text", F.inline(F.array(F.from_json(F.col("_text"), _PAYLOAD, _JSON_OPTIONS))))
    # Spark's parser marks text that does not start with an object as
    # corrupt, but stops after the first value. Read as the only item of a
    # list, text with anything after the object is not a list of one.
    # The parsed instant and this test come from a second one-row generator:
    # a later filter (on the day, say) then lands above it instead of
    # copying the parsing into its own condition.
    t = F.col("_text")
    items = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<struct<unused:string>>", _JSON_OPTIONS)
    trailing = F.coalesce(F.size(items), F.lit(-1)) != 1
    # Spark also reads the quoted texts of infinities as numbers.
    quoted = {c: (F.abs(F.col(c)) == F.lit(float("inf"))) & t.rlike(rf'"{c}"\s*:\s*"') for c in ("engine_temperature", "vehicle_speed", "fuel_level")}
    quoted |= {c: (F.abs(F.col(f"location.{c}")) == F.lit(float("inf"))) & t.rlike(rf'"{c}"\s*:\s*"') for c in ("latitude", "longitude")}
    id_type = F.expr("schema_of_variant(vehicle_id)")
    derived = F.struct(
        parse_instant(F.col("timestamp")).alias("_ts"),
        ((t != "") & F.col(CORRUPT_RECORD).isNull() & trailing).alias("_not_object"),
        F.when(id_type == "STRING", F.expr("variant_get(vehicle_id, '$', 'string')")).alias("_vid"),
        (F.col("vehicle_id").isNotNull() & ~id_type.isin("STRING", "VOID")).alias("_bad_vid"),
        *(F.coalesce(bad, F.lit(False)).alias(f"_quoted_{c}") for c, bad in quoted.items()),
    )
    checked = parsed.select(*kept, "_text", *READING_COLUMNS, CORRUPT_RECORD, F.inline(F.array(derived)))
    ok = ~F.col("_not_object")
    bad_field = (F.col("timestamp").isNotNull() & F.col("_ts").isNull()) | F.col("_bad_vid")
    for c in quoted:
        bad_field = bad_field | F.col(f"_quoted_{c}")
    corrupt = F.when(F.col("_not_object"), F.col("_text")).otherwise(
        F.coalesce(F.col(CORRUPT_RECORD), F.when(bad_field, F.col("_text")))
    )
    renamed = {"timestamp": "_ts", "vehicle_id": "_vid"}

    def value(c: str) -> Column:
        if c == "location":
            inner = [F.when(~F.col(f"_quoted_{x}"), F.col(f"location.{x}")).alias(x) for x in ("latitude", "longitude")]
            return F.when(F.col("location").isNotNull(), F.struct(*inner))
        return F.when(~F.col(f"_quoted_{c}"), F.col(c)) if c in quoted else F.col(renamed.get(c, c))

    fields = [F.when(ok, value(c)).alias(c) for c in READING_COLUMNS]
    return checked.select(*kept, *fields, corrupt.alias(CORRUPT_RECORD))
