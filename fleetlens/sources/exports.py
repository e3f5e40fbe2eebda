"""CSV exports of readings and alerts: load them and type their text cells.

Every cell of the export is text. Numbers are trimmed and read as decimals
(``nan`` in any case is NaN; a decimal comma or other junk is null);
timestamps may use a space or ``T``, and ``+00:00``, ``Z`` or no zone, which
means UTC. Vehicle ids are kept exactly as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.text import parse_double, parse_instant
from fleetlens.operators.alerts import normalize_alert_columns
from fleetlens.schemas import ALERT_RECORD, ALERT_RECORD_COLUMNS, READING_EXPORT


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV export files (with a header) as text columns, matched by name; nothing is inferred.

    The speed may be headed ``speed`` or ``vehicle_speed``. All files must have
    the same header: one that differs is an error, as its cells would be
    misplaced. A column that the files lack is null.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    header = reader.csv(path).columns
    text = T.StructType([T.StructField(name, T.StringType()) for name in header])
    export = reader.schema(text).option("enforceSchema", False).csv(path)
    if "speed" not in header:
        export = export.withColumnRenamed("vehicle_speed", "speed")
    return export.select(*(F.col(f.name) if f.name in export.columns else F.lit(None).cast("string").alias(f.name) for f in READING_EXPORT))


def speed_column(df: DataFrame) -> str:
    """The export's speed column: ``speed``, or ``vehicle_speed`` in newer exports."""
    return "speed" if "speed" in df.columns else "vehicle_speed"


def parse_reading_export(df: DataFrame) -> DataFrame:
    """Typed flat readings from export text: ``vehicle_id, timestamp, engine_temperature, vehicle_speed, fuel_level, latitude, longitude``."""
    return df.select(
        F.col("vehicle_id"),
        parse_instant(F.col("timestamp"), utc_only=True, max_fraction=6).alias("timestamp"),
        parse_double("engine_temperature").alias("engine_temperature"),
        parse_double(speed_column(df)).alias("vehicle_speed"),
        parse_double("fuel_level").alias("fuel_level"),
        parse_double("latitude").alias("latitude"),
        parse_double("longitude").alias("longitude"),
    )


def read_alert_csv(spark: SparkSession, path: str) -> DataFrame:
    """Alert records from CSV files with a header, whose columns may differ in order from file to file.

    The message may be headed ``alert_message`` or ``message``. An empty cell is null.
    """
    cells = F.split(F.regexp_replace("value", "[\"\r\ufeff]", ""), ",")
    lines = spark.read.text(path).select(cells.alias("header"), F.col("_metadata.file_path").alias("file"))
    always = F.array(*(F.lit(c) for c in ALERT_RECORD_COLUMNS if c != "alert_message"))
    headers = lines.filter(F.size(F.array_except(always, "header")) == 0).groupBy("header").agg(F.collect_set("file").alias("files")).collect()
    reader = spark.read.options(header=True, multiLine=True, escape='"')

    def load(header: list[str], files: list[str]) -> DataFrame:
        text = T.StructType([T.StructField(name, T.StringType()) for name in header])
        alerts = normalize_alert_columns(reader.schema(text).csv(path).filter(F.col("_metadata.file_path").isin(files)))
        return alerts.withColumn("timestamp", parse_instant("timestamp", utc_only=True, max_fraction=6)).select(*ALERT_RECORD_COLUMNS)

    return reduce(DataFrame.union, [load(*row) for row in headers], spark.createDataFrame([], ALERT_RECORD))
