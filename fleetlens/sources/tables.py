"""Read the stored Parquet tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its fixed schema (no inference, strings stay strings)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored processed readings, ``vehicle_telemetry``."""
    return read_table(spark, data_dir, "vehicle_telemetry")


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored alerts, ``vehicle_alerts``."""
    return read_table(spark, data_dir, "vehicle_alerts")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's cores when the input gives fewer splits.

    Decoding JSON is the costliest per-row step; a topic landed as a few
    large files would otherwise decode on a few cores. On a large input the
    scan already has more splits than cores and nothing is added.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records of the telemetry topic as a batch table, spread for decoding."""
    return spread(read_table(spark, data_dir, "telemetry_topic"))


def reading_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV export of readings, every cell as text; the speed column may be named ``vehicle_speed``."""
    stored = spark.read.parquet(table_path(data_dir, "reading_exports")).columns
    if "speed" in stored or "vehicle_speed" not in stored:
        return read_table(spark, data_dir, "reading_exports")
    names = TABLE_SCHEMAS["reading_exports"].fieldNames()
    exports = spark.read.parquet(table_path(data_dir, "reading_exports")).withColumnRenamed("vehicle_speed", "speed")
    return exports.select(*names)


def save_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet to ``path``; an existing folder is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)


def load_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with an explicit schema, in that schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

