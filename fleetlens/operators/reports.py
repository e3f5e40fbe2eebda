"""Fleet reports over stored readings: outliers, speed profile, maintenance, fuel, violations.

Each report reads one table, filters on ``date_partition`` first (pruning
day folders and pushing the test into the Parquet scan), aggregates with a
partial aggregate before the shuffle, and filters groups afterwards. A mean
that a priority label is drawn from is an exact decimal mean; means that are
only reported use Spark's double average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.stats import exact_mean
from fleetlens.operators.selection import select_readings


def temperature_outliers(
    df: DataFrame, day: str, limit: int = 20, max_above: float = 105.0, std_above: float = 10.0
) -> DataFrame:
    """The hottest or most erratic vehicles of one day, hottest first (a top-k report)."""
    stats = (
        df.filter(F.col("date_partition") == F.lit(day))
        .groupBy("vehicle_id")
        .agg(
            F.avg("engine_temperature").alias("avg_temp"),
            F.max("engine_temperature").alias("max_temp"),
            F.min("engine_temperature").alias("min_temp"),
            F.stddev_samp("engine_temperature").alias("std_temp"),
        )
    )
    kept = stats.filter((F.col("max_temp") > max_above) | (F.col("std_temp") > std_above))
    return kept.orderBy(F.desc("max_temp"), F.asc_nulls_first("vehicle_id")).limit(limit)


def speed_profile(
    df: DataFrame, start: str, end: str, vehicles: Sequence[str], width: int = 10
) -> DataFrame:
    """Speed histogram of some vehicles pooled together, with mean fuel and temperature per bucket.

    ``speed_range`` is ``floor(speed / width) * width``; a null or NaN speed
    forms its own null bucket rather than landing in bucket 0.
    """
    speed = F.col("vehicle_speed")
    bucket = F.when(speed.isNotNull() & ~F.isnan(speed), F.floor(speed / F.lit(width)) * F.lit(width))
    return (
        select_readings(df, start, end, vehicles)
        .groupBy(bucket.cast("bigint").alias("speed_range"))
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.avg("fuel_level").alias("avg_fuel_level"),
            F.avg("engine_temperature").alias("avg_engine_temp"),
        )
        .orderBy(F.asc_nulls_last("speed_range"))
    )


def maintenance_candidates(
    df: DataFrame,
    start: str,
    end: str,
    hot: float = 100.0,
    low_fuel: float = 10.0,
) -> DataFrame:
    """Vehicles that need maintenance over a date range, with statistics and a four-level priority."""
    temp = F.col("engine_temperature")
    stats = (
        df.filter(F.col("date_partition").between(F.lit(start), F.lit(end)))
        .groupBy("vehicle_id")
        .agg(
            exact_mean("engine_temperature").alias("avg_temp"),
            F.max("engine_temperature").alias("max_temp"),
            F.count_if(temp > F.lit(hot)).alias("high_temp_events"),
            F.avg("vehicle_speed").alias("avg_speed"),
            F.max("vehicle_speed").alias("max_speed"),
            F.min("fuel_level").alias("min_fuel"),
        )
    )
    events, mx = F.col("high_temp_events"), F.col("max_temp")
    kept = stats.filter((events > 0) | (mx > F.lit(hot)) | (F.col("min_fuel") < F.lit(low_fuel)))
    priority = (
        F.when((events > 5) & (mx > 110), "URGENT")
        .when((events > 2) | (mx > 105), "HIGH")
        .when(F.col("avg_temp") > 95, "MEDIUM")
        .otherwise("LOW")
    )
    return kept.withColumn("maintenance_priority", priority).orderBy(
        F.desc("high_temp_events"), F.desc("max_temp"), F.asc_nulls_first("vehicle_id")
    )


def daily_fuel_usage(df: DataFrame, start: str, end: str, more_than: int = 100) -> DataFrame:
    """Fuel range (max minus min, ignoring order and refuelling) and mean speed of well-sampled vehicle-days."""
    stats = (
        df.filter(F.col("date_partition").between(F.lit(start), F.lit(end)))
        .groupBy("vehicle_id", "date_partition")
        .agg(
            F.avg("vehicle_speed").alias("avg_speed"),
            F.avg("fuel_level").alias("avg_fuel"),
            F.count(F.lit(1)).alias("readings_count"),
            (F.max("fuel_level") - F.min("fuel_level")).alias("fuel_consumption"),
        )
    )
    return stats.filter(F.col("readings_count") > more_than).orderBy(
        F.asc_nulls_first("date_partition"), F.asc_nulls_first("vehicle_id")
    )


def daily_violations(
    df: DataFrame,
    start: str,
    end: str,
    more_than: int = 5,
    hot: float = 95.0,
    fast: float = 120.0,
    low_fuel: float = 20.0,
) -> DataFrame:
    """Threshold breaches per vehicle-day; one reading can count three times. Lists the busy vehicle-days."""
    stats = (
        df.filter(F.col("date_partition").between(F.lit(start), F.lit(end)))
        .groupBy("vehicle_id", "date_partition")
        .agg(
            F.count(F.lit(1)).alias("total_readings"),
            F.count_if(F.col("engine_temperature") > hot).alias("high_temp_count"),
            F.count_if(F.col("vehicle_speed") > fast).alias("speeding_count"),
            F.count_if(F.col("fuel_level") < low_fuel).alias("low_fuel_count"),
        )
        .withColumn("total_anomalies", F.col("high_temp_count") + F.col("speeding_count") + F.col("low_fuel_count"))
    )
    return stats.filter(F.col("total_anomalies") > more_than).orderBy(
        F.desc("total_anomalies"), F.asc_nulls_first("vehicle_id"), F.asc_nulls_first("date_partition")
    )
