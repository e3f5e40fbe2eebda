"""Selections and reshaping of stored readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_readings(df: DataFrame, start: str, end: str, vehicles: Sequence[str] | None = None) -> DataFrame:
    """Readings of the inclusive day range ``start``..``end`` (``yyyy-MM-dd`` text), optionally of some vehicles.

    A plain filter on ``date_partition``, so a table stored partitioned by
    day is pruned to the matching folders, and a Parquet scan gets the
    vehicle test pushed down.
    """
    cond = F.col("date_partition").between(F.lit(start), F.lit(end))
    if vehicles is not None:
        cond = cond & F.col("vehicle_id").isin(list(vehicles))
    return df.filter(cond)


def minute_layout_folders(day: str) -> str:
    """The folders, as a glob, that hold one day in the year/month/day/hour/minute folder layout."""
    y, m, d = day.split("-")
    return f"year={y}/month={m}/day={d}/hour=*/minute=*"


def select_minute_layout_day(df: DataFrame, day: str) -> DataFrame:
    """Readings of one day from the year/month/day/hour/minute folder layout, filtered on the folder columns."""
    y, m, d = day.split("-")
    return df.filter((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))


def flatten_location(df: DataFrame) -> DataFrame:
    """The flat catalog reading: coordinates lifted to top level, with year, month and day."""
    return df.select(
        "vehicle_id",
        "timestamp",
        "engine_temperature",
        "vehicle_speed",
        "fuel_level",
        "brake_status",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        "year",
        "month",
        "day",
    )


def with_retention_tier(df: DataFrame, as_of: str, days: int) -> DataFrame:
    """Add ``age_days`` (``as_of`` minus the row's day) and ``tier``: ``hot`` below N days, ``cold`` below 2N, else ``expired``.

    Marks only; nothing is deleted. A day after ``as_of`` has a negative age and is hot; an unreadable day has no tier.
    """
    age = F.datediff(F.to_date(F.lit(as_of)), F.try_to_date(F.col("date_partition"), "yyyy-MM-dd"))
    tier = F.when(age < days, "hot").when(age < 2 * days, "cold").when(age >= 2 * days, "expired")
    return df.withColumn("age_days", age.cast("int")).withColumn("tier", tier)


def retention_tiers(df: DataFrame, as_of: str, days: int) -> DataFrame:
    """Per stored day: its reading count, age in days at ``as_of`` and retention tier.

    Rows are counted per day first (a partial aggregate), then each day is
    marked, so the marking touches one row per day.
    """
    counts = df.filter(F.col("date_partition").isNotNull()).groupBy("date_partition").agg(F.count(F.lit(1)).alias("readings"))
    return with_retention_tier(counts, as_of, days).select("date_partition", "age_days", "tier", "readings")
