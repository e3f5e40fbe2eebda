"""Runs of a vehicle's events that follow each other closely: trips and alert incidents.

A run ends where the next event comes later than the allowed gap. Events are
first put into runs hour by hour, so a vehicle that sends a third of all rows
is still spread over many tasks; only one row per run and hour is left when
the hours of a vehicle are joined up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.stats import finite_or_null
from fleetlens.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from fleetlens.schemas import ALERT_RECORD_COLUMNS

EARTH_RADIUS_KM = 6371.0


def _ordered(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order)


def _numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], start: str, end: str, gap_minutes: int) -> DataFrame:
    """``df`` with ``_run``: rises by one where a row starts more than the gap after the row before it ends."""
    w = _ordered(keys, order)
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(w))
    first = F.coalesce(pause > gap_minutes * MICROS_PER_MINUTE, F.lit(True)).cast("bigint")
    return df.withColumn("_first", first).withColumn("_run", F.sum("_first").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_first")


def _hour(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_HOUR)


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two positions with ``lat`` and ``lon`` in degrees; null where one is null."""
    lat1, lat2 = F.radians(a["lat"]), F.radians(b["lat"])
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def trips(readings: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """One row per trip: a vehicle's readings without a pause of more than ``gap_minutes``.

    Readings without vehicle or time are left out, and repeated rows count
    once. Null and NaN values are skipped. The distance joins successive valid
    positions; (0, 0) is none.
    """
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    valid = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    at = F.when(valid, F.struct(F.col("timestamp").alias("ts"), lat.alias("lat"), lon.alias("lon")))
    rows = readings.filter("vehicle_id is not null and timestamp is not null").distinct()
    rows = rows.select("vehicle_id", "timestamp", "engine_temperature", "vehicle_speed", "fuel_level", at.alias("_at"), _hour("timestamp").alias("_hour"))

    keys, order = ["vehicle_id", "_hour"], ["timestamp", "_at"]
    rows = _numbered(rows, keys, order, "timestamp", "timestamp", gap_minutes)
    earlier = _ordered(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.last(F.when(F.col("_at").isNotNull(), F.struct("_run", "_at")), ignorenulls=True).over(earlier))
    step = F.when(F.col("_before._run") == F.col("_run"), distance_km(F.col("_before._at"), F.col("_at")))
    parts = rows.groupBy(*keys, "_run").agg(
        F.min("timestamp").alias("trip_start"),
        F.max("timestamp").alias("trip_end"),
        F.count("*").alias("readings"),
        F.max(finite_or_null("vehicle_speed")).alias("max_speed"),
        F.max(finite_or_null("engine_temperature")).alias("max_temp"),
        F.min(finite_or_null("fuel_level")).alias("_least"),
        F.max(finite_or_null("fuel_level")).alias("_most"),
        F.sum(step).alias("_km"),
        F.min("_at").alias("_from"),
        F.max("_at").alias("_to"),
    )

    parts = _numbered(parts.drop("_run"), ["vehicle_id"], ["trip_start"], "trip_start", "trip_end", gap_minutes)
    earlier = _ordered(["vehicle_id"], ["trip_start"]).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.last(F.when(F.col("_to").isNotNull(), F.struct("_run", "_to")), ignorenulls=True).over(earlier))
    joint = F.when(F.col("_before._run") == F.col("_run"), distance_km(F.col("_before._to"), F.col("_from")))
    return (
        parts.groupBy("vehicle_id", "_run")
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("readings").alias("readings"),
            F.max("max_speed").alias("max_speed"),
            F.max("max_temp").alias("max_temp"),
            (F.max("_most") - F.min("_least")).alias("fuel_consumption"),
            F.sum(F.coalesce("_km", F.lit(0.0)) + F.coalesce(joint, F.lit(0.0))).alias("distance_km"),
        )
        .drop("_run")
    )


def incidents(alerts: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """One row per incident: a vehicle's alerts of one type without a pause of more than ``gap_minutes``.

    An alert delivered again, under whatever id, counts once. Alerts without
    vehicle or time are left out.
    """
    what = [c for c in ALERT_RECORD_COLUMNS if c not in ("alert_id", "severity")]
    rows = alerts.filter("vehicle_id is not null and timestamp is not null").select(*what).distinct()
    rows = rows.withColumn("_hour", _hour("timestamp"))
    rows = _numbered(rows, ["vehicle_id", "alert_type", "_hour"], ["timestamp"], "timestamp", "timestamp", gap_minutes)
    parts = rows.groupBy("vehicle_id", "alert_type", "_hour", "_run").agg(
        F.min("timestamp").alias("incident_start"), F.max("timestamp").alias("incident_end"), F.count("*").alias("alerts")
    )
    parts = _numbered(parts.drop("_run"), ["vehicle_id", "alert_type"], ["incident_start"], "incident_start", "incident_end", gap_minutes)
    return (
        parts.groupBy("vehicle_id", "alert_type", "_run")
        .agg(F.min("incident_start").alias("incident_start"), F.max("incident_end").alias("incident_end"), F.sum("alerts").alias("alerts"))
        .drop("_run")
    )
