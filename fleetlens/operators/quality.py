"""Data-quality steps: drop unusable readings, list violations, quarantine.

Validation is opt-in: a real 125 degree reading must still raise an alert,
so the alert job does not validate unless asked to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import parse_instant
from fleetlens.functions.time import utc_date
from fleetlens.settings import ValidRanges

CHECKED_FIELDS = [
    "vehicle_id",
    "timestamp",
    "engine_temperature",
    "vehicle_speed",
    "fuel_level",
    "brake_status",
    "latitude",
    "longitude",
]


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop readings without a timestamp or with a null or NaN engine temperature."""
    temp = F.col("engine_temperature")
    return df.filter(F.col("timestamp").isNotNull() & temp.isNotNull() & ~F.isnan(temp))


def _in_range(c: Column, bounds: tuple[float, float]) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(bounds[0])) & (c <= F.lit(bounds[1]))


def _plausible_time(ts: Column, ranges: ValidRanges) -> Column:
    ok = ts.isNotNull() & (F.year(utc_date(ts)) >= F.lit(ranges.min_year))
    if ranges.max_timestamp is not None:
        ok = ok & (ts <= parse_instant(F.lit(ranges.max_timestamp)))
    return ok


def violations(
    ranges: ValidRanges = ValidRanges(),
    latitude: Column | None = None,
    longitude: Column | None = None,
    corrupt: Column | None = None,
) -> Column:
    """The names of the failing fields of a reading, in field order; an empty array when none fail.

    A null field fails; numbers also fail outside their inclusive range (NaN
    is outside every range); the timestamp fails before ``ranges.min_year``
    (UTC) or, when set, after ``ranges.max_timestamp``. ``latitude``/``longitude`` default to the fields of ``location``,
    so a null location fails both. With ``corrupt``, a non-null corrupt
    record is listed first as ``corrupt_record``.
    """
    lat = latitude if latitude is not None else F.col("location.latitude")
    lon = longitude if longitude is not None else F.col("location.longitude")
    ts = F.col("timestamp")
    checks = [
        ("vehicle_id", F.col("vehicle_id").isNotNull()),
        ("timestamp", _plausible_time(ts, ranges)),
        ("engine_temperature", _in_range(F.col("engine_temperature"), ranges.temperature)),
        ("vehicle_speed", _in_range(F.col("vehicle_speed"), ranges.speed)),
        ("fuel_level", _in_range(F.col("fuel_level"), ranges.fuel)),
        ("brake_status", F.col("brake_status").isNotNull()),
        ("latitude", _in_range(lat, ranges.latitude)),
        ("longitude", _in_range(lon, ranges.longitude)),
    ]
    if corrupt is not None:
        checks.insert(0, ("corrupt_record", corrupt.isNull()))
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


def validate_readings(df: DataFrame, ranges: ValidRanges = ValidRanges()) -> DataFrame:
    """Flat readings with ``violations`` (failing field names) and ``is_valid``."""
    return df.select(
        *CHECKED_FIELDS[:6],
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        violations(ranges).alias("violations"),
    ).withColumn("is_valid", F.size("violations") == 0)


def with_violations(df: DataFrame, ranges: ValidRanges = ValidRanges(), corrupt: str | None = None) -> DataFrame:
    """Add ``violations`` and ``is_valid`` to readings of any shape that keep ``location``."""
    v = violations(ranges, corrupt=F.col(corrupt) if corrupt else None)
    return df.withColumn("violations", v).withColumn("is_valid", F.size("violations") == 0)


def write_quarantine(invalid: DataFrame, path: str) -> None:
    """Store rejected rows, with their violations, as Parquet for later inspection."""
    invalid.write.mode("append").parquet(path)
