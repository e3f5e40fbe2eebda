"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``date_format`` renders in the session time zone, so a job started on
a host in another zone would write different partition values. These
expressions work on epoch microseconds instead, which makes the partition
layout the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as a DATE (null stays null)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_parts(ts: Column | str) -> dict[str, Column]:
    """Zero-padded UTC year, month, day, hour, minute, date and minute path."""
    micros = F.unix_micros(_col(ts))
    day = utc_date(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    year = F.date_format(day, "yyyy")
    month = F.date_format(day, "MM")
    dom = F.date_format(day, "dd")
    hour = F.lpad(F.floor(of_day / F.lit(MICROS_PER_HOUR)).cast("string"), 2, "0")
    minute = F.lpad(F.floor(F.pmod(micros, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("string"), 2, "0")
    sep = F.lit("/")
    return {
        "year": year,
        "month": month,
        "day": dom,
        "hour": hour,
        "minute": minute,
        "date_partition": F.date_format(day, "yyyy-MM-dd"),
        "partition_key": F.concat(year, sep, month, sep, dom, sep, hour, sep, minute),
    }


def with_time_columns(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``year, month, day, hour, minute, date_partition, partition_key`` in UTC.

    All seven are null when the timestamp is null; clock-fault years such as
    1970 or 2038 are formatted like any other.
    """
    return df.withColumns(utc_parts(ts))
