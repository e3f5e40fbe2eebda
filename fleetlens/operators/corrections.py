"""Correct published windows when readings arrive after their window has closed.

A window is published once its lateness has passed. Readings that the broker
stores later than that belong to a few windows, which are computed again from all
their readings. The store only grows: a corrected window is added as a new
revision, and readers take the newest one, so nothing is lost if a run breaks off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_parts

KEY = ["window_start", "window_end", "vehicle_id"]


@dataclass(frozen=True)
class WindowAnalysis:
    """An analysis of event-time windows, the windows' size, and how long after its end a window is published."""

    compute: Callable[..., DataFrame]
    size: str
    lateness: str


def _in_windows(readings: DataFrame, analysis: WindowAnalysis) -> DataFrame:
    """Readings with the bounds of their window and whether they came too late for it; those without a time take no part."""
    window = F.window("timestamp", analysis.size)
    bounds = readings.filter("timestamp is not null").withColumn("_window", window)
    bounds = bounds.withColumns({"window_start": F.col("_window.start"), "window_end": F.col("_window.end")}).drop("_window")
    late = F.col("broker_ts") > F.col("window_end") + F.expr(f"INTERVAL {analysis.lateness}")
    return bounds.withColumn("late", F.coalesce(late, F.lit(False)))


def _same(left: DataFrame, right: DataFrame) -> Column:
    """Equal windows of one vehicle; readings without a vehicle id share a window."""
    return (left["window_start"] == right["window_start"]) & left["vehicle_id"].eqNullSafe(right["vehicle_id"])


def first_published(readings: DataFrame, analysis: WindowAnalysis) -> DataFrame:
    """The windows as first published: without the readings that came too late."""
    return analysis.compute(_in_windows(readings, analysis).filter(~F.col("late")).drop("late", "window_start", "window_end"), analysis.size)


def corrected_windows(readings: DataFrame, analysis: WindowAnalysis) -> DataFrame:
    """The windows with late readings, computed from all their readings, with ``late_readings`` and whether they were ``published`` before.

    ``readings`` has ``broker_ts``. Other windows are left out. Where the
    readings are stored by ``date_partition``, only days with such a window are read.
    """
    placed = _in_windows(readings, analysis)
    late = placed.filter("late").groupBy(*KEY).agg(F.count("*").alias("late_readings"))
    if "date_partition" in readings.columns:
        days = late.select(F.explode(F.array(*(utc_parts(c)["date_partition"] for c in KEY[:2])))).distinct()
        placed = placed.filter(F.col("date_partition").isin([day for (day,) in days.collect()]))  # one row per day
    concerned = placed.join(late, _same(placed, late), "left_semi")
    windows = analysis.compute(concerned.drop("late", "window_start", "window_end"), analysis.size)
    counts = concerned.groupBy(*KEY).agg(F.count_if("late").alias("late_readings"), (F.count_if(~F.col("late")) > 0).alias("published"))
    return windows.join(counts, _same(windows, counts)).select(windows["*"], "late_readings", "published")


def schema_text(df: DataFrame) -> str:
    """The columns of ``df`` as ``read_window_store`` takes them."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def read_window_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest revision of every window stored at ``path``, in the columns of ``schema``."""
    try:
        stored = spark.read.schema(f"{schema}, revision int, day string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in stored.columns if c not in (*KEY, "revision", "day")]
    newest = stored.groupBy(*KEY).agg(F.max_by(F.struct(*values), "revision").alias("newest"))
    return newest.select(*KEY, "newest.*").select(*spark.createDataFrame([], schema).columns)


def store_windows(windows: DataFrame, path: str, revision: int) -> int:
    """Add those of ``windows`` that the store doesn't hold with the same values yet; returns how many.

    A second run over the same windows adds none. ``revision`` must exceed
    that of the windows it replaces.
    """
    spark, names = windows.sparkSession, windows.columns
    known = read_window_store(spark, path, schema_text(windows))
    new = windows.exceptAll(known).select(*names)
    dated = new.withColumns({"revision": F.lit(revision), "day": utc_parts("window_start")["date_partition"]}).checkpoint()
    count = dated.count()
    if count:
        dated.write.mode("append").partitionBy("day").parquet(path)
    return count
