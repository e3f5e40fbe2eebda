"""Dashboard figures of any span of days from small summaries, one per day and delivery.

A summary holds a count and two sketches, so summaries of any days, and of the
parts of one day, can be added up without the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.stats import finite_or_null
from fleetlens.functions.time import utc_date

#: Sizes of the sketches: distinct vehicles within about 1%, shares of values within about 0.3%.
VEHICLE_BITS, TEMPERATURE_ITEMS = 14, 1200
SUMMARY = "day date, readings bigint, vehicles binary, temperatures binary"


def day_summaries(readings: DataFrame) -> DataFrame:
    """One summary per UTC day, in the columns ``SUMMARY``; readings without a time take no part."""
    return readings.filter("timestamp is not null").groupBy(utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("vehicle_id", VEHICLE_BITS).alias("vehicles"),
        F.kll_sketch_agg_double(finite_or_null("engine_temperature"), TEMPERATURE_ITEMS).alias("temperatures"),
    )


def add_summaries(readings: DataFrame, path: str) -> None:
    """Add the summaries of newly arrived ``readings`` to the store; days without new readings are not touched."""
    day_summaries(readings).write.mode("append").parquet(path)


def span_figures(summaries: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per day with readings and length of span: ``readings``, ``active_vehicles``, ``median_temp`` and ``p99_temp`` of the days up to it."""
    reached = F.array(*(F.struct(F.lit(span).alias("span_days"), F.lit(after).alias("after")) for span in spans for after in range(span)))
    parts = summaries.select(F.inline(reached), F.col("day").alias("from"), "readings", "vehicles", "temperatures")
    parts = parts.withColumn("day", F.date_add("from", F.col("after")))
    days = summaries.select("day").distinct()
    merged = parts.join(days, "day", "left_semi").groupBy("day", "span_days").agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("active_vehicles"),
        F.kll_merge_agg_double("temperatures").alias("temperatures"),
    )
    some = F.kll_sketch_get_n_double("temperatures") > 0
    at = lambda p: F.when(some, F.kll_sketch_get_quantile_double("temperatures", F.lit(p)))
    return merged.select("day", "span_days", "readings", "active_vehicles", at(0.5).alias("median_temp"), at(0.99).alias("p99_temp"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """All summaries of a store."""
    return spark.read.schema(SUMMARY).parquet(path)
