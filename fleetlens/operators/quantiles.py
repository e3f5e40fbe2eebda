"""Exact values at given ranks within groups, without gathering a group in one task.

A group's sorted values can be far too many for one task (a vehicle sending a
third of all readings). Value counts are therefore dealt to tasks by range, so a
large group lies in several parts, one after the other. The parts' totals say how
many values lie below each part, and so in which part a rank is; running totals
within that part lead to the value. Every size goes the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.workspace import ensure_checkpoint_dir


def in_parts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``counts`` dealt to tasks by range of ``keys`` and ``value``, with the number of the ``part``."""
    ensure_checkpoint_dir(counts.sparkSession)
    # Written once, so that a repeated task can't deal the ranges anew.
    return counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()).checkpoint()


def values_at_ranks(counts: DataFrame, keys: Sequence[str], targets: DataFrame) -> DataFrame:
    """The value at each 0-based ``rank`` of each group.

    ``counts`` has ``keys``, ``value`` (non-NaN doubles, one row per distinct
    value) and ``c`` (its count); ``targets`` has ``keys`` and ``rank``.
    Returns ``keys, rank, value``.
    """
    keys = list(keys)
    placed = in_parts(counts, keys)
    upto = lambda window: window.rowsBetween(Window.unboundedPreceding, 0)
    parts = placed.groupBy(*keys, "part").agg(F.sum("c").alias("size"))
    parts = parts.withColumn("below", F.sum("size").over(upto(Window.partitionBy(*keys).orderBy("part"))) - F.col("size"))
    asked = targets.join(parts, keys).filter((F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("size")))
    running = placed.withColumn("through", F.sum("c").over(upto(Window.partitionBy(*keys, "part").orderBy("value"))))
    through = F.col("below") + F.col("through")
    found = running.join(asked.select(*keys, "part", "rank", "below"), [*keys, "part"])
    return found.filter((through - F.col("c") <= F.col("rank")) & (F.col("rank") < through)).select(*keys, "rank", "value")


def exact_quantiles(counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Per group: ``n`` and ``q0, q1, ...``, interpolated between sorted values at ``p * (n - 1)``.

    The same definition as Spark's ``percentile``, computed by
    ``values_at_ranks`` so no group is gathered in one task.
    """
    keys = list(keys)
    sizes = counts.groupBy(*keys).agg(F.sum("c").cast("long").alias("n"))
    places = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("n") - 1)).alias("pos")) for i, p in enumerate(probabilities)])
    positions = sizes.select(*keys, "n", F.inline(places))
    around = F.array_distinct(F.array(F.floor("pos").cast("long"), F.ceil("pos").cast("long")))
    found = values_at_ranks(counts, keys, positions.select(*keys, F.explode(around).alias("rank")).distinct())
    values = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))  # two a quantile
    low, high = (F.element_at("at", side("pos").cast("long")) for side in (F.floor, F.ceil))
    between = (F.ceil("pos") - F.col("pos")) * low + (F.col("pos") - F.floor("pos")) * high
    q = positions.join(values, keys).withColumn("q", F.when(F.floor("pos") == F.ceil("pos"), low).otherwise(between))
    return q.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probabilities))])
