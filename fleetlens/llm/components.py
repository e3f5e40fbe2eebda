"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import stored


def components(edges: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of the edges ``(a, b)``.

    Each round points every node's neighbours at the smallest of them, first
    those above the node, then those below it, until only stars are left.
    """
    spark = edges.sparkSession
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, spark, name), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        below = edges.join(lowest, "a")
        edges = below.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest).distinct()
        edges = stored(edges, spark, name)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
