"""Exact ranks and quartiles found by running totals over ranges, against sorting in Python and against DuckDB."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import profiling
from fleetlens.operators.quantiles import exact_quantiles, in_parts, values_at_ranks
from fleetlens.plans import sql_text
from fleetlens.sources import tables
from tests.compare import assert_same_rows
from tests.duck import connect


def _counts(spark, groups):
    rows = []
    for g, values in groups.items():
        seen = {}
        for v in values:
            seen[v] = seen.get(v, 0) + 1
        rows += [(g, v, c) for v, c in seen.items()]
    return spark.createDataFrame(rows, "g string, value double, c long")


def test_values_at_every_rank_match_sorting(spark):
    random.seed(7)
    groups = {
        "ties": [1.0] * 50 + [2.0] * 3 + [0.5],
        "spread": [random.uniform(-1e6, 1e6) for _ in range(300)],
        "tiny_gaps": [1.0 + i * 1e-12 for i in range(200)] + [1e300],
        "infinite": [-math.inf, -math.inf, 0.0, 1.0, math.inf, 5.0],
        "single": [42.0],
    }
    counts = _counts(spark, groups)
    targets = spark.createDataFrame(
        [(g, r) for g, vals in groups.items() for r in range(len(vals))], "g string, rank long"
    )
    got = values_at_ranks(counts, ["g"], targets).collect()
    expected = [(g, r, v) for g, vals in groups.items() for r, v in enumerate(sorted(vals))]
    assert_same_rows(got, expected, rel=0)


def test_quartiles_equal_those_of_sorted_values(spark):
    random.seed(3)
    groups = {f"g{i}": [round(random.gauss(80, 15), 1) for _ in range(random.randint(1, 400))] for i in range(12)}
    counts = _counts(spark, groups)
    found = exact_quantiles(counts, ["g"], [0.25, 0.5, 0.75])
    expected = []
    for g, vals in groups.items():
        s, n = sorted(vals), len(vals)
        qs = []
        for p in (0.25, 0.5, 0.75):
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            qs.append(s[lo] if lo == hi else (hi - pos) * s[lo] + (pos - lo) * s[hi])
        expected.append((g, n, *qs))
    assert_same_rows(found.collect(), expected, rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_box_plot_with_large_groups_matches_duckdb(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    actual = profiling.sensor_distribution(tables.readings(spark, data_dir), exact=True)
    expected = connect(data_dir).execute(sql_text("sensor_distribution")).fetchall()
    assert_same_rows(actual.collect(), expected)


def test_large_group_is_spread_over_several_parts(spark):
    """One vehicle has nearly all values; it lies in several parts, one after the other."""
    counts = spark.range(20_000).selectExpr("if(id < 19000, 'hot', 'v' || id) g", "cast(pmod(id * 7919, 20000) as double) value", "1L c")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = sorted(in_parts(counts, ["g"]).filter("g = 'hot'").groupBy("part").agg(F.min("value").alias("low"), F.count("*").alias("n")).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) >= 4 and max(row.n for row in parts) < 10_000
    assert [row.low for row in parts] == sorted(row.low for row in parts)
