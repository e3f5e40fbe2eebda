"""Profiles of readings and alerts: summaries, distributions, densities, audits.

These are the numbers behind the fleet charts (box plots, position scatter,
alert bars), computed as distributed aggregates instead of on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.stats import exact_mean, finite_or_null, round2
from fleetlens.functions.text import parse_decimal
from fleetlens.operators.quantiles import exact_quantiles
from fleetlens.workspace import ensure_checkpoint_dir

SENSORS = ["engine_temperature", "vehicle_speed", "fuel_level"]
_SHORT = {"engine_temperature": "temp", "vehicle_speed": "speed", "fuel_level": "fuel"}


def vehicle_summary(readings: DataFrame) -> DataFrame:
    """Mean, maximum and minimum of the three sensors per vehicle, to two decimals.

    NaN and null values are skipped; a mean is the exact decimal sum over the
    count, then rounded half to even at two decimals.
    """
    aggs = []
    for sensor in SENSORS:
        x = finite_or_null(sensor)
        short = _SHORT[sensor]
        aggs += [
            round2(exact_mean(x)).alias(f"avg_{short}"),
            round2(F.max(x)).alias(f"max_{short}"),
            round2(F.min(x)).alias(f"min_{short}"),
        ]
    return readings.filter(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(*aggs)


def _long_values(readings: DataFrame) -> DataFrame:
    """(vehicle, sensor, value) for every non-null, non-NaN sensor value of a known vehicle."""
    long = readings.filter(F.col("vehicle_id").isNotNull()).unpivot(
        ["vehicle_id"], SENSORS, "sensor", "value"
    )
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


#: Parts that the values of a group are compared with its quartiles in.
BOX_PARTS = 16


def _box(counts: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outliers from value counts and per-group quartiles; a large group is spread over several tasks."""
    q1, q3 = F.col("q1"), F.col("q3")
    iqr = q3 - q1
    lo, hi = q1 - F.lit(1.5) * iqr, q3 + F.lit(1.5) * iqr
    v = F.col("value")
    dealt = counts.withColumn("part", F.pmod(F.xxhash64("value"), F.lit(BOX_PARTS)).cast("int"))
    copies = quartiles.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(BOX_PARTS - 1))))
    joined = dealt.join(copies, ["vehicle_id", "sensor", "part"])
    return (
        joined.groupBy("vehicle_id", "sensor", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= lo, v)).alias("lower_whisker"),
            F.max(F.when(v <= hi, v)).alias("upper_whisker"),
            F.sum(F.when((v < lo) | (v > hi), F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("outlier_count"),
        )
    )


def sensor_distribution(readings: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Box-plot numbers per (vehicle, sensor): n, quartiles, whiskers (furthest values within 1.5 IQR) and outliers.

    Values are first counted per (vehicle, sensor, value), a partial
    aggregate, so a vehicle with a third of all readings ships one row per
    distinct value, not per reading. ``exact`` quartiles interpolate between
    the sorted values at ``p * (n - 1)`` and are found by running totals over
    ranges of the values (``exact_quantiles``), whatever the size of a group.
    ``exact=False`` uses a fixed-size quantile sketch per group instead,
    with a rank error of at most ``n / accuracy``.
    """
    keys = ["vehicle_id", "sensor"]
    long = _long_values(readings)
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    if exact:
        # The counts feed the quartiles and the whiskers: compute them once
        # and keep them in the shared checkpoint folder.
        ensure_checkpoint_dir(readings.sparkSession)
        counts = counts.checkpoint()
        quartiles = exact_quantiles(counts, keys, [0.25, 0.5, 0.75]).toDF(*keys, "n", "q1", "median", "q3")
    else:
        q = long.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        quartiles = q.select(
            *keys, F.col("n").cast("bigint").alias("n"),
            F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        )
    return _box(counts, quartiles).select(
        "vehicle_id", "sensor", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"
    )


def position_density(exports: DataFrame, cell: str = "0.01") -> DataFrame:
    """Readings per GPS grid cell, computed exactly on the decimal text of the coordinates.

    ``lat_cell = floor(latitude / cell)``; 19.43 lies in cell 1943 and -0.001
    in cell -1, however many digits the text has. Rows with a missing or NaN
    coordinate are left out.
    """
    size = F.lit(cell).cast("decimal(10,6)")

    def index(name: str) -> Column:
        # Digits beyond the twentieth decimal only matter below zero, where they can lead to the cell below.
        text = F.trim(name)
        long = text.rlike(r"^[+-]?[0-9]*\.[0-9]{21,}$")
        kept = F.when(long, F.regexp_extract(text, r"^[+-]?[0-9]*\.[0-9]{20}", 0)).otherwise(text)
        more = long & text.rlike(r"^-.*\.[0-9]{20}[0-9]*[1-9]")
        # Whole division keeps every digit; a quotient would be rounded to the decimal's scale.
        degrees = parse_decimal(kept, "decimal(38,20)")
        whole, rest = F.call_function("div", degrees, size), degrees % size
        return F.when((rest < 0) | ((rest == 0) & more), whole - 1).otherwise(whole)

    cells = exports.select(index("latitude").alias("lat_cell"), index("longitude").alias("lon_cell")).filter(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("readings"))


def distinct_values(
    readings: DataFrame,
    alerts: DataFrame,
    reading_columns: Sequence[str] = ("year", "month", "day", "date_partition"),
    alert_columns: Sequence[str] = ("alert_type", "severity"),
) -> DataFrame:
    """Each distinct non-null value of the chosen columns, with the column's number of distinct values."""

    def long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], list(cols), "column_name", "value"
        )

    values = long(readings, reading_columns).unionByName(long(alerts, alert_columns))
    values = values.filter(F.col("value").isNotNull()).distinct()
    per_column = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return values.join(per_column, "column_name").select("column_name", "value", "n_distinct")


def _stage_rows(stats: DataFrame, stages: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{s}', `{s}`" for s in stages)
    return stats.selectExpr(f"stack({len(stages)}, {pairs}) as (stage, row_count)")


def flow_audit(decoded_topic: DataFrame, readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Rows at each stage of the data flow; a stage passes only when it is not empty.

    Each table is scanned once, with all of its stage counts in one aggregate.
    """
    topic = decoded_topic.agg(
        F.count(F.lit(1)).alias("topic"),
        F.count_if(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()).alias("decoded"),
    )
    stored = readings.agg(F.count(F.lit(1)).alias("stored_readings"))
    alert_stats = alerts.agg(
        F.count(F.lit(1)).alias("stored_alerts"),
        F.count_if(F.col("severity") == "HIGH").alias("critical_alerts"),
    )
    rows = (
        _stage_rows(topic, ["topic", "decoded"])
        .unionByName(_stage_rows(stored, ["stored_readings"]))
        .unionByName(_stage_rows(alert_stats, ["stored_alerts", "critical_alerts"]))
    )
    return rows.select("stage", F.col("row_count").cast("bigint").alias("row_count"), (F.col("row_count") > 0).alias("passed"))


def vehicle_report(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per vehicle seen in the readings or the alerts: reading statistics and alert counts.

    Both sides are aggregated per vehicle before the full outer join, so the
    join meets two tables already partitioned by vehicle and never sees a
    raw row; counts are 0 for a vehicle missing from one side.
    """
    stats = (
        readings.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(finite_or_null("engine_temperature")).alias("avg_temp"),
            F.max(finite_or_null("engine_temperature")).alias("max_temp"),
            F.avg(finite_or_null("vehicle_speed")).alias("avg_speed"),
            F.max(finite_or_null("vehicle_speed")).alias("max_speed"),
            F.min(finite_or_null("fuel_level")).alias("min_fuel"),
        )
    )
    counts = (
        alerts.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("severity") == "HIGH").alias("high_alerts"))
    )
    zero = F.lit(0).cast("bigint")
    return stats.join(counts, "vehicle_id", "full_outer").select(
        "vehicle_id",
        F.coalesce("readings", zero).alias("readings"),
        "avg_temp",
        "max_temp",
        "avg_speed",
        "max_speed",
        "min_fuel",
        F.coalesce("alerts", zero).alias("alerts"),
        F.coalesce("high_alerts", zero).alias("high_alerts"),
    )


def stage_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Row counts of arbitrary named DataFrames, one row per name (for audits of a custom flow)."""
    out: DataFrame | None = None
    for name, df in frames.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("row_count") > 0)


# Lateness of the streaming window analyses, in seconds: sliding, 5-minute, 10-minute and daily windows.
DELAY_LIMITS = {"late_1m": 60, "late_5m": 300, "late_10m": 600, "late_24h": 86_400}
#: A record that trails its event time by more than 30 days comes from a device with a wrong clock.
CLOCK_FAULT_S = 30 * 86_400


def arrival_delays(decoded: DataFrame, arrived: str = "broker_ts", limits: dict[str, int] = DELAY_LIMITS, fault_s: int = CLOCK_FAULT_S) -> DataFrame:
    """Per UTC arrival day: how late records arrive relative to their event time.

    ``records`` counts every record, ``timed`` those with an event time,
    ``future`` those whose event time is after their arrival, ``past_faults``
    those that trail it by more than ``fault_s`` seconds (both clock faults),
    and each ``late_*`` column those arriving more than that many seconds
    after their event time, i.e. the records a watermark with that lateness
    could drop. ``max_delay_s`` is the largest delay in seconds. Past clock
    faults count as neither, so they don't blur the choice of a lateness.
    """
    delay = (F.unix_micros(F.col(arrived)) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)
    day = F.date_format(F.date_from_unix_date(F.floor(F.unix_micros(F.col(arrived)) / F.lit(86_400_000_000)).cast("int")), "yyyy-MM-dd")
    aggs = [
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("timestamp")).alias("timed"),
        F.count_if(delay < 0).alias("future"),
        F.count_if(delay > fault_s).alias("past_faults"),
    ]
    aggs += [F.count_if((delay > F.lit(float(s))) & (delay <= fault_s)).alias(name) for name, s in limits.items()]
    aggs.append(F.max(F.when(delay <= fault_s, delay)).alias("max_delay_s"))
    return decoded.groupBy(day.alias("arrival_date")).agg(*aggs)


def duplicate_deliveries(records: DataFrame, within_s: int = 30) -> DataFrame:
    """Per UTC arrival day: records, and those repeating an earlier record's key and value within ``within_s`` seconds.

    Producers retry, so the same message can arrive twice. A record is a
    repeat when the previous arrival of the same (key, value) is at most
    ``within_s`` seconds earlier. Instead of sorting each (key, value) group
    (one group of identical copies can hold a large share of all records),
    arrivals are cut into ``within_s`` buckets: every record but the first
    of its bucket is a repeat, and the first one is a repeat when the
    previous bucket's last arrival is close enough. That needs only
    aggregates per (group, bucket) and an equi-join of those aggregates.
    """
    span = within_s * 1_000_000
    t = F.unix_micros(F.col("broker_ts"))
    keyed = records.select(
        F.col("msg_key").alias("k"),
        F.md5(F.coalesce(F.col("value"), F.lit(b""))).alias("h"),
        F.col("value").isNull().alias("null_value"),
        t.alias("t"),
        F.floor(t / F.lit(span)).alias("bucket"),
    )
    group = ["k", "h", "null_value"]
    buckets = keyed.groupBy(*group, "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )
    previous = buckets.select(
        *group, (F.col("bucket") + 1).alias("bucket"), F.col("last_t").alias("previous_last_t")
    )
    joined = buckets.join(previous, [buckets[c].eqNullSafe(previous[c]) for c in [*group, "bucket"]], "left").select(
        buckets["*"], previous["previous_last_t"]
    )
    repeats = (F.col("n") - 1) + F.when(F.col("first_t") - F.col("previous_last_t") <= F.lit(span), 1).otherwise(0)
    day = F.date_format(F.date_from_unix_date(F.floor(F.col("first_t") / F.lit(86_400_000_000)).cast("int")), "yyyy-MM-dd")
    return joined.groupBy(day.alias("arrival_date")).agg(
        F.sum("n").cast("bigint").alias("records"), F.sum(repeats).cast("bigint").alias("duplicates")
    )

