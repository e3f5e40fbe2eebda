"""Alert rules: detect, label, identify, narrow, route and count alerts.

The ordered rule list drives everything: the filter is the OR of the rules,
and type, message and severity come from the first rule that holds, so a
reading that breaks several rules raises exactly one alert. Comparisons are
Spark's: NaN is above every limit and never below one, and a null sensor
never matches its rule while a later rule still can.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ids import stable_uuid
from fleetlens.functions.text import double_text
from fleetlens.functions.time import utc_parts
from fleetlens.schemas import ALERT_RECORD_COLUMNS, STORED_ALERT_COLUMNS
from fleetlens.settings import (
    CRITICAL_ALERT_TOPIC,
    CRITICAL_SEVERITIES,
    DEFAULT_RULES,
    GENERAL_ALERT_TOPIC,
    AlertRule,
)


def rule_holds(rule: AlertRule) -> Column:
    """True when the reading breaks ``rule``; null (not a match) when the sensor is null."""
    c = F.col(rule.column)
    if rule.above is not None:
        return c > F.lit(rule.above)
    return c < F.lit(rule.below)


def _first_match(rules: Sequence[AlertRule], value) -> Column:
    expr = None
    for rule in rules:
        v = value(rule)
        expr = F.when(rule_holds(rule), v) if expr is None else expr.when(rule_holds(rule), v)
    return expr


def _message(rule: AlertRule) -> Column:
    return F.concat(F.lit(rule.label), double_text(rule.column), F.lit(rule.unit))


def alert_type(rules: Sequence[AlertRule] = DEFAULT_RULES) -> Column:
    """The type of the alert that a reading raises, null when it raises none."""
    return _first_match(rules, lambda r: F.lit(r.alert_type))


def detect_alerts(
    df: DataFrame,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
    alert_id: Column | str = "stable",
) -> DataFrame:
    """Keep readings that break a rule and add ``alert_id, alert_type, alert_message, severity``.

    ``alert_id`` is ``"stable"`` (a UUID-shaped hash of vehicle, instant and
    type, so copies of one reading share an id), ``"random"`` (Spark's
    ``uuid()``), or any Column, such as a hash of the record's topic offset.
    Passing one rule applies it alone, so no earlier rule can mask it.
    """
    hit = reduce(lambda a, b: a | b, [rule_holds(r) for r in rules])
    out = df.filter(hit).withColumns(
        {
            "alert_type": alert_type(rules),
            "alert_message": _first_match(rules, _message),
            "severity": _first_match(rules, lambda r: F.lit(r.severity)),
        }
    )
    if isinstance(alert_id, Column):
        ident = alert_id
    elif alert_id == "stable":
        ident = stable_uuid(F.col("vehicle_id"), F.col("timestamp"), F.col("alert_type"))
    elif alert_id == "random":
        ident = F.expr("uuid()")
    else:
        raise ValueError(f"unknown alert id mode: {alert_id}")
    out = out.withColumn("alert_id", ident)
    return out.select(*df.columns, "alert_id", "alert_type", "alert_message", "severity")


def with_stable_alert_id(df: DataFrame) -> DataFrame:
    """Replace ``alert_id`` by the stable id of (vehicle, instant, type)."""
    return df.withColumn("alert_id", stable_uuid(F.col("vehicle_id"), F.col("timestamp"), F.col("alert_type")))


def normalize_alert_columns(alerts: DataFrame) -> DataFrame:
    """Accept alert tables that name the message column ``message`` instead of ``alert_message``."""
    if "alert_message" not in alerts.columns and "message" in alerts.columns:
        return alerts.withColumnRenamed("message", "alert_message")
    return alerts


def stored_alerts(wide: DataFrame) -> DataFrame:
    """Narrow wide alerts to the seven columns of the stored alerts table."""
    return wide.select(*STORED_ALERT_COLUMNS)


def alert_records(alerts: DataFrame) -> DataFrame:
    """The nine catalog alert columns: the alert record plus its UTC year, month and day."""
    parts = utc_parts("timestamp")
    return alerts.select(
        *ALERT_RECORD_COLUMNS,
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
    )


def route_alerts(
    alerts: DataFrame,
    general_topic: str = GENERAL_ALERT_TOPIC,
    critical_topic: str = CRITICAL_ALERT_TOPIC,
    critical_severities: Sequence[str] = CRITICAL_SEVERITIES,
) -> DataFrame:
    """One row per (alert, topic): every alert goes to the general topic, critical ones also to the critical topic.

    A narrow ``explode`` of at most two topics: no join, no shuffle, and it
    works unchanged on a stream.
    """
    topics = F.when(
        F.col("severity").isin(*critical_severities), F.array(F.lit(general_topic), F.lit(critical_topic))
    ).otherwise(F.array(F.lit(general_topic)))
    return alerts.select(F.explode(topics).alias("topic"), *alerts.columns)


def alert_counts(alerts: DataFrame, column: str) -> DataFrame:
    """Alerts per value of ``column`` (nulls skipped), most frequent first.

    The count is a partial aggregate: each task counts its own rows first,
    so a value holding a third of all alerts ships one row per task.
    """
    return (
        alerts.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.desc("alert_count"), F.asc(column))
    )
