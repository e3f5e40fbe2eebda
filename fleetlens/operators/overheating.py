"""Warn that an engine will overheat before its temperature alert fires.

Readings are summed up by vehicle and minute. A logistic regression learns from
minutes of the past whether the alert limit was passed in the minutes after
them, and gives later minutes a probability. A minute is described only by what
the vehicle had sent by its end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.stats import finite_or_null

MINUTE = 60


@dataclass(frozen=True)
class OverheatModel:
    """The alert limit, how many minutes ahead to look, how many back, and sensor ranges beyond which a value is a fault."""

    limit: float = 90.0
    ahead: int = 5
    back: int = 10
    usable: tuple[float, float] = (-30.0, 200.0)


def engine_minutes(readings: DataFrame, model: OverheatModel = OverheatModel()) -> DataFrame:
    """One row per ``vehicle_id`` and UTC ``minute`` (counted since 1970) with a temperature: the highest, and what describes the minute.

    Readings without vehicle, time or temperature take no part.
    """
    temp, speed = F.col("engine_temperature"), F.col("vehicle_speed")
    sound = F.when(temp.between(*model.usable), temp)
    moving = F.when(speed.between(0, 400), speed)
    at = F.unix_micros("timestamp")
    kept = readings.filter("vehicle_id is not null and timestamp is not null").filter(finite_or_null(temp).isNotNull())
    return kept.groupBy("vehicle_id", F.floor(at / (MINUTE * 1_000_000)).cast("bigint").alias("minute")).agg(
        F.max(temp).alias("highest"),
        F.avg(sound).alias("mean"),
        F.max_by(sound, F.when(sound.isNotNull(), F.struct(at, sound))).alias("last"),
        F.max(sound).alias("top"),
        F.avg(moving).alias("speed"),
    )


def _described(minutes: DataFrame, model: OverheatModel) -> tuple[DataFrame, list[str]]:
    """``minutes`` with ``overheats`` and the model's inputs; a vehicle has one row a minute, however much it sends."""
    order = Window.partitionBy("vehicle_id").orderBy("minute")
    later = F.max("highest").over(order.rangeBetween(1, model.ahead))
    before = order.rangeBetween(-model.back, -1)
    earlier, peak = F.avg("mean").over(before), F.max("top").over(before)
    limit = model.limit
    rising = F.coalesce(F.col("mean") - earlier, F.lit(0.0))
    last = F.coalesce("last", "mean", F.lit(0.0))
    near = lambda x, start: F.greatest(F.coalesce(x, F.lit(0.0)) - start, F.lit(0.0))
    inputs: dict[str, Column] = {
        "last_temp": last,
        "close": near(last, limit - 10),
        "closer": near(last, limit - 4),
        "top_close": near(F.col("top"), limit - 10),
        "rise": rising,
        "heading": near(last + F.greatest(rising, F.lit(0.0)), limit),
        "minutes_driven": F.count("*").over(before).cast("double"),
        "new_trip": earlier.isNull().cast("double"),
        "was_hot": (F.coalesce(peak, F.lit(0.0)) > limit).cast("double"),
        "peak_close": near(peak, limit - 10),
        "driving_speed": F.coalesce("speed", F.lit(0.0)),
    }
    return minutes.withColumns({"overheats": later > limit, **inputs}), list(inputs)


def overheat_warnings(readings: DataFrame, learn_until: str, model: OverheatModel = OverheatModel()) -> DataFrame:
    """``vehicle_id``, ``minute_start``, ``overheats`` and ``probability`` of each vehicle's minutes from ``learn_until`` on.

    Minutes that already pass the limit raise an alert and get no warning.
    ``overheats`` says whether the vehicle passes it in the next ``ahead``
    minutes, null if nothing comes from it then. ``probability`` estimates
    that: learnt from readings before ``learn_until`` alone, and applied to
    what the vehicle had sent by the minute's end. If the past has no case, or
    nothing but cases, every minute gets the past's smoothed share of them.
    """
    start = F.lit(learn_until).cast("timestamp")
    past, inputs = _described(engine_minutes(readings.filter(F.col("timestamp") < start), model), model)
    every, _ = _described(engine_minutes(readings, model), model)
    vectors = VectorAssembler(inputCols=inputs, outputCol="inputs")
    examples = past.filter(F.col("overheats").isNotNull() & (F.col("highest") <= model.limit))
    examples = vectors.transform(examples.withColumn("label", F.col("overheats").cast("double"))).select("inputs", "label").persist(StorageLevel.MEMORY_AND_DISK)
    asked = every.filter((F.col("minute") >= F.unix_seconds(start) / MINUTE) & (F.col("highest") <= model.limit))
    try:
        known, cases = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if 0 < cases < known:
            fitted = LogisticRegression(featuresCol="inputs", labelCol="label", regParam=1e-3, maxIter=50).fit(examples)
            fitted.setProbabilityCol("chances")
            rated = fitted.transform(vectors.transform(asked)).withColumn("probability", vector_to_array("chances")[1])
        else:
            rated = asked.withColumn("probability", F.lit((cases + 1) / (known + 2)))
    finally:
        examples.unpersist()
    return rated.select("vehicle_id", F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"), "overheats", "probability")
