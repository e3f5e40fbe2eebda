"""Values at the edge of what decimals and JSON readers take."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetlens.functions.stats import exact_mean
from fleetlens.operators.profiling import position_density
from fleetlens.sources.tables import reading_exports
from fleetlens.sources.topic import decode_readings
from fleetlens.streaming.jobs import await_all

READING = '{"vehicle_id": "V", "fuel_level": 5.0}'  # made-up payloads


@pytest.mark.parametrize("text", [READING + ' {"x": 1}', READING + "}", READING + " junk}", "{}{}", READING + "," + READING, "{'vehicle_id': 'V'}"])
def test_anything_but_one_object_is_corrupt(spark, text):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    row = decode_readings(df, keep=()).first()
    assert row.corrupt_record == text and row.vehicle_id is None and row.fuel_level is None


def test_quoted_infinity_is_a_wrong_type(spark):
    text = '{"vehicle_id": "V", "fuel_level": "Infinity", "vehicle_speed": NaN, "location": {"latitude": "-INF", "longitude": 1.5}}'
    row = decode_readings(spark.createDataFrame([(bytearray(text.encode()),)], "value binary"), keep=()).first()
    assert (row.vehicle_id, row.fuel_level, row.corrupt_record) == ("V", None, text)
    assert row.vehicle_speed != row.vehicle_speed and tuple(row.location) == (None, 1.5)


@pytest.mark.parametrize(("values", "mean"), [([90.0, 1e27], 5e26), *(([x, x], x) for x in (1e14, 1e15, 1e21, 1e22, 1e23, 9e25, 1e26)), ([1e-13, 1e-13], 1e-13), ([99.9, 100.1, None], 100.0), ([None], None)])
def test_mean_covers_every_value(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(exact_mean("v")).first()[0] == mean


def test_long_coordinates_stay_in_their_cell(spark):
    df = spark.createDataFrame([("19.429999999999996", "-0.001"), ("19.43", "-0.01")], "latitude string, longitude string")
    assert {tuple(r) for r in position_density(df).collect()} == {(1942, -1, 1), (1943, -1, 1)}


def test_digits_beyond_the_twentieth_count(spark):
    rows = [("19.4299999999999999999999", "-0.0100000000000000000000001"), ("19.43000000000000000000009", "-0.01000000000000000000000")]
    df = spark.createDataFrame(rows, "latitude string, longitude string")
    assert {tuple(r) for r in position_density(df).collect()} == {(1942, -2, 1), (1943, -1, 1)}


def test_exports_may_name_the_speed_vehicle_speed(spark, tmp_path):
    names = ["vehicle_id", "timestamp", "engine_temperature", "vehicle_speed", "fuel_level", "latitude", "longitude"]
    spark.range(1).select(*(F.lit(str(i)).alias(n) for i, n in enumerate(names))).write.parquet(f"{tmp_path}/reading_exports.parquet")
    assert reading_exports(spark, str(tmp_path)).first().speed == "3"


@pytest.mark.parametrize("failing", [0, 1, 2])
def test_all_sinks_stop_when_any_fails(spark, tmp_path, failing):
    def fail(df, batch):
        raise ValueError("made up for this test")

    rate = lambda: spark.readStream.format("rate").load()
    queries = [rate().writeStream.foreachBatch(fail if i == failing else lambda df, batch: None).option("checkpointLocation", f"{tmp_path}/{i}").start() for i in range(3)]
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert not any(q.isActive for q in queries)
