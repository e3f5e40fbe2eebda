"""Reading CSV export files and alert tables with alternative column names."""

import datetime as dt

from fleetlens.operators.alerts import alert_records, normalize_alert_columns
from fleetlens.sources.exports import parse_reading_export, read_csv
from fleetlens.workspace import run_folder

# Made-up export rows for the test, with the dirty cells an export holds.
CSV = """vehicle_id,timestamp,engine_temperature,vehicle_speed,fuel_level,latitude,longitude
VIN-000000001,2025-03-10 09:41:03.123456+00:00,92.5,65.7,45.3,19.4326,-99.1332
VIN-000000001 ,2025-03-10T09:41:03Z, 88.0 ,nan,"12,5",19.43,-99.13
vin-000000002,2025-03-10 09:41:03,NaN,,,0,0
VIN-000000003,N/A,x,1e2,-1.0,,
"""


def test_csv_files_with_either_speed_header(spark):
    folder = run_folder(spark, "csv")
    with open(f"{folder}/export.csv", "w") as fh:
        fh.write(CSV)
    parsed = parse_reading_export(read_csv(spark, folder)).collect()
    assert [r.vehicle_id for r in parsed] == ["VIN-000000001", "VIN-000000001 ", "vin-000000002", "VIN-000000003"]
    assert parsed[0].timestamp == dt.datetime(2025, 3, 10, 9, 41, 3, 123456)
    assert parsed[1].timestamp == parsed[2].timestamp == dt.datetime(2025, 3, 10, 9, 41, 3)
    assert parsed[1].engine_temperature == 88.0 and parsed[1].vehicle_speed != parsed[1].vehicle_speed
    assert parsed[1].fuel_level is None and parsed[2].vehicle_speed is None
    assert parsed[3].timestamp is None and parsed[3].engine_temperature is None and parsed[3].vehicle_speed == 100.0


def test_csv_columns_are_matched_by_name(spark):
    folder = run_folder(spark, "csv-order")
    with open(f"{folder}/export.csv", "w") as fh:  # made-up row for the test
        fh.write("timestamp,speed,vehicle_id,engine_temperature\n2025-03-10 09:41:03,65.7,VIN-1,92.5\n")
    [r] = parse_reading_export(read_csv(spark, folder)).collect()
    assert (r.vehicle_id, r.vehicle_speed, r.engine_temperature, r.fuel_level) == ("VIN-1", 65.7, 92.5, None)


def test_alerts_with_a_message_column_are_accepted(spark):
    rows = [("a1", "VIN-1", dt.datetime(2025, 3, 10, 9, 0), "LOW_FUEL", "Low fuel level: 5.0%", "LOW")]
    df = spark.createDataFrame(rows, "alert_id string, vehicle_id string, timestamp timestamp, alert_type string, message string, severity string")
    [r] = alert_records(normalize_alert_columns(df)).collect()
    assert r.alert_message == "Low fuel level: 5.0%" and (r.year, r.month, r.day) == ("2025", "03", "10")
