"""Alert exports are loaded by column name, on two small made-up files."""

import csv
import datetime as dt

from fleetlens.sources.exports import read_alert_csv


def test_columns_are_matched_by_name(spark, tmp_path):
    names = ["alert_id", "vehicle_id", "timestamp", "alert_type", "alert_message", "severity"]
    first = ["1", "V", "2025-03-10 09:41:03.123456+00:00", "HIGH_TEMPERATURE", ' say "hot", 91.0°C\nnow ', "HIGH"]
    second = ["2", "", "", "LOW_FUEL", "m", "LOW"]
    for name, rows in (("a", [names, first]), ("b", [["message" if x == "alert_message" else x for x in names][::-1], second[::-1]])):
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(rows)
    found = sorted(map(tuple, read_alert_csv(spark, str(tmp_path)).collect()))
    assert found == [("1", "V", dt.datetime(2025, 3, 10, 9, 41, 3, 123456), *first[3:]), ("2", None, None, *second[3:])]
