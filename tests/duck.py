"""DuckDB over the stored tables, with views named like the tables."""

from __future__ import annotations

import duckdb

TABLES = ["telemetry_topic", "vehicle_telemetry", "vehicle_alerts", "reading_exports"]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
