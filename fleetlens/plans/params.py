"""The application's report parameters: the days, vehicles and limits its reports are run with."""

# Day of the temperature outlier report, and how many vehicles it lists.
OUTLIER_DAY = "2025-03-25"
OUTLIER_LIMIT = 20

# Days and vehicles of the speed profile; the vehicles are pooled.
PROFILE_START = "2025-03-20"
PROFILE_END = "2025-03-25"
PROFILE_VEHICLES = ("VIN-123456789", "VIN-987654321")

# Days of the maintenance candidate report.
MAINTENANCE_START = "2025-03-01"
MAINTENANCE_END = "2025-03-25"

# Days of the daily fuel and violation reports, and their group filters.
DAILY_START = "2025-03-20"
DAILY_END = "2025-03-25"
FUEL_MIN_READINGS = 100
VIOLATIONS_MIN = 5

# Retention: data is cold after N days and expired after 2N, as of a date.
RETENTION_AS_OF = "2025-04-01"
RETENTION_DAYS = 7

# Instant at which the alert archive is written.
ARCHIVE_INGESTED_AT = "2025-04-01T00:00:00Z"

# The overheating model learns from readings before this instant and rates the minutes after it.
LEARN_UNTIL = "2025-03-20T00:00:00Z"

# Grid cell of the position density, in degrees.
POSITION_CELL = "0.01"

# Day selected from the minute folder layout.
MINUTE_LAYOUT_DAY = "2025-03-25"

# Event-time lateness of the streaming window analyses (equal to the window size).
DRIVING_LATENESS = "5 minutes"
ANOMALY_LATENESS = "10 minutes"
FORECAST_LATENESS = "24 hours"
ROLLING_LATENESS = "1 minute"

# Catalog names of the stored tables and of the streamed readings table.
READINGS_TABLE = "vehicle_telemetry"
ALERTS_TABLE = "vehicle_alerts"
STREAM_TABLE = "telemetry_readings"
