"""Thresholds, labels and streaming settings, with the application's defaults.

Every threshold is strict and every list of labels is ordered: the first
matching label wins. Each operator has its own limits on purpose: "high
temperature" means 85, 90, 95, 100, 105 or 110 degrees depending on the
question being asked, so no constant is shared between operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class AlertRule:
    """One alert rule: a strict bound on one sensor and how to report it."""

    column: str
    alert_type: str
    severity: str
    label: str
    unit: str
    above: float | None = None
    below: float | None = None


# The application's alert rules, in priority order: temperature, speed, fuel.
TEMPERATURE_RULE = AlertRule("engine_temperature", "HIGH_TEMPERATURE", "HIGH", "High engine temperature: ", "°C", above=90.0)
SPEED_RULE = AlertRule("vehicle_speed", "SPEED_LIMIT", "MEDIUM", "Speed limit exceeded: ", " km/h", above=120.0)
FUEL_RULE = AlertRule("fuel_level", "LOW_FUEL", "LOW", "Low fuel level: ", "%", below=20.0)
DEFAULT_RULES: tuple[AlertRule, ...] = (TEMPERATURE_RULE, SPEED_RULE, FUEL_RULE)

# Notification topics for alerts; critical ones also go to the second topic.
GENERAL_ALERT_TOPIC = "vehicle-telemetry-alerts"
CRITICAL_ALERT_TOPIC = "vehicle-critical-alerts"
CRITICAL_SEVERITIES: tuple[str, ...] = ("HIGH",)

# The topic the vehicles publish to, and the declared topic for alert messages.
TELEMETRY_TOPIC = "vehicle-telemetry"
ALERTS_TOPIC = "vehicle-alerts"


# A reading dated further ahead of its broker time than this comes from a faulty clock.
CLOCK_AHEAD = "5 minutes"


@dataclass(frozen=True)
class DrivingPatternLimits:
    """Labels of the 5-minute driving-pattern windows."""

    aggressive_speed: float = 100.0
    moderate_speed: float = 70.0
    high_risk_speed: float = 120.0
    high_risk_temp: float = 95.0
    medium_risk_speed: float = 90.0
    medium_risk_temp: float = 85.0


@dataclass(frozen=True)
class AnomalyLimits:
    """Bounds on mean plus two sample deviations in the anomaly windows."""

    temperature: float = 105.0
    speed: float = 120.0
    deviations: float = 2.0


@dataclass(frozen=True)
class ForecastLimits:
    """Counts behind the daily rule-based maintenance priority."""

    hot_temp: float = 90.0
    fast_speed: float = 100.0
    high_hot: int = 10
    high_fast: int = 20
    medium_hot: int = 5
    medium_fast: int = 10


@dataclass(frozen=True)
class ValidRanges:
    """Inclusive ranges a plausible reading must respect."""

    temperature: tuple[float, float] = (70.0, 120.0)
    speed: tuple[float, float] = (0.0, 200.0)
    fuel: tuple[float, float] = (0.0, 100.0)
    latitude: tuple[float, float] = (-90.0, 90.0)
    longitude: tuple[float, float] = (-180.0, 180.0)
    min_year: int = 2024
    # Optional latest plausible event time (ISO-8601 text, UTC). One far-future
    # clock fault would otherwise advance a stream's watermark for every vehicle.
    max_timestamp: str | None = None


@dataclass(frozen=True)
class StreamSettings:
    """How a streaming job reads its source and triggers its micro-batches.

    ``backfill`` processes everything available and then stops (Spark's
    ``availableNow`` trigger, which still honours the per-batch rate limit);
    otherwise a micro-batch starts every ``trigger_interval``. A Kafka source
    splits its offsets over ``min_partitions`` tasks; ``spread_files`` does
    the same for a file source whose few large files would otherwise be
    decoded by few tasks (one round-robin shuffle of the raw records). A sink
    partitioned by day writes at most ``files_per_folder`` files per day and
    micro-batch.
    Windows and running counts keep their state in at most ``state_partitions``
    partitions: every task reports on all of them, so what the driver gets from
    a micro-batch grows with their square. A checkpoint keeps the number that
    it was started with.
    """

    trigger_interval: str = "5 seconds"
    max_offsets_per_trigger: int = 10_000
    min_partitions: int = 10
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_files_per_trigger: int | None = None
    spread_files: bool = False
    files_per_folder: int = 2
    backfill: bool = False
    extra_options: dict[str, str] = field(default_factory=dict)
    state_partitions: int = 48
