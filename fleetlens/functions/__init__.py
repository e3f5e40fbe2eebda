"""Column expressions shared by the operators: time parts, text parsing, ids."""
from fleetlens.functions.stats import exact_mean, finite_or_null, round2
from fleetlens.functions.text import double_text, parse_decimal, parse_double, parse_instant
from fleetlens.functions.time import utc_date, utc_parts, with_time_columns

__all__ = [
    "double_text",
    "exact_mean",
    "finite_or_null",
    "parse_decimal",
    "parse_double",
    "parse_instant",
    "round2",
    "utc_date",
    "utc_parts",
    "with_time_columns",
]
