"""Parsing of untrusted text into numbers and instants, and printing doubles.

Everything here is a built-in Spark expression (no Python UDF), so it stays
inside whole-stage code generation. ``try_cast`` is used throughout because
ANSI mode turns a failed cast into a job failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact decimal type used where a sum must not pick up binary rounding error.
EXACT_DECIMAL = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: Column | str) -> Column:
    """A double as text in shortest round-trip form with at least one decimal (92.5, 100.0, NaN)."""
    return _col(c).cast("string")


def parse_double(c: Column | str) -> Column:
    """Decimal text, trimmed, as a double; ``nan`` in any case is NaN; anything else is null."""
    t = F.trim(_col(c))
    return (
        F.when(F.lower(t) == F.lit("nan"), F.lit(float("nan")))
        .when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    )


def parse_decimal(c: Column | str, dtype: str = EXACT_DECIMAL) -> Column:
    """Decimal text, trimmed, as an exact decimal; NaN and anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def parse_instant(c: Column | str, utc_only: bool = False, max_fraction: int = 9) -> Column:
    """ISO-8601 text as a timestamp; text without an offset means UTC.

    ``yyyy-MM-dd HH:mm:ss`` or with ``T``, an optional fraction of up to
    ``max_fraction`` digits (kept to the microsecond) and ``Z`` or an offset
    (only ``+00:00`` when ``utc_only``). Any other text, or an impossible
    date, gives null. The result does not depend on the session time zone.
    """
    t = _col(c)
    zone = r"(Z|\+00:00)" if utc_only else r"(Z|[+-][0-9]{2}:[0-9]{2})"
    pattern = (
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
        + r"(\.[0-9]{1,%d})?" % max_fraction
        + zone
        + "?$"
    )
    zoned = F.when(t.rlike(zone + "$"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(pattern), zoned.try_cast("timestamp"))
