"""Aggregate expressions with exact, order-independent results.

A double sum depends on the order Spark happens to add partial sums in, so a
mean of one-decimal readings that is exactly 100.0 can come out as
100.00000000000001 and cross a strict threshold on one run but not another.
Summing exact decimals removes that: the mean is the exact quotient, taken
as the nearest double. NaN and infinities keep their IEEE meaning. Decimal
sums cost about three times a double sum, so they are used where a label,
a filter or a rounding is drawn from the mean, not for reported-only means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values below the limit fit to twelve decimals, and so do the sums and means of
# a hundred billion of them.
MEAN_DECIMAL, MEAN_LIMIT = "decimal(38,12)", 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values of a double column; NaN if any value is NaN.

    It is exactly rounded where every value fits ``MEAN_DECIMAL`` and is below
    ``MEAN_LIMIT``, else the plain average of doubles.
    """
    x = _col(c)
    inf = F.lit(float("inf"))
    # One aggregate records which non-finite values occur: 1 = +inf, 2 = -inf, 4 = NaN.
    flags = F.bit_or(F.when(F.isnan(x), 4).when(x == inf, 1).when(x == -inf, 2).otherwise(0))
    finite = F.when(~F.isnan(x) & (F.abs(x) != inf), x)
    exact = F.when(F.abs(finite) < MEAN_LIMIT, finite).try_cast(MEAN_DECIMAL)
    return (
        F.when((flags >= 4) | (flags == 3), F.lit(float("nan")))
        .when(flags == 1, inf)
        .when(flags == 2, -inf)
        .when(F.bool_and(F.coalesce(exact.cast("double") == finite, finite.isNull())), F.avg(exact).cast("double"))
        .otherwise(F.avg(finite))
    )


def finite_or_null(c: Column | str) -> Column:
    """The value, or null when it is NaN (for statistics that skip NaN as pandas does)."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round2(c: Column | str) -> Column:
    """Round half to even at two decimals: ``bround(x * 100) / 100`` with ``x * 100`` in doubles."""
    return F.bround(_col(c) * F.lit(100.0), 0) / F.lit(100.0)
