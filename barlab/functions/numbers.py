"""Price comparisons and ratios.

Signals and exits compare averages and price levels, which are subject to floating-point error.
Values within ``TOLERANCE`` are treated as equal so that a flat price is not mistaken for a trend.
Every comparison returns null if an operand is null, which is treated as false in a condition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

TOLERANCE = 1e-9


def is_above(left: Column, right: Column | float) -> Column:
    """Check whether ``left > right`` by more than the tolerance."""
    return left - right > TOLERANCE


def is_below(left: Column, right: Column | float) -> Column:
    """Check whether ``left < right`` by more than the tolerance."""
    return left - right < -TOLERANCE


def is_at_least(left: Column, right: Column | float) -> Column:
    """Check whether ``left >= right``, treating values within the tolerance as equal."""
    return left - right >= -TOLERANCE


def is_at_most(left: Column, right: Column | float) -> Column:
    """Check whether ``left <= right``, treating values within the tolerance as equal."""
    return left - right <= TOLERANCE


def pct_change(new: Column | str, old: Column | str) -> Column:
    """Return the fractional change from ``old`` to ``new``, or null if ``old`` is 0."""
    return try_divide(new, old) - 1


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0."""
    return zero_if_null(try_divide(part * 100.0, total))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
