"""Column expressions for weeks, months and date ranges.

Weeks run from Tuesday to Monday and months are calendar months. A period is labelled with its end
date, even if that falls after the last bar.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    expr,
    last_day,
    lit,
    month,
    next_day,
    when,
    year,
)

DAILY = "daily"
WEEKLY = "weekly"
MONTHLY = "monthly"


def week_end(date: Column | str) -> Column:
    """Return the Monday on or after the date."""
    return next_day(date_sub(date, 1), "Mon")


def period_end(date: Column | str, timeframe: Column) -> Column:
    """Return the last day of the week or month containing the date."""
    return when(timeframe == WEEKLY, week_end(date)).otherwise(last_day(date))


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(date) * 12 + month(date)


def periods_between(first: Column, last: Column, timeframe: Column) -> Column:
    """Return the number of weeks or months from period end ``first`` to period end ``last``."""
    weeks = (datediff(last, first) / 7).cast("int")
    return when(timeframe == WEEKLY, weeks).otherwise(
        month_index(last) - month_index(first)
    )


def add_periods(end: Column, count: Column, timeframe: Column) -> Column:
    """Return the period end ``count`` weeks or months after the period end ``end``."""
    month_end = last_day(add_months(end, count))
    return when(timeframe == WEEKLY, date_add(end, count * 7)).otherwise(month_end)


def in_date_range(date: Column, start: Column, end: Column) -> Column:
    """Check whether the date is in an inclusive range. A null bound is treated as unbounded."""
    return (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(timestamp)`` would shift with the time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def lookback_start_date(timestamp: Column, days: int) -> Column:
    """Return the earliest date whose midnight is at most ``days`` days before the timestamp."""
    previous_microsecond = timestamp - expr("INTERVAL 1 MICROSECOND")
    return date_sub(previous_microsecond.cast("date"), days - 1)
