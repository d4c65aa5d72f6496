"""Window specs and aggregates over each symbol's bars, ordered by date.

Input must have one row per symbol and date. This limits a symbol to one row per calendar day (about
5,000 for twenty years of trading) regardless of repeat downloads, so there are no hot partitions
and parallelism scales with the number of symbols. All windows share one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, max_by, min_by, when


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(size: int) -> WindowSpec:
    """Return a window of ``size`` rows ending at the current row; fewer at the start of history."""
    return symbol_date_window().rowsBetween(1 - size, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over the symbol's rows up to and including the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_history_window() -> WindowSpec:
    """Return a window over all of the symbol's rows."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def market_date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date, for small tables with one row per date."""
    return Window.orderBy("date")


def previous(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows earlier, or null before the start of the history."""
    return lag(column, offset).over(symbol_date_window())


def lead_value(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows later, or null past the end of the history."""
    return lead(column, offset).over(symbol_date_window())


def earliest_value(col_name: str) -> Column:
    """Aggregate the column to its earliest non-null value by date."""
    return min_by(col_name, when(col(col_name).isNotNull(), col("date")))


def latest_value(col_name: str) -> Column:
    """Aggregate the column to its latest non-null value by date."""
    return max_by(col_name, when(col(col_name).isNotNull(), col("date")))
