"""Filter, sort and reshape analysed bars.

Apply date filters only after computing indicators, which need the history before the date range.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

from barlab.functions.periods import lookback_start_date, timestamp_ntz_literal
from barlab.scaling.ranking import rank_in_large_groups
from barlab.schemas import BAR_KEY
from barlab.settings import BUY, RECENT_DAYS

PRICE_LINES = ("close", "sma_21", "sma_80")


def filter_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Filter by exact symbol. The predicate is pushed down through the analysis to the scan."""
    return df.filter(col("symbol") == symbol)


def filter_date_range(
    df: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end``, inclusive. ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(col("date") >= start.isoformat())
    if end is not None:
        df = df.filter(col("date") <= end.isoformat())
    return df


def filter_signal(df: DataFrame, signal: str = BUY) -> DataFrame:
    """Filter to rows with the given signal."""
    return df.filter(col("signal") == signal)


def get_buy_levels(analysis: DataFrame) -> DataFrame:
    """Return every Buy signal with its close, target and stop loss."""
    return filter_signal(analysis, BUY).select(*BAR_KEY, "close", "target", "stop_loss")


def get_recent_buys(
    analysis: DataFrame, as_of: dt.datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return Buy signals whose date, at midnight, is at most ``days`` days before ``as_of``."""
    return get_buy_levels(analysis).filter(
        col("date") >= lookback_start_date(timestamp_ntz_literal(as_of), days)
    )


def latest_buys(
    analysis: DataFrame, as_of: dt.datetime, days: int = RECENT_DAYS, count: int = 10
) -> DataFrame:
    """Return the latest ``count`` Buy signals in the lookback period, across all symbols."""
    latest = sort_by_date(get_recent_buys(analysis, as_of, days)).limit(count)
    position = row_number().over(Window.orderBy(desc("date"), "symbol"))
    return latest.select(position.alias("position"), "date", "symbol", "close")


def sort_bars(df: DataFrame) -> DataFrame:
    """Sort by symbol, then date. For output only: no operator needs sorted input."""
    return df.orderBy(*BAR_KEY)


def number_bars(df: DataFrame) -> DataFrame:
    """Sort as in :func:`sort_bars` and prepend a 1-based ``position`` column."""
    return rank_in_large_groups(df, [], BAR_KEY).select("position", *df.columns)


def sort_by_date(df: DataFrame, ascending: bool = False) -> DataFrame:
    """Sort by date, newest first unless ``ascending``, then by symbol."""
    return df.orderBy(asc("date") if ascending else desc("date"), "symbol")


def unpivot_price_lines(df: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Unpivot the close and both moving averages to long format for line charts."""
    return df.unpivot(list(keys), list(PRICE_LINES), "indicator", "price")
