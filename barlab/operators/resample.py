"""Resampling of daily bars to weekly and monthly timeframes."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    max_by,
    sequence,
    try_sum,
    when,
)

from barlab.functions import periods
from barlab.functions.numbers import zero_if_null
from barlab.functions.periods import DAILY, MONTHLY, WEEKLY
from barlab.functions.series import earliest_value, latest_value
from barlab.operators.indicators import pct_return
from barlab.operators.selection import (
    PRICE_LINES,
    filter_date_range,
    filter_symbol,
    sort_by_date,
)
from barlab.settings import SIGNALS

RESAMPLED_VALUES = (*PRICE_LINES, "pct_return", "signal")


def explode_timeframes(
    df: DataFrame, timeframes: Sequence[str] = (WEEKLY, MONTHLY)
) -> DataFrame:
    """Duplicate each row per ``timeframe`` so all timeframes can be aggregated in one pass."""
    unsupported = set(timeframes) - {WEEKLY, MONTHLY}
    if unsupported:
        raise ValueError(f"cannot resample to {sorted(unsupported)}")
    return df.withColumn("timeframe", explode(lit(list(timeframes))))


def resample(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Aggregate analyzed bars with ``pct_return`` to one row per key, ``timeframe`` and period.

    Each period has the latest non-null value of each column and the sum of its returns.
    """
    # Encode the signal as a number to allow a hash aggregate; a string would force a sort of all rows.
    signals = lit(list(SIGNALS))
    last_signal_position = max_by(array_position(signals, col("signal")), "date")
    aggregated = _group_by_period(df, keys).agg(
        *(latest_value(name).alias(name) for name in PRICE_LINES),
        F.sum("pct_return").alias("pct_return"),
        get(signals, (last_signal_position - 1).cast("int")).alias("signal"),
    )
    gap_filled = fill_calendar(aggregated, keys)
    return gap_filled.withColumn("pct_return", zero_if_null("pct_return"))


def resample_weekly(df: DataFrame) -> DataFrame:
    """Resample analyzed bars with ``pct_return`` to one row per symbol and week."""
    return resample(explode_timeframes(df, [WEEKLY])).drop("timeframe")


def resample_monthly(df: DataFrame) -> DataFrame:
    """Resample analyzed bars with ``pct_return`` to one row per symbol and month."""
    return resample(explode_timeframes(df, [MONTHLY])).drop("timeframe")


def fill_calendar(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Insert a row of nulls for each period missing between two rows of a key and ``timeframe``.

    Each row is exploded to cover the missing periods after it, which avoids a calendar join.
    """
    series_keys = [*keys, "timeframe"]
    date = col("date")
    timeframe = col("timeframe")
    step = col("step")
    next_date = lead(date).over(Window.partitionBy(*series_keys).orderBy("date"))
    missing_count = zero_if_null(
        periods.periods_between(date, next_date, timeframe) - 1
    )
    value_columns = [name for name in df.columns if name not in (*series_keys, "date")]
    return (
        df.withColumn("missing", missing_count)
        .withColumn("step", explode(sequence(lit(0), "missing")))
        .select(
            *series_keys,
            periods.add_periods(date, step, timeframe).alias("date"),
            *(when(step == 0, col(name)).alias(name) for name in value_columns),
        )
    )


def build_period_candles(
    bars: DataFrame, timeframes: Sequence[str] = (WEEKLY, MONTHLY)
) -> DataFrame:
    """Build an OHLCV candle for each period that has at least one bar."""
    return _group_by_period(explode_timeframes(bars, timeframes), ["symbol"]).agg(
        earliest_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest_value("close").alias("close"),
        try_sum("volume").alias("volume"),
        count("*").alias("bars"),
    )


def get_symbol_history(
    analysis: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    timeframe: str = DAILY,
) -> DataFrame:
    """Return one symbol's rows in a date range, newest first, with returns based on its full history."""
    history = pct_return(filter_symbol(analysis, symbol)).drop("filled_close")
    bars = filter_date_range(history, start, end)
    if timeframe != DAILY:
        bars = resample(explode_timeframes(bars, [timeframe])).drop("timeframe")
    return sort_by_date(bars)


def _group_by_period(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    period = periods.period_end("date", col("timeframe"))
    return df.groupBy(*keys, "timeframe", period.alias("date"))
