"""Technical indicators. Each takes one row per symbol and date and appends its columns.

Moving averages skip nulls and have no warm-up period: early rows use a partial window. Any number
of indicators can be chained at the cost of one shuffle and one sort.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lag,
    last,
    lit,
    sqrt,
    try_divide,
    when,
)

from barlab.functions.numbers import is_above, pct_change, zero_if_null
from barlab.functions.series import (
    symbol_date_window,
    previous,
    expanding_window,
    trailing_window,
)
from barlab.settings import DEFAULT_STRATEGY

SMA_PERIODS = (DEFAULT_STRATEGY.short_period, DEFAULT_STRATEGY.long_period)

_CHUNK_SIZE = 10

# A variance below this fraction of the mean square is treated as floating-point error.
_ROUNDING_TOLERANCE = 2e-15


def sma(df: DataFrame, periods: Sequence[int] = SMA_PERIODS) -> DataFrame:
    """Add ``sma_<n>``, the mean close of the last ``n`` rows, for each period."""
    with_totals, temp_cols = _with_trailing_totals(df, "close", periods)
    sma_cols = {f"sma_{n}": try_divide(f"sum_of_{n}", f"count_of_{n}") for n in periods}
    return with_totals.withColumns(sma_cols).drop(*temp_cols)


def daily_return(df: DataFrame) -> DataFrame:
    """Add ``daily_return``, the relative change from the previous close; null if either is missing."""
    return df.withColumn("daily_return", pct_change("close", previous("close")))


def pct_return(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add the forward-filled ``filled_close`` and ``pct_return``, its change from the previous row.

    A missing close has a return of 0, and the full change is attributed to the next non-null close.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    filled_close = last("close", ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_return = pct_change("filled_close", lag("filled_close").over(date_window))
    return df.withColumn("filled_close", filled_close).withColumn(
        "pct_return", filled_return
    )


def true_range(df: DataFrame) -> DataFrame:
    """Add ``true_range``: the high-low range, extended to include the previous close."""
    high = col("high")
    low = col("low")
    prev_close = previous("close")
    max_range = greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
    return df.withColumn("true_range", max_range)


def atr(df: DataFrame, period: int = DEFAULT_STRATEGY.atr_period) -> DataFrame:
    """Add ``atr``, the simple moving average of the column added by :func:`true_range`."""
    return df.withColumn("atr", avg("true_range").over(trailing_window(period)))


def gain_loss(df: DataFrame) -> DataFrame:
    """Add ``price_change`` and split it into ``gain`` and ``loss``, which are never null."""
    price_change = col("close") - previous("close")
    zero = lit(0.0)
    gain = greatest(zero, price_change)
    loss = greatest(zero, zero - price_change)
    return df.withColumns({"price_change": price_change, "gain": gain, "loss": loss})


def relative_strength_index(gain: Column, loss: Column) -> Column:
    """Compute the RSI (0 to 100) from a period's gains and losses; null if there were no losses."""
    return 100 - 100 / (1 + try_divide(gain, loss))


def rsi(df: DataFrame, period: int = DEFAULT_STRATEGY.rsi_period) -> DataFrame:
    """Add ``rsi`` from the columns added by :func:`gain_loss`, weighting the rows equally."""
    window = trailing_window(period)
    gain = F.sum("gain").over(window)
    loss = F.sum("loss").over(window)
    return df.withColumn("rsi", relative_strength_index(gain, loss))


def volume_above_average(
    df: DataFrame,
    period: int = DEFAULT_STRATEGY.volume_period,
    margin: float = DEFAULT_STRATEGY.volume_margin,
) -> DataFrame:
    """Add ``avg_volume``, including the current bar, and flag volumes more than ``margin`` above it."""
    with_average = df.withColumn(
        "avg_volume", avg("volume").over(trailing_window(period))
    )
    return with_average.withColumn(
        "volume_above", col("volume") - col("avg_volume") > margin
    )


def close_rising(df: DataFrame) -> DataFrame:
    """Add ``close_rising``: whether the close is above the previous one."""
    return df.withColumn("close_rising", is_above(col("close"), previous("close")))


def rolling_volatility(
    df: DataFrame, periods: Sequence[int] = SMA_PERIODS
) -> DataFrame:
    """Add ``volatility_<n>``: the sample standard deviation of the last ``n`` returns, in percent.

    Returns are computed from forward-filled closes.
    """

    def sample_stddev_pct(period: int) -> Column:
        count, total, sum_sq = (
            col(f"{stat}_of_{period}") for stat in ("count", "sum", "squares")
        )
        sum_sq_dev = sum_sq - total * total / count
        has_variance = sum_sq_dev > _ROUNDING_TOLERANCE * sum_sq
        return when(
            count > 1,
            when(has_variance, 100 * sqrt(sum_sq_dev / (count - 1))).otherwise(0.0),
        )

    with_totals, temp_cols = _with_trailing_totals(
        pct_return(df), "pct_return", periods, squares=True
    )
    return with_totals.withColumns(
        {f"volatility_{n}": sample_stddev_pct(n) for n in periods}
    ).drop(*temp_cols)


def _with_trailing_totals(
    df: DataFrame, column: str, periods: Sequence[int], squares: bool = False
) -> tuple[DataFrame, list[str]]:
    """Add ``count_of_<n>``, ``sum_of_<n>`` and optionally ``squares_of_<n>`` over the last ``n`` rows.

    Spark recomputes a sliding window frame for every row. Summing ten-row chunks once and then adding
    every tenth chunk sum gives the same total with a fraction of the work. Only counts use differences
    of running totals; for sums, one extreme outlier would cause precision loss in all later rows.
    Returns the DataFrame and the names of all added columns.
    """
    window = symbol_date_window()
    value = col(column)
    summands = {"sum": value, "squares": value * value} if squares else {"sum": value}

    def lag_or_zero(name: str, offset: int) -> Column:
        return lag(name, offset, 0).over(window) if offset else col(name)

    chunk_cols = {"count_so_far": F.count(value).over(expanding_window())}
    total_cols = {}
    for n in periods:
        total_cols[f"count_of_{n}"] = col("count_so_far") - lag_or_zero(
            "count_so_far", n
        )
        for name, summand in summands.items():
            partial_sums = []
            for offset in range(0, n, _CHUNK_SIZE):
                chunk_size = min(_CHUNK_SIZE, n - offset)
                chunk_name = f"{name}_of_chunk_{chunk_size}"
                if chunk_name not in chunk_cols:
                    chunk_cols[chunk_name] = zero_if_null(
                        F.sum(summand).over(trailing_window(chunk_size))
                    )
                partial_sums.append(lag_or_zero(chunk_name, offset))
            total_cols[f"{name}_of_{n}"] = reduce(operator.add, partial_sums)
    return df.withColumns(chunk_cols).withColumns(total_cols), [
        *chunk_cols,
        *total_cols,
    ]
