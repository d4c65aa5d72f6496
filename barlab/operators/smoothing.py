"""Recursively smoothed indicators.

Each value depends on the previous one, which window functions cannot express, so the recursion runs
in pandas on batches of symbols that Spark has partitioned and sorted.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, unix_date, when

from barlab.functions.numbers import is_above, is_below
from barlab.operators import indicators
from barlab.scaling.small_groups import map_whole_groups
from barlab.schemas import BAR_KEY
from barlab.settings import DEFAULT_STRATEGY

Smoother = Callable[[pd.Series, pd.Series], pd.Series]


def compute_exponential_averages(
    bars: DataFrame, periods: Sequence[int] = indicators.SMA_PERIODS
) -> DataFrame:
    """Compute a short and a long ``ema_<n>`` of the close, and their ``trend`` (1, -1 or 0).

    Each EMA is seeded with the first non-null close and carried forward over null closes.
    """
    smoothers = {
        f"ema_{period}": _make_exponential_smoother(2 / (period + 1))
        for period in periods
    }
    averages = _smooth(
        bars.withColumns(dict.fromkeys(smoothers, col("close"))), smoothers
    )
    short_ema, long_ema = (col(name) for name in smoothers)
    trend = (
        when(is_above(short_ema, long_ema), 1)
        .when(is_below(short_ema, long_ema), -1)
        .otherwise(0)
    )
    return averages.withColumn("trend", trend)


def compute_wilder_indicators(
    bars: DataFrame, period: int = DEFAULT_STRATEGY.atr_period
) -> DataFrame:
    """Compute ``wilder_atr`` and ``wilder_rsi`` with Wilder's smoothing, as charting tools do."""
    inputs = indicators.gain_loss(indicators.true_range(bars))
    smoothed = _smooth(
        inputs,
        dict.fromkeys(("true_range", "gain", "loss"), _make_wilder_smoother(period)),
    )
    return smoothed.select(
        *BAR_KEY,
        col("true_range").alias("wilder_atr"),
        indicators.relative_strength_index(col("gain"), col("loss")).alias(
            "wilder_rsi"
        ),
    )


def _make_exponential_smoother(alpha: float) -> Smoother:
    def smooth(values: pd.Series, group_ids: pd.Series) -> pd.Series:
        averages = (
            values.groupby(group_ids)
            .ewm(alpha=alpha, adjust=False, ignore_na=True)
            .mean()
        )
        return averages.droplevel(0)

    return smooth


def _make_wilder_smoother(period: int) -> Smoother:
    """Build an exponential smoother seeded with the simple mean of the first ``period`` values."""

    def smooth(values: pd.Series, group_ids: pd.Series) -> pd.Series:
        valid_count = values.notna().groupby(group_ids).cumsum()
        mean = values.fillna(0.0).groupby(group_ids).cumsum() / valid_count
        seeded = values.where(
            valid_count > period, mean.where((valid_count == period) & values.notna())
        )
        return _make_exponential_smoother(1 / period)(seeded, group_ids).where(
            valid_count > period, mean
        )

    return smooth


def _smooth(df: DataFrame, smoothers: dict[str, Smoother]) -> DataFrame:
    """Return the bar key and each named column, smoothed per symbol in date order."""

    def smooth_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        group_ids = (pdf["symbol"] != pdf["symbol"].shift()).cumsum()
        return pdf.assign(
            **{name: smoothers[name](pdf[name], group_ids) for name in smoothers}
        )

    # Pass dates as epoch days so pandas does not create a Python object for each one.
    inputs = df.select("symbol", unix_date("date").alias("date"), *smoothers)
    schema = inputs.schema.simpleString()
    smoothed = map_whole_groups(inputs, "symbol", ["date"], smooth_batch, schema)
    return smoothed.withColumn("date", date_from_unix_date("date"))
