"""Calm and turbulent market regimes, and the strategy's performance in each.

Turbulence is a rolling mean of absolute returns, each normalised by its symbol's mean absolute
return so that listing more volatile symbols does not inflate it. The threshold between regimes is
fitted on the full history as the exact two-means split of log turbulence. The labels therefore
have look-ahead bias: they describe the past and were not available as a signal at the time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    log,
    max_by,
    try_divide,
    when,
)

from barlab.functions.numbers import clip, zero_if_null
from barlab.functions.series import market_date_window
from barlab.operators.backtest import outcome_counts, win_rate
from barlab.operators.risk import get_non_null_returns

CALM = "calm"
TURBULENT = "turbulent"
SMOOTHING_DAYS = 10

# Returns are clipped to this magnitude, as larger ones are mostly splits and bad prints.
MAX_ABS_RETURN = 0.2


def classify_daily_regimes(
    bars: DataFrame, smoothing_days: int = SMOOTHING_DAYS
) -> DataFrame:
    """Compute ``symbols``, ``market_return``, ``turbulence`` and ``regime`` per date with returns."""
    clipped_return = clip(col("daily_return"), -MAX_ABS_RETURN, MAX_ABS_RETURN)
    mean_abs_return = avg(F.abs(clipped_return)).over(Window.partitionBy("symbol"))
    rolling_window = market_date_window().rowsBetween(
        1 - smoothing_days, Window.currentRow
    )
    daily_stats = (
        get_non_null_returns(bars)
        .withColumn(
            "unrest",
            coalesce(try_divide(F.abs(clipped_return), mean_abs_return), lit(1.0)),
        )
        .groupBy("date")
        .agg(
            count("*").alias("symbols"),
            avg(clipped_return).alias("market_return"),
            F.sum("unrest").alias("unrest"),
        )
        .withColumn(
            "turbulence",
            F.sum("unrest").over(rolling_window)
            / F.sum("symbols").over(rolling_window),
        )
        .drop("unrest")
    )
    is_turbulent = col("turbulence") > col("boundary")
    regime = when(is_turbulent, TURBULENT).otherwise(CALM)
    return _with_regime_threshold(daily_stats).select(
        *daily_stats.columns, regime.alias("regime")
    )


def summarize_regimes(regimes: DataFrame, trades: DataFrame) -> DataFrame:
    """Aggregate each regime's days, consecutive runs and the results of trades entered during it."""
    count_columns = ("win_trades", "loss_trades", "open_trades")
    daily_trade_stats = trades.groupBy(col("entry_date").alias("date")).agg(
        *outcome_counts(),
        F.sum("trade_return").alias("total_return"),
        count("trade_return").alias("returns"),
    )
    is_run_start = ~col("regime").eqNullSafe(lag("regime").over(market_date_window()))
    return (
        regimes.withColumn("starts_spell", is_run_start)
        .join(daily_trade_stats, "date", "left")
        .groupBy("regime")
        .agg(
            count("*").alias("days"),
            count_if("starts_spell").alias("spells"),
            avg("turbulence").alias("avg_turbulence"),
            avg("market_return").alias("avg_market_return"),
            *(zero_if_null(F.sum(name)).alias(name) for name in count_columns),
            try_divide(F.sum("total_return"), F.sum("returns")).alias(
                "avg_trade_return"
            ),
        )
        .withColumn("win_rate", win_rate())
    )


def _with_regime_threshold(daily_stats: DataFrame) -> DataFrame:
    """Add the ``boundary`` that maximises between-class variance, weighting days by symbol count.

    Cumulative sums score every candidate split at once. The input has one row per date.
    """
    cumulative_window = Window.orderBy("turbulence")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = col("symbols").cast("double")
    weighted_log = weight * log(clip(col("turbulence"), 0.1, 10.0))
    low_weight = F.sum(weight).over(cumulative_window)
    low_sum = F.sum(weighted_log).over(cumulative_window)
    high_weight = F.sum(weight).over(full_window) - low_weight
    high_sum = F.sum(weighted_log).over(full_window) - low_sum
    mean_diff = try_divide(high_sum, high_weight) - low_sum / low_weight
    scored_splits = daily_stats.withColumn(
        "separation", low_weight * high_weight * mean_diff * mean_diff
    )
    return scored_splits.withColumn(
        "boundary", max_by("turbulence", "separation").over(full_window)
    )
