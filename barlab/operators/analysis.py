"""The analysis table: indicators, the Buy/Sell/Hold signal and price levels for every bar."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, year

from barlab import schemas
from barlab.functions.numbers import is_above, is_below, zero_if_null
from barlab.functions.series import lead_value, previous
from barlab.operators import indicators
from barlab.scaling.tasks import repartition_by_symbol
from barlab.settings import BUY, HOLD, SELL, DEFAULT_STRATEGY, StrategyConfig


def with_indicators(
    bars: DataFrame,
    setup: StrategyConfig = DEFAULT_STRATEGY,
    sma_periods: Sequence[int] = (),
) -> DataFrame:
    """Add the indicators the signal depends on; ``sma_periods`` overrides the two in ``setup``.

    Steps that depend only on the input columns come first, so that Catalyst collapses them into one
    window pass, and the moving averages of their results into a second.
    """
    return (
        bars.transform(indicators.daily_return)
        .transform(indicators.true_range)
        .transform(indicators.gain_loss)
        .transform(indicators.close_rising)
        .transform(
            indicators.volume_above_average, setup.volume_period, setup.volume_margin
        )
        .transform(
            indicators.sma, sma_periods or (setup.short_period, setup.long_period)
        )
        .transform(indicators.atr, setup.atr_period)
        .transform(indicators.rsi, setup.rsi_period)
    )


def buy_conditions(setup: StrategyConfig = DEFAULT_STRATEGY) -> dict[str, Column]:
    """Return the five conditions required for a Buy signal, keyed by name."""
    short_sma = col(setup.short_sma)
    long_sma = col(setup.long_sma)
    return {
        "uptrend": is_above(short_sma, long_sma),
        "above_average": is_above(col("close"), short_sma),
        "on_volume": col("volume_above"),
        "rising": col("close_rising"),
        "not_overbought": is_below(col("rsi"), setup.rsi_max),
    }


def is_buy(setup: StrategyConfig = DEFAULT_STRATEGY) -> Column:
    """Return whether a bar meets all the Buy conditions."""
    return reduce(operator.and_, buy_conditions(setup).values())


def is_sell(setup: StrategyConfig = DEFAULT_STRATEGY) -> Column:
    """Return whether a bar is in a downtrend. Sell is a state, not a crossover event."""
    return is_below(col(setup.short_sma), col(setup.long_sma))


def classify_signal(
    df: DataFrame, setup: StrategyConfig = DEFAULT_STRATEGY
) -> DataFrame:
    """Add a non-null ``signal`` to bars with indicators, defaulting to Hold if undetermined."""
    signal = when(is_buy(setup), BUY).when(is_sell(setup), SELL).otherwise(HOLD)
    return df.withColumn("signal", signal)


def exit_levels(
    price: Column, atr: Column, target_mult: Column | float, stop_mult: Column | float
) -> dict[str, Column]:
    """Return ``target`` and ``stop_loss`` at the given ATR multiples above and below ``price``."""
    return {"target": price + atr * target_mult, "stop_loss": price - atr * stop_mult}


def atr_levels(
    df: DataFrame,
    target_mult: float = DEFAULT_STRATEGY.target_mult,
    stop_mult: float = DEFAULT_STRATEGY.stop_mult,
) -> DataFrame:
    """Add the exit levels around the close to every bar, regardless of its signal."""
    return df.withColumns(exit_levels(col("close"), col("atr"), target_mult, stop_mult))


def setup_return(df: DataFrame) -> DataFrame:
    """Add ``setup_return``: the daily return where a Sell directly follows a Buy, else null."""
    is_immediate_reversal = (previous("signal") == BUY) & (col("signal") == SELL)
    return df.withColumn(
        "setup_return", when(is_immediate_reversal, col("daily_return"))
    )


def project_analysis(
    df: DataFrame, setup: StrategyConfig = DEFAULT_STRATEGY
) -> DataFrame:
    """Select the fifteen published columns. The moving averages are named after their periods."""
    sma_names = {
        DEFAULT_STRATEGY.short_sma: setup.short_sma,
        DEFAULT_STRATEGY.long_sma: setup.long_sma,
    }
    return df.select(*(sma_names.get(name, name) for name in schemas.ANALYSIS.names))


def with_signals(
    bars: DataFrame, setup: StrategyConfig = DEFAULT_STRATEGY
) -> DataFrame:
    """Run the full analysis, keeping all input and intermediate columns."""
    return (
        with_indicators(bars, setup)
        .transform(classify_signal, setup)
        .transform(atr_levels, setup.target_mult, setup.stop_mult)
        .transform(setup_return)
    )


def analyze(bars: DataFrame, setup: StrategyConfig = DEFAULT_STRATEGY) -> DataFrame:
    """Build the analysis table with a single shuffle. Bars must be unique by symbol and date."""
    return project_analysis(with_signals(bars, setup), setup)


def compute_signals_since(
    bars: DataFrame, start_date: Column, setup: StrategyConfig = DEFAULT_STRATEGY
) -> DataFrame:
    """Return the :func:`with_signals` rows on or after ``start_date``, which may vary by symbol.

    Earlier bars are analysed only if they fall within the lookback window.
    """
    last_dependent_date = col("last_reached")
    annotated_bars = bars.withColumn("last_reached", lead_value("date", setup.lookback))
    required_bars = annotated_bars.filter(
        last_dependent_date.isNull() | (last_dependent_date >= start_date)
    ).drop("last_reached")
    return with_signals(required_bars, setup).filter(col("date") >= start_date)


def get_earliest_changes(changed_bars: DataFrame) -> DataFrame:
    """Return ``renewed_from`` per changed symbol: the first date its analysis may be stale."""
    return changed_bars.groupBy("symbol").agg(F.min("date").alias("renewed_from"))


def find_years_to_recompute(bars: DataFrame, changed_bars: DataFrame) -> DataFrame:
    """Find the (symbol, year) pairs containing the bars that :func:`recompute_analysis` needs.

    Years before that of a symbol's earliest change are included, latest first, until they cover the
    lookback window. Only counts per symbol and year are shuffled.
    """
    yearly_counts = bars.groupBy("symbol", year("date").alias("year")).count()
    pre_change_count = when(col("year") < year("renewed_from"), col("count"))
    year_desc_window = Window.partitionBy("symbol").orderBy(desc("year"))
    intervening_count = F.sum(pre_change_count).over(
        year_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        yearly_counts.join(get_earliest_changes(changed_bars), "symbol")
        .withColumn("in_between", zero_if_null(intervening_count))
        .filter(col("in_between") < DEFAULT_STRATEGY.lookback)
        .select("symbol", "year")
    )


def recompute_analysis(
    bars: DataFrame, changed_bars: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Recompute the analysis rows that changed bars can affect, with each symbol's ``renewed_from``.

    ``bars`` is the history with the changes applied. If it is already partitioned by symbol into
    ``num_partitions`` partitions, it is not shuffled again.
    """
    affected_bars = bars.join(
        repartition_by_symbol(get_earliest_changes(changed_bars), num_partitions),
        "symbol",
    )
    recomputed = compute_signals_since(affected_bars, col("renewed_from"))
    return recomputed.select(*schemas.ANALYSIS.names, "renewed_from")
