"""Signal analytics: runs, transitions, filter funnels and forward returns."""

import itertools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    substring,
    when,
    xxhash64,
    year,
)

from barlab.functions.numbers import is_above, is_below, pct_change, percent
from barlab.functions.series import (
    symbol_date_window,
    lead_value,
    previous,
    full_history_window,
)
from barlab.operators.analysis import buy_conditions, with_indicators
from barlab.scaling.medians import compute_exact_medians
from barlab.schemas import BAR_KEY
from barlab.settings import BUY, SELL
from barlab.sources.scratch import stage

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def add_signal_prices(analysis: DataFrame) -> DataFrame:
    """Add the close as ``buy_price`` on Buy bars and ``sell_price`` on Sell bars, else null."""
    signal, close = col("signal"), col("close")
    return analysis.withColumns(
        {
            "buy_price": when(signal == BUY, close),
            "sell_price": when(signal == SELL, close),
        }
    )


def signal_runs(analysis: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``signal_change`` and a per-key ``run_id`` for each run of consecutive equal signals."""
    window = Window.partitionBy(*keys).orderBy("date")
    signal_changed = ~col("signal").eqNullSafe(lag("signal").over(window))
    run_id = count_if("signal_change").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return analysis.withColumn("signal_change", signal_changed).withColumn(
        "run_id", run_id
    )


def add_run_prices(runs: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add each Buy run's first close and each Sell run's last close to every bar in the run.

    Partitioning a window by run would re-sort all bars. Runs from :func:`signal_runs` are
    contiguous in date order, so mark the bar that sets each run's price and fill the other bars
    from the nearest marker.
    """
    window = Window.partitionBy(*keys).orderBy("date")

    def prev_non_null(name: str) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(name, ignorenulls=True).over(preceding_window)

    def next_non_null(name: str) -> Column:
        return expr(f"lead({name}) IGNORE NULLS").over(window)

    def tag_with_run_id(name: str) -> Column:
        return when(isnotnull(name), struct("run_id", col(name).alias("price")))

    def same_run_price(marker: Column) -> Column:
        return when(marker["run_id"].eqNullSafe(col("run_id")), marker["price"])

    def fill_run_price(name: str) -> Column:
        return coalesce(
            *(
                same_run_price(lookup(name))
                for lookup in (col, prev_non_null, next_non_null)
            )
        )

    adjacent_markers = {
        "buy_price": prev_non_null("buy_price"),
        "sell_price": next_non_null("sell_price"),
    }
    return (
        add_signal_prices(runs)
        .withColumns({name: tag_with_run_id(name) for name in adjacent_markers})
        .withColumns(
            {
                name: when(same_run_price(adjacent_markers[name]).isNull(), col(name))
                for name in adjacent_markers
            }
        )
        .withColumns({name: fill_run_price(name) for name in adjacent_markers})
    )


def signal_transitions(analysis: DataFrame) -> DataFrame:
    """Compute the count and probability of each signal-to-signal transition per symbol."""
    transitions = analysis.select(
        "symbol",
        previous("signal").alias("from_signal"),
        col("signal").alias("to_signal"),
    )
    counts = (
        transitions.dropna().groupBy(*transitions.columns).agg(count("*").alias("n"))
    )
    outgoing_total = F.sum("n").over(Window.partitionBy("symbol", "from_signal"))
    return counts.withColumn("probability", col("n") / outgoing_total)


def sma_crossovers(analysis: DataFrame) -> DataFrame:
    """Return bars where the short SMA crosses the long SMA, with the new trend's duration."""
    short_sma = col("sma_21")
    long_sma = col("sma_80")
    direction = when(is_above(short_sma, long_sma), "up").when(
        is_below(short_sma, long_sma), "down"
    )
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    window_columns = {
        "old_direction": last("direction", ignorenulls=True).over(preceding_window),
        "bars_before": count("*").over(preceding_window),
        "bars": count("*").over(full_history_window()),
    }
    trend_end_offset = coalesce(lead_value("bars_before"), "bars")
    return (
        analysis.withColumn("direction", direction)
        .withColumns(window_columns)
        .filter(col("direction") != col("old_direction"))
        .select(
            *BAR_KEY,
            "direction",
            "close",
            lead_value("date").alias("next_cross_date"),
            (trend_end_offset - col("bars_before")).alias("trend_bars"),
        )
    )


def compute_buy_filter_funnel(bars: DataFrame) -> DataFrame:
    """Count, per year, bars passing each successive Buy condition and rising bars with no RSI."""
    conditions = buy_conditions()
    stages = [*list(conditions)[:-1], "buys"]
    stage_filters = dict(
        zip(stages, itertools.accumulate(conditions.values(), operator.and_))
    )
    return (
        with_indicators(bars)
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("bars"),
            *(
                count_if(predicate).alias(name)
                for name, predicate in stage_filters.items()
            ),
            count_if(stage_filters["rising"] & isnull("rsi")).alias("no_rsi"),
        )
    )


def compute_signal_forward_returns(
    analysis: DataFrame, horizons: Sequence[int] = (1, 5, 21)
) -> DataFrame:
    """Compute forward return statistics, with exact medians, per signal and horizon in bars."""
    price = when(col("close") > 0, col("close"))
    forward_return = col("move")
    return_columns = [
        pct_change(lead_value(price, horizon), price).alias(str(horizon))
        for horizon in horizons
    ]
    returns = (
        stage(analysis.select("signal", *return_columns), "forward-returns")
        .unpivot("signal", None, "horizon", "move")
        .withColumn("horizon", col("horizon").cast("int"))
        .filter(forward_return.isNotNull())
    )
    keys = ["signal", "horizon"]
    stats = returns.groupBy(keys).agg(
        count("*").alias("n"),
        avg(forward_return).alias("mean_return"),
        percent(count_if(forward_return > 0), count("*")).alias("up_pct"),
        percent(count_if(forward_return < 0), count("*")).alias("down_pct"),
    )
    return stats.join(compute_exact_medians(returns, keys, "move"), keys).select(
        *keys,
        "n",
        "mean_return",
        col("median").alias("median_return"),
        "up_pct",
        "down_pct",
    )


def build_monthly_symbol_sketches(analysis: DataFrame) -> DataFrame:
    """Count bars and build a mergeable HLL symbol ``sketch`` per ``month`` (yyyy-MM) and signal."""
    month = substring(col("date").cast("string"), 1, 7).alias("month")
    # Hash the symbol first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), SKETCH_PRECISION).alias("sketch")
    return analysis.groupBy(month, "signal").agg(count("*").alias("bars"), sketch)


def estimate_distinct_symbols(
    sketches: DataFrame, keys: Sequence[str] = ("signal",)
) -> DataFrame:
    """Merge any set of monthly sketches into exact bar counts and distinct symbol estimates."""
    symbol_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*keys).agg(
        F.sum("bars").alias("bars"), symbol_count.alias("symbols")
    )


def count_distinct_signal_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct symbol count for each signal by month, by year and overall."""
    periods = explode(array("month", substring("month", 1, 4), lit("all")))
    return estimate_distinct_symbols(
        sketches.withColumn("period", periods), ["period", "signal"]
    )
