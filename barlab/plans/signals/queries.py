"""Queries for indicators and signals."""

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import indicators, signal_studies, smoothing
from barlab.operators.analysis import with_indicators
from barlab.plans.inputs import build_analysis, load_bars, load_stored_analysis
from barlab.schemas import BAR_KEY
from barlab.sources.scratch import create_scratch_path
from barlab.sources.tables import replace_table


def analyze_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the analysis table: moving averages, ATR, RSI, signal and price levels per bar."""
    return load_stored_analysis(spark, data_dir)


def indicator_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate values used to compute each signal."""
    price_move_columns = ["true_range", "price_change", "gain", "loss"]
    condition_columns = ["avg_volume", "volume_above", "close_rising"]
    return with_indicators(load_bars(spark, data_dir)).select(
        *BAR_KEY, *price_move_columns, *condition_columns
    )


def filled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, forward-filling missing closes."""
    returns = indicators.pct_return(load_bars(spark, data_dir))
    return returns.select(*BAR_KEY, "close", "filled_close", "pct_return")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling volatility over the short and long windows."""
    volatility = indicators.rolling_volatility(load_bars(spark, data_dir))
    return volatility.select(*BAR_KEY, "volatility_21", "volatility_80")


def wilder_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ATR and RSI with Wilder's smoothing, as used by charting tools."""
    return smoothing.compute_wilder_indicators(load_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short and long exponential moving averages and the resulting trend."""
    return smoothing.compute_exponential_averages(load_bars(spark, data_dir))


def signal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to signal runs, with each Buy run's first close and each Sell run's last close."""
    runs = signal_studies.add_run_prices(
        signal_studies.signal_runs(build_analysis(spark, data_dir))
    )
    return runs.select(
        *BAR_KEY, "signal", "signal_change", "run_id", "buy_price", "sell_price"
    )


def signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal transition frequencies per symbol to detect unstable signals."""
    return signal_studies.signal_transitions(build_analysis(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 1, 5 and 21 bars after each signal."""
    return signal_studies.compute_signal_forward_returns(
        build_analysis(spark, data_dir)
    )


def buy_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per year that remain after each of the five successive Buy filters."""
    return signal_studies.compute_buy_filter_funnel(load_bars(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List moving average crossovers and the duration of each resulting trend."""
    return signal_studies.sma_crossovers(build_analysis(spark, data_dir))


def distinct_signal_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate the distinct symbol count per signal."""
    sketches = signal_studies.build_monthly_symbol_sketches(
        build_analysis(spark, data_dir)
    )
    stored_sketches = replace_table(sketches, create_scratch_path(spark, "sketches"))
    return signal_studies.count_distinct_signal_symbols(stored_sketches)
