"""Queries for machine learning models and statistical estimates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs.publish import train_win_model
from barlab.models import (
    autoregression,
    bad_prints,
    bootstrap,
    charts,
    clusters,
    factors,
    ranges,
    regimes,
    risk_parity,
)
from barlab.operators.trades import backtest_trades
from barlab.plans.inputs import (
    load_adjusted_bars,
    build_analysis,
    load_bars,
    store_analysis,
    stage_trade_inputs,
)
from barlab.sources.scratch import create_scratch_path
from barlab.sources.tables import scan_input

LAST_FULL_YEAR = 2024
TRAINING_CUTOFF = dt.date(LAST_FULL_YEAR, 1, 1)


def trade_win_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model of how likely a Buy is to hit its published target; score trades."""
    analysis_path = store_analysis(spark, data_dir)
    return train_win_model(
        spark, analysis_path, create_scratch_path(spark, "model"), cutoff
    )


def range_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model to forecast the next bar's true range, for setting targets and stops."""
    return ranges.forecast_ranges(load_bars(spark, data_dir), cutoff)


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) model of daily returns for each symbol."""
    return autoregression.return_autoregression(load_bars(spark, data_dir))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by their price range and signal features."""
    return clusters.cluster_symbols(build_analysis(spark, data_dir))


def return_factors(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Estimate the top three common factors in a year's returns, and each symbol's exposure."""
    return factors.compute_return_factors(load_bars(spark, data_dir), year)


def risk_parity_weights(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Compute weights for each watchlist so that every symbol has an equal risk contribution."""
    watchlists = scan_input(spark, data_dir, "watchlists")
    return risk_parity.risk_parity_weights(load_bars(spark, data_dir), watchlists, year)


def similar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbors by chart similarity over the latest 80 bars."""
    return charts.find_similar_charts(load_bars(spark, data_dir))


def bootstrap_trade_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each sector's mean trade return."""
    trades = backtest_trades(build_analysis(spark, data_dir))
    return bootstrap.bootstrap_trade_return(
        trades, scan_input(spark, data_dir, "tickers")
    )


def daily_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trading day as calm or turbulent based on all symbols' returns."""
    return regimes.classify_daily_regimes(load_bars(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategy's results between calm and turbulent market regimes."""
    bars = stage_trade_inputs(spark, data_dir)
    return regimes.summarize_regimes(
        regimes.classify_daily_regimes(bars), backtest_trades(bars)
    )


def bad_print_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bar as a potential bad print, including bars that pass rule-based validation."""
    return bad_prints.score_bad_prints(load_adjusted_bars(spark, data_dir))
