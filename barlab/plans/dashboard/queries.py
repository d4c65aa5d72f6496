"""Queries for dashboard overviews, price histories and recent signals."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.periods import lookback_start_date, timestamp_ntz_literal
from barlab.jobs import pages, serve
from barlab.operators import requests, resample, selection, summary
from barlab.operators.analysis import compute_signals_since
from barlab.operators.indicators import pct_return
from barlab.plans.inputs import (
    build_analysis,
    load_bars,
    load_bar_dates,
    store_analysis,
    load_stored_analysis,
)
from barlab.settings import RECENT_DAYS
from barlab.sources.scratch import create_scratch_path
from barlab.sources.tables import get_input_path, scan_input

YEAR_END = dt.datetime(2024, 12, 31, 18)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored analysis: size, best and worst symbols, volatility and most Buys."""
    return pages.overview_page(spark, store_analysis(spark, data_dir))


def watchlist_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an overview of each user's watchlist."""
    watchlists = scan_input(spark, data_dir, "watchlists")
    return summary.watchlist_overview(build_analysis(spark, data_dir), watchlists)


def symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's summed return, volatility and Buy signal count."""
    return summary.symbol_performance(build_analysis(spark, data_dir)).drop("records")


def symbol_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that have bars, with their available date ranges."""
    return summary.symbol_catalog(load_bar_dates(spark, data_dir).distinct())


def symbol_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol with its latest indicators, signal age and yearly range."""
    tickers = scan_input(spark, data_dir, "tickers")
    return summary.symbol_screener(build_analysis(spark, data_dir), tickers)


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars by signal."""
    return summary.compute_signal_distribution(build_analysis(spark, data_dir))


def signal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bars with each signal for each backtest request."""
    backtest_requests = scan_input(spark, data_dir, "backtest_requests")
    return requests.compute_requested_signal_shares(
        build_analysis(spark, data_dir), backtest_requests
    )


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve daily history requests from the stored analysis, newest first."""
    history_requests = scan_input(spark, data_dir, "history_requests")
    return requests.daily_history(
        load_stored_analysis(spark, data_dir), history_requests
    )


def resampled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve weekly and monthly history requests from the stored analysis."""
    history_requests = scan_input(spark, data_dir, "history_requests")
    return requests.resample_requested_history(
        load_stored_analysis(spark, data_dir), history_requests
    )


def requested_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart series for each history request at its daily, weekly or monthly timeframe."""
    history_requests = scan_input(spark, data_dir, "history_requests")
    return requests.get_requested_price_lines(
        load_stored_analysis(spark, data_dir), history_requests
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and serve all requests from the stored analysis, and return their statuses."""
    request_paths = (
        get_input_path(data_dir, name)
        for name in ("history_requests", "backtest_requests")
    )
    output_path = create_scratch_path(spark, "answers")
    return serve.serve_requests(
        spark, store_analysis(spark, data_dir), *request_paths, output_path
    )


def resample_all_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every symbol's history to weekly and monthly periods, including empty ones."""
    return resample.resample(
        resample.explode_timeframes(pct_return(build_analysis(spark, data_dir)))
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly candles."""
    # Cleaning spreads a period's bars across partitions, so shuffle once instead of per timeframe.
    return resample.build_period_candles(
        load_bars(spark, data_dir).repartition("symbol")
    )


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the close and both moving averages into long format for a line chart."""
    return selection.unpivot_price_lines(build_analysis(spark, data_dir))


def recent_buys(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = YEAR_END
) -> DataFrame:
    """List every Buy signal in the last 15 days, with its price levels."""
    start = lookback_start_date(timestamp_ntz_literal(as_of), RECENT_DAYS)
    return selection.get_recent_buys(
        compute_signals_since(load_bars(spark, data_dir), start), as_of
    )


def latest_buys(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = YEAR_END
) -> DataFrame:
    """List the ten latest Buy signals in the last 15 days from the stored analysis."""
    return pages.recent_page(spark, store_analysis(spark, data_dir), as_of)
