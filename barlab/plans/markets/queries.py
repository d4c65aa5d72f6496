"""Queries for performance, risk and co-movement across the market."""

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import correlation, listings, market, risk
from barlab.plans.inputs import (
    load_adjusted_bars,
    build_analysis,
    load_bars,
    load_adjusted_closes,
    load_total_return_bars,
)
from barlab.sources.tables import scan_input


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust historical prices and volumes for stock splits."""
    return load_adjusted_bars(spark, data_dir)


def total_return_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust historical prices for stock splits and cash dividends."""
    return load_total_return_bars(spark, data_dir)


def stitch_renamed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the histories of renamed symbols into one series under the current symbol."""
    tickers = scan_input(spark, data_dir, "tickers")
    return listings.stitch_renamed_symbols(load_bars(spark, data_dir), tickers)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth, including the cumulative advance-decline line."""
    return market.compute_market_breadth(build_analysis(spark, data_dir))


def monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best and ten worst performing symbols in each month."""
    return market.monthly_leaders(load_bars(spark, data_dir))


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols into monthly deciles by six-month return and measure next-month returns."""
    return market.compute_momentum_deciles(load_adjusted_closes(spark, data_dir))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's yearly split-adjusted return alongside the benchmark's."""
    return risk.compute_yearly_performance(load_adjusted_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's maximum split-adjusted drawdown and its recovery date."""
    return risk.max_drawdown(load_adjusted_closes(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's yearly beta against the benchmark index fund."""
    return risk.benchmark_beta(load_bars(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail and central quantiles of daily returns by sector and year."""
    return risk.return_quantiles(
        load_bars(spark, data_dir), scan_input(spark, data_dir, "tickers")
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most correlated industry peers for each symbol and year."""
    tickers = scan_input(spark, data_dir, "tickers")
    return correlation.find_correlated_peers(load_bars(spark, data_dir), tickers)


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are highly correlated in a year and so share the same risk exposure."""
    tickers = scan_input(spark, data_dir, "tickers")
    return correlation.find_correlation_groups(load_bars(spark, data_dir), tickers)
