"""Dashboard page queries over a stored analysis table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.periods import DAILY
from barlab.operators import resample, selection, summary
from barlab.operators.backtest import Accounting, backtest, backtest_with_costs
from barlab.settings import COMMISSION, RECENT_DAYS, SPREAD, STOP_MULT, TARGET_MULT
from barlab.sources.tables import dataset_size, scan_analysis


def overview_page(spark: SparkSession, analysis_path: str) -> DataFrame:
    """Summarize table size, the best and worst symbols, volatility and most Buy signals."""
    return summary.overview(
        scan_analysis(spark, analysis_path), dataset_size(spark, analysis_path)
    )


def history_page(
    spark: SparkSession,
    analysis_path: str,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    timeframe: str = DAILY,
) -> DataFrame:
    """Return a symbol's daily, weekly or monthly history, newest first."""
    analysis_df = scan_analysis(spark, analysis_path)
    return resample.get_symbol_history(analysis_df, symbol, start, end, timeframe)


def backtest_page(
    spark: SparkSession,
    analysis_path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    target_mult: float = TARGET_MULT,
    stop_mult: float = STOP_MULT,
    accounting: Accounting = "bar",
    symbol: str | None = None,
) -> DataFrame:
    """Return backtest metrics for all symbols, or only for ``symbol`` if given."""
    analysis_df = scan_analysis(spark, analysis_path, start, end)
    if symbol is not None:
        analysis_df = selection.filter_symbol(analysis_df, symbol)
    return backtest(analysis_df, start, end, target_mult, stop_mult, accounting)


def recent_page(
    spark: SparkSession, analysis_path: str, as_of: dt.datetime
) -> DataFrame:
    """Return the ten latest Buy signals in the 15 days before ``as_of``."""
    start = as_of.date() - dt.timedelta(days=RECENT_DAYS)
    return selection.latest_buys(scan_analysis(spark, analysis_path, start), as_of)


def catalog_page(spark: SparkSession, analysis_path: str) -> DataFrame:
    """List the available symbols with their first and last dates."""
    return summary.symbol_catalog(scan_analysis(spark, analysis_path))


def signal_share_page(
    spark: SparkSession,
    analysis_path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return the percentage of bars with each signal, per symbol, within a date range."""
    analysis_df = scan_analysis(spark, analysis_path, start, end)
    return summary.signal_share(selection.filter_date_range(analysis_df, start, end))


def costs_page(
    spark: SparkSession,
    analysis_path: str,
    commission: float = COMMISSION,
    spread: float = SPREAD,
) -> DataFrame:
    """Return each symbol's backtest results net of commissions and spread."""
    return backtest_with_costs(scan_analysis(spark, analysis_path), commission, spread)
