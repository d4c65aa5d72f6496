"""Queries that run individual operators, for inspecting or benchmarking a single step of a job."""

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import (
    analysis,
    backtest,
    bars,
    indicators,
    ingest,
    resample,
    selection,
    signal_studies,
    summary,
    trades,
)
from barlab.plans.backtests.queries import backtest_ledger
from barlab.plans.inputs import (
    build_analysis,
    load_bars,
    load_bar_dates,
    load_responses,
    store_analysis,
    stage_trade_inputs,
)
from barlab.schemas import BAR_KEY, BAR_VALUES, PRICES
from barlab.sources import landing, tables
from barlab.sources.scratch import create_scratch_path


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payloads to a landing folder and read them back, taking the symbol from each path."""
    landing_path = create_scratch_path(spark, "landing")
    landing.land_payloads(
        tables.scan_input(spark, data_dir, "quote_payloads"), landing_path
    )
    return landing.scan_payloads(spark, landing_path).select("symbol", "payload")


def drop_failed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that contain at least one time series entry."""
    return ingest.drop_failed_payloads(load_responses(spark, data_dir)).select(
        "fetch_id", "symbol"
    )


def explode_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into one row per date key, numbered in document order."""
    entries = ingest.explode_time_series(load_responses(spark, data_dir))
    return entries.select("fetch_id", "symbol", "entry_number", "date_text")


def rename_quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OHLCV fields of each entry as unparsed strings."""
    entries = ingest.rename_quote_fields(
        ingest.explode_time_series(load_responses(spark, data_dir))
    )
    return entries.select(
        "fetch_id", "date_text", *(f"{name}_text" for name in BAR_VALUES)
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the prices of each raw bar as numbers."""
    raw_bars = tables.scan_input(spark, data_dir, "raw_bars")
    renamed = raw_bars.withColumnsRenamed({f"{name}_text": name for name in PRICES})
    return bars.coerce_numeric(renamed, PRICES).select("fetch_id", "date_text", *PRICES)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each raw bar."""
    raw_bars = tables.scan_input(spark, data_dir, "raw_bars")
    return bars.coerce_date(
        raw_bars.select("fetch_id", "date_text", raw_bars["date_text"].alias("date"))
    )


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and newly ingested bars without deduplicating."""
    return bars.union_bars(
        load_bars(spark, data_dir), ingest.ingest(load_responses(spark, data_dir))
    )


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short and long simple moving averages for each bar."""
    return indicators.sma(load_bars(spark, data_dir)).select(
        *BAR_KEY, "sma_21", "sma_80"
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return from the previous close."""
    return indicators.daily_return(load_bars(spark, data_dir)).select(
        *BAR_KEY, "daily_return"
    )


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range for each bar."""
    return indicators.true_range(load_bars(spark, data_dir)).select(
        *BAR_KEY, "true_range"
    )


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range (ATR) for each bar."""
    return indicators.atr(true_range(spark, data_dir)).select(*BAR_KEY, "atr")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change and split it into gain and loss."""
    price_changes = indicators.gain_loss(load_bars(spark, data_dir))
    return price_changes.select(*BAR_KEY, "price_change", "gain", "loss")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) for each bar."""
    return indicators.rsi(gain_loss(spark, data_dir)).select(*BAR_KEY, "rsi")


def volume_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average volume for each bar and flag the bars that exceed it."""
    flagged = indicators.volume_above_average(load_bars(spark, data_dir))
    return flagged.select(*BAR_KEY, "avg_volume", "volume_above")


def close_rising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bars that close above the previous close."""
    return indicators.close_rising(load_bars(spark, data_dir)).select(
        *BAR_KEY, "close_rising"
    )


def classify_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trading signal for each bar."""
    classified = analysis.classify_signal(
        analysis.with_indicators(load_bars(spark, data_dir))
    )
    return classified.select(*BAR_KEY, "signal")


def atr_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published target and stop-loss levels for each bar."""
    with_atr = indicators.atr(indicators.true_range(load_bars(spark, data_dir)))
    return analysis.atr_levels(with_atr).select(*BAR_KEY, "target", "stop_loss")


def setup_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the setup return: the daily return where a Sell directly follows a Buy."""
    return build_analysis(spark, data_dir).select(*BAR_KEY, "signal", "setup_return")


def filter_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis rows that have a Buy signal."""
    return selection.filter_signal(build_analysis(spark, data_dir))


def signal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing prices of Buy and Sell bars in separate columns."""
    with_prices = signal_studies.add_signal_prices(build_analysis(spark, data_dir))
    return with_prices.select(*BAR_KEY, "buy_price", "sell_price")


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars by symbol and date."""
    return selection.sort_bars(load_bars(spark, data_dir))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all bars by date, descending."""
    return selection.sort_by_date(load_bars(spark, data_dir))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct bars."""
    return summary.count_records(load_bar_dates(spark, data_dir).distinct())


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the stored analysis table."""
    return tables.dataset_size(spark, store_analysis(spark, data_dir))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols that have bars."""
    return summary.distinct_symbols(load_bar_dates(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date per symbol."""
    return summary.date_bounds(load_bar_dates(spark, data_dir))


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of returns per symbol."""
    return summary.compute_cumulative_return(load_bars(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility per symbol."""
    return summary.compute_volatility(load_bars(spark, data_dir))


def average_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum volatility across symbols."""
    return summary.compute_average_volatility(load_bars(spark, data_dir))


def best_performer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol with the highest sum of returns."""
    return summary.find_best_performer(load_bars(spark, data_dir))


def worst_performer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol with the lowest sum of returns."""
    return summary.find_worst_performer(load_bars(spark, data_dir))


def buy_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Buy signals per symbol."""
    return summary.count_buy_signals(build_analysis(spark, data_dir))


def most_buy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol with the most Buy signals."""
    return summary.find_symbol_with_most_buys(build_analysis(spark, data_dir))


def symbol_signal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bars with each signal, per symbol."""
    return summary.signal_share(build_analysis(spark, data_dir))


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's history to weekly frequency."""
    return resample.resample_weekly(
        indicators.pct_return(build_analysis(spark, data_dir))
    )


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's history to monthly frequency."""
    return resample.resample_monthly(
        indicators.pct_return(build_analysis(spark, data_dir))
    )


def fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly candles, filling periods without bars with empty candles."""
    return resample.fill_calendar(
        resample.build_period_candles(load_bars(spark, data_dir))
    )


def trade_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry, target and stop-loss of each trade."""
    return trades.get_trade_entries(build_analysis(spark, data_dir))


def first_touch_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade entry with its exit bar."""
    trade_inputs = stage_trade_inputs(spark, data_dir)
    return trades.add_first_touch_exit(
        trades.get_trade_entries(trade_inputs), trade_inputs
    )


def trade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trade's outcome, exit price and return from its exit bar."""
    outcomes = trades.add_trade_outcomes(first_touch_exit(spark, data_dir))
    return outcomes.select(
        "symbol", "entry_date", "outcome", "exit_price", "trade_return"
    )


def collapse_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trade results to one per exit bar."""
    return backtest.collapse_exits(
        trades.backtest_trades(build_analysis(spark, data_dir))
    )


def trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the won, lost and open ledger rows per symbol and compute the win rate."""
    return backtest.trade_counts(backtest_ledger(spark, data_dir))


def trade_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean win, mean loss and profit factor from the ledger."""
    return backtest.trade_payoff(backtest_ledger(spark, data_dir))


def trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total return and return per closed trade from the ledger."""
    return backtest.trade_returns(backtest_ledger(spark, data_dir))
