"""Queries for signal backtests, strategy variants and parameter tuning."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs import pages
from barlab.operators import (
    backtest,
    portfolios,
    requests,
    trade_studies,
    trades,
    tuning,
)
from barlab.plans.inputs import (
    build_analysis,
    load_bars,
    store_analysis,
    load_stored_analysis,
    load_total_return_bars,
    stage_trade_inputs,
)
from barlab.scaling.tasks import repartition_by_symbol, tasks_for
from barlab.settings import COMMISSION, SPREAD, STOP_MULT, TARGET_MULT
from barlab.sources.tables import scan_input


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    target_mult: float = TARGET_MULT,
    stop_mult: float = STOP_MULT,
) -> DataFrame:
    """Backtest every symbol on the stored analysis, counting results by exit bar."""
    analysis_path = store_analysis(spark, data_dir)
    return pages.backtest_page(spark, analysis_path, start, end, target_mult, stop_mult)


def backtest_every_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every symbol counting all trades, and report how many exit-bar accounting omits."""
    return backtest.backtest(build_analysis(spark, data_dir), accounting="trade")


def requested_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every requested backtest, each with its own symbol, dates and multipliers."""
    backtest_requests = scan_input(spark, data_dir, "backtest_requests")
    return requests.run_requested_backtests(
        load_stored_analysis(spark, data_dir), backtest_requests
    )


def backtest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a trade for each Buy signal until it reaches its target, stop or the last bar."""
    return trades.backtest_trades(build_analysis(spark, data_dir))


def backtest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade ledger, with entry prices on entry bars and one result per exit bar."""
    return backtest.simulate_ledger(build_analysis(spark, data_dir))


def requested_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-bar ledger of signal runs, entries and results for each backtest request."""
    backtest_requests = scan_input(spark, data_dir, "backtest_requests")
    return requests.build_requested_ledgers(
        load_stored_analysis(spark, data_dir), backtest_requests
    )


def backtest_with_costs(
    spark: SparkSession,
    data_dir: str,
    commission: float = COMMISSION,
    spread: float = SPREAD,
) -> DataFrame:
    """Backtest every symbol with commissions and a spread to measure returns net of costs."""
    return backtest.backtest_with_costs(
        build_analysis(spark, data_dir), commission, spread
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each watchlist as one portfolio with limited cash and up to five open positions."""
    watchlists = scan_input(spark, data_dir, "watchlists")
    return portfolios.simulate_portfolio_trades(
        backtest_trades(spark, data_dir), watchlists
    )


def strategy_vs_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategy with buy-and-hold per symbol, on split- and dividend-adjusted prices."""
    return portfolios.strategy_vs_holding(load_total_return_bars(spark, data_dir))


def multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the whole market for every allowed pair of target and stop multipliers."""
    return tuning.sweep_multipliers(build_analysis(spark, data_dir))


def best_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the multipliers with the highest in-sample return for each symbol."""
    return tuning.best_multipliers(build_analysis(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each symbol's multipliers on one year and test them on the next."""
    return tuning.run_walk_forward(build_analysis(spark, data_dir))


def sma_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis and backtest over a grid of short and long SMA periods."""
    return tuning.sweep_sma_periods(load_bars(spark, data_dir))


def trade_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's maximum favorable and adverse excursions."""
    return trade_studies.trade_excursions(build_analysis(spark, data_dir))


def gap_aware_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice closed trades whose exit bar opened beyond the target or stop."""
    return trade_studies.gap_aware_fills(build_analysis(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the Buy signals with a trailing stop and no target."""
    return trade_studies.trailing_stop_trades(build_analysis(spark, data_dir))


def buy_to_sell_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy on a Buy signal and hold until the next Sell signal."""
    return trade_studies.buy_to_sell_trades(build_analysis(spark, data_dir))


def single_position_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with at most one open position per symbol and compound the returns."""
    return trade_studies.simulate_single_position_trades(
        build_analysis(spark, data_dir)
    )


def sector_backtest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate backtest results by sector and entry year, with subtotals and a grand total."""
    tickers = scan_input(spark, data_dir, "tickers")
    return trade_studies.compute_sector_rollup(
        backtest_trades(spark, data_dir), tickers
    )


def strategy_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strategy's daily open trade count, return, equity and drawdown."""
    bars = stage_trade_inputs(spark, data_dir)
    num_tasks = tasks_for(bars)
    return trade_studies.compute_equity_curve(
        bars, trades.backtest_trades(repartition_by_symbol(bars, num_tasks)), num_tasks
    )
