"""Cash-constrained portfolio simulation and comparison of the strategy with buy-and-hold."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    product,
    stddev_samp,
    when,
)

from barlab.functions.numbers import TOLERANCE, pct_change, zero_if_null
from barlab.functions.series import symbol_date_window, previous
from barlab.operators.analysis import analyze
from barlab.operators.trades import backtest_trades
from barlab.scaling.ranking import get_top_n_per_group
from barlab.scaling.skew import shard_by_demand
from barlab.scaling.small_groups import map_whole_groups
from barlab.scaling.tasks import repartition_by_symbol, tasks_for
from barlab.schemas import BAR_KEY
from barlab.settings import StrategyConfig
from barlab.sources.scratch import checkpoint, stage

MAX_POSITIONS = 5
TRADING_DAYS_PER_YEAR = 252
WATCHLISTS_PER_SHARD = 1000

# Adjusted volumes are fractional, so their means have more floating-point error than prices do.
_ADJUSTED_STRATEGY = StrategyConfig(volume_margin=1e-6)

_EXECUTED_TRADES_SCHEMA = (
    "watchlist_id long, trade_number long, symbol string, entry_date date, exit_date date, "
    "outcome int, stake double, profit double"
)


def simulate_portfolio_trades(
    trades: DataFrame, watchlists: DataFrame, places: int = MAX_POSITIONS
) -> DataFrame:
    """Simulate each watchlist's trades with initial cash of 1 and at most ``places`` open positions.

    On each date, exits are processed first, then entries in symbol order. An entry requires a free
    position slot and a symbol not already held. Its stake is the cash divided by the free slots.

    A held symbol also occupies a slot, so only a date's first ``places`` entries can be executed.
    These are selected before grouping by watchlist, so group size is bounded by the number of dates
    regardless of watchlist length.
    """
    members = checkpoint(watchlists.select("watchlist_id", "symbol").distinct())
    trade_return = zero_if_null("trade_return").alias("trade_return")
    symbol_trades = trades.select(
        "symbol", "entry_date", "exit_date", "outcome", trade_return
    )
    sharded_members, replicated_trades = shard_by_demand(
        members, symbol_trades, "watchlist_id", WATCHLISTS_PER_SHARD
    )
    watchlist_trades = sharded_members.join(replicated_trades, ["symbol", "shard"])
    top_entries = get_top_n_per_group(
        watchlist_trades, ["watchlist_id", "entry_date"], ["symbol"], places
    )
    simulate = partial(_simulate_watchlists, places)
    candidates = top_entries.drop("shard", "position")
    return map_whole_groups(
        candidates,
        "watchlist_id",
        ["entry_date", "symbol"],
        simulate,
        _EXECUTED_TRADES_SCHEMA,
    )


def strategy_vs_holding(adjusted_bars: DataFrame) -> DataFrame:
    """Compare the strategy with buy-and-hold per symbol: final equity, max drawdown and Sharpe ratio.

    Daily returns are measured between consecutive positive adjusted closes. The strategy is invested
    from each trade's entry (exclusive) to its exit (inclusive), and earns zero between trades.
    """
    required_columns = [*BAR_KEY, "signal", "high", "low", "close", "atr"]
    analysis = stage(
        analyze(adjusted_bars, _ADJUSTED_STRATEGY).select(required_columns), "adjusted"
    )
    num_partitions = tasks_for(analysis)
    trades = backtest_trades(repartition_by_symbol(analysis, num_partitions))
    entries = trades.selectExpr("symbol", "entry_date AS date", "exit_date")
    held_until = F.max("exit_date").over(
        symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_invested = (col("approach") == "holding") | (col("date") <= col("held_until"))
    cumulative_window = Window.partitionBy("symbol", "approach").orderBy("date")
    equity_curves = (
        repartition_by_symbol(
            analysis.join(entries, list(BAR_KEY), "left"), num_partitions
        )
        .withColumn("held_until", held_until)
        .where(col("close") > 0)
        .withColumn("move", pct_change("close", previous("close")))
        .where(isnotnull("move"))
        .withColumn("approach", explode(lit(["holding", "strategy"])))
        .withColumn("earned", when(is_invested, col("move")).otherwise(0.0))
        .withColumn("equity", product(1 + col("earned")).over(cumulative_window))
        .withColumn("peak", greatest(F.max("equity").over(cumulative_window), lit(1.0)))
    )
    volatility = stddev_samp("earned")
    return equity_curves.groupBy("symbol", "approach").agg(
        count("*").alias("days"),
        count_if(is_invested).alias("invested_days"),
        max_by("equity", "date").alias("final_equity"),
        F.min(pct_change("equity", "peak")).alias("max_drawdown"),
        when(
            volatility >= TOLERANCE,
            math.sqrt(TRADING_DAYS_PER_YEAR) * avg("earned") / volatility,
        ).alias("sharpe"),
    )


def _simulate_watchlists(places: int, offers: pd.DataFrame) -> pd.DataFrame:
    watchlists = groupby(offers.itertuples(), attrgetter("watchlist_id"))
    stakes = pd.Series(
        {
            index: stake
            for _, trades in watchlists
            for index, stake in _allocate_stakes(trades, places)
        }
    )
    executed = offers.loc[stakes.index].assign(stake=stakes)
    executed["profit"] = stakes * executed.pop("trade_return")
    return executed.assign(trade_number=executed.groupby("watchlist_id").cumcount() + 1)


def _allocate_stakes(
    offers: Iterable[tuple], places: int
) -> Iterator[tuple[int, float]]:
    """Yield the row index and stake of each executed trade among one watchlist's candidates."""
    cash, positions = 1.0, {}
    for trade in offers:
        for symbol, (exit_date, proceeds) in list(positions.items()):
            if exit_date <= trade.entry_date:
                cash += proceeds
                del positions[symbol]
        if len(positions) < places and trade.symbol not in positions:
            stake = cash / (places - len(positions))
            cash -= stake
            positions[trade.symbol] = (
                trade.exit_date,
                stake + stake * trade.trade_return,
            )
            yield trade.Index, stake
