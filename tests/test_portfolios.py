"""Tests for dividends, trading costs and portfolios against hand-computed results on synthetic prices."""

import datetime as dt
import math
import statistics

from pytest import approx

from barlab import schemas
from barlab.operators.backtest import backtest_with_costs
from barlab.operators.listings import compute_total_return_bars
from barlab.operators.portfolios import simulate_portfolio_trades, strategy_vs_holding
from tests.builders import (
    DEFAULT_FETCHED_AT,
    make_bar_rows,
    make_bars_df,
    day,
    make_df,
    values,
)


def make_notice(notice_id, ex_date_offset, hours=0, **fields):
    announced_at = DEFAULT_FETCHED_AT + dt.timedelta(hours=hours)
    return dict(
        fields,
        notice_id=notice_id,
        symbol="A",
        ex_date=day(ex_date_offset),
        announced_at=announced_at,
    )


def test_dividends_back_adjust_prices_by_split_adjusted_yield(spark):
    splits = [make_notice(1, 2, new_shares=2, old_shares=1)]
    dividends = [
        make_notice(1, 0, amount=1.0),
        make_notice(3, 1, amount=50.0),
        make_notice(2, 1, hours=1, amount=10.0),
        make_notice(4, 2, amount=50.0),
        make_notice(5, 9, amount=8.0),
    ]
    adjusted_df = compute_total_return_bars(
        make_bars_df(spark, {"A": [100.0, 100.0, 40.0, None]}),
        make_df(spark, splits, schemas.STOCK_SPLITS),
        make_df(spark, dividends, schemas.CASH_DIVIDENDS),
    )
    assert values(
        adjusted_df, "split_factor", "dividend_factor", "close", "volume"
    ) == [
        (2, approx(0.72), approx(36), 200),
        (2, approx(0.8), approx(40), 200),
        (1, approx(0.8), approx(32), 100),
        (1, approx(0.8), None, 100),
    ]


def test_winning_trade_with_negative_net_return_still_counts_as_win(spark):
    rows = [
        row | {"signal": "Buy", "atr": 0.01}
        for row in make_bar_rows("A", [100.0, 100.0])
    ]
    rows += make_bar_rows("IDLE", [1.0])
    result_df = backtest_with_costs(
        make_df(spark, rows, schemas.ANALYSIS), commission=0.01, spread=0.04
    )
    net_return = 100.1 * 0.98 * 0.99 / (100 * 1.02 * 1.01) - 1
    columns = [
        "win_trades",
        "total_return",
        "gross_return",
        "turned_trades",
        "survives",
    ]
    assert values(result_df, *columns, order=["symbol"]) == [
        (1, approx(net_return), approx(0.001), 1, False),
        (0, 0, 0, 0, False),
    ]


def test_portfolio_skips_held_symbols_and_reuses_position_slot_on_exit_date(spark):
    candidates = [
        ("A", 0, 5, 0.5),
        ("B", 0, 2, 1.0),
        ("C", 0, 3, 9.0),
        ("C", 1, 3, 9.0),
    ]
    candidates += [
        ("A", 2, 4, 9.0),
        ("C", 2, 9, None),
        ("D", 2, 3, 9.0),
        ("A", 5, 6, -0.2),
    ]
    trades_df = spark.createDataFrame(
        [
            (symbol, day(entry), day(exit), 0, trade_return)
            for symbol, entry, exit, trade_return in candidates
        ],
        "symbol string, entry_date date, exit_date date, outcome int, trade_return double",
    )
    watchlist_rows = [
        {"watchlist_id": n, "symbol": symbol} for n in (1, 2) for symbol in "AABCD"
    ]
    executed_df = simulate_portfolio_trades(
        trades_df, make_df(spark, watchlist_rows, schemas.WATCHLISTS), places=2
    )
    columns = ["trade_number", "symbol", "stake", "profit"]
    assert values(
        executed_df, *columns, order=["watchlist_id", "trade_number"]
    ) == 2 * [
        (1, "A", 0.5, 0.25),
        (2, "B", 0.5, 0.5),
        (3, "C", 1.0, 0.0),
        (4, "A", 0.75, approx(-0.15)),
    ]


def test_strategy_accrues_returns_only_between_entry_and_exit(spark):
    uptrend_closes = [100 + n / 10 + n % 2 for n in range(30)]
    rows = make_bar_rows(
        "A", [*uptrend_closes, 103.9 * 0.98, None, 103.9 * 1.47, 103.9 * 0.735]
    )
    rows[29]["volume"] = 900
    result_df = strategy_vs_holding(
        make_df(spark, rows + make_bar_rows("FLAT", [5.0] * 3), schemas.BARS)
    )
    columns = ["days", "invested_days", "final_equity", "max_drawdown", "sharpe"]
    holding, strategy, *flat_rows = values(
        result_df, *columns, order=["symbol", "approach"]
    )
    daily_returns = [-0.02, 0.5] + [0] * 30
    sharpe = (
        math.sqrt(252)
        * statistics.mean(daily_returns)
        / statistics.stdev(daily_returns)
    )
    assert holding[:4] == approx((32, 32, 1.039 * 0.735, -0.5))
    assert strategy == approx((32, 2, 1.47, -0.02, sharpe))
    assert flat_rows == [(2, 2, 1, 0, None), (2, 0, 1, 0, None)]
