"""Tests for trades and metrics against a hand-computed example and a bar-by-bar simulation."""

import math

import numpy as np
import pytest
from pytest import approx

from barlab import schemas
from barlab.operators import backtest, trade_studies, trades, tuning
from barlab.operators.histories import BLOCK_SIZE
from tests.builders import day, make_df, values

TRADE_KEY = ("symbol", "entry_date")

# (high, low, close, ATR) for five Buy bars. With multipliers 2 and 1, the first trade hits both its
# target and stop on the third bar, where the second trade also wins. The third trade is stopped out
# exactly at its stop price, and the fourth is still open on the last bar.
EXAMPLE_BARS = [
    (8.5, 7.5, 8, 1),
    (8.5, 7.5, 8, 0.5),
    (10.5, 6.5, 8, 1),
    (8.5, 7, 8, 2),
    (9.5, 8, 9, 1),
]


def make_analysis_df(spark, bars, signal="Buy"):
    rows = [
        dict(
            zip(("high", "low", "close", "atr"), bar),
            symbol="A",
            date=day(n),
            signal=signal,
        )
        for n, bar in enumerate(bars)
    ]
    return make_df(spark, rows, schemas.ANALYSIS)


@pytest.fixture(scope="module")
def histories():
    """Generate price histories with lengths around the block boundaries.

    Prices are whole numbers so that targets and stops are often hit exactly.
    """
    rng = np.random.default_rng(3)

    def randomly_nullify(value):
        return None if rng.random() < 0.1 else float(value)

    def generate_history(length):
        is_buy = rng.random(length) < 0.3
        return [
            {
                "symbol": f"S{length:04}",
                "date": day(2 * n),
                "signal": "Buy" if is_buy[n] else "Hold",
                "close": float(close) if is_buy[n] else randomly_nullify(close),
                "high": randomly_nullify(close + rng.integers(3)),
                "low": randomly_nullify(close - rng.integers(3)),
                "atr": randomly_nullify(rng.choice([0, 1, 3, 10, 30])),
            }
            for n, close in enumerate(np.cumsum(rng.integers(-2, 3, length)))
        ]

    return [
        generate_history(length)
        for length in (
            1,
            2,
            BLOCK_SIZE - 1,
            BLOCK_SIZE,
            BLOCK_SIZE + 1,
            4 * BLOCK_SIZE,
            1200,
        )
    ]


@pytest.fixture(scope="module")
def random_analysis(spark, histories):
    return make_df(
        spark, [bar for history in histories for bar in history], schemas.ANALYSIS
    )


def iter_trade_entries(histories):
    for bars in histories:
        for n, bar in enumerate(bars[:-1]):
            if bar["signal"] == "Buy":
                yield bar, bars[n + 1 :]


def number(value):
    return math.nan if value is None else value


def simulate_trade_exit(entry, future_bars, target_mult, stop_mult):
    """Scan the bars after an entry and return the exit date, outcome and exit price."""
    target = entry["close"] + target_mult * number(entry["atr"])
    stop = entry["close"] - stop_mult * number(entry["atr"])
    for bar in future_bars:
        if number(bar["high"]) >= target:
            return bar["date"], 1, target
        if number(bar["low"]) <= stop:
            return bar["date"], -1, stop
    return future_bars[-1]["date"], 0, future_bars[-1]["close"]


def test_ledger_keeps_latest_entry_when_trades_share_exit_bar(spark):
    analysis_df = make_analysis_df(spark, EXAMPLE_BARS)
    ledger_df = backtest.backtest_ledger(
        analysis_df, trades.backtest_trades(analysis_df, 2, 1)
    )
    assert values(ledger_df, "entry_price", "outcome", "trade_return") == [
        (8, 0, 0),
        (8, 0, 0),
        (8, 1, 0.125),
        (8, -1, -0.125),
        (0, 0, 0.125),
    ]


@pytest.mark.parametrize(
    ("accounting", "metrics"),
    [
        ("bar", (2, 1, 1, 3, 50, 0.125, -0.125, 1, 0.125, 0.0625)),
        ("trade", (3, 2, 1, 1, 200 / 3, 0.1875, -0.125, 3, 0.375, 0.125, 1)),
    ],
)
def test_metrics_for_each_accounting_mode(spark, accounting, metrics):
    result_df = backtest.backtest(
        make_analysis_df(spark, EXAMPLE_BARS), None, None, 2, 1, accounting
    )
    assert result_df.first()[1:] == approx(metrics)


def test_trades_use_only_bars_in_date_range(spark):
    (row,) = backtest.backtest(
        make_analysis_df(spark, EXAMPLE_BARS), day(2), day(3), 2, 1
    ).collect()
    assert (row.win_trades, row.loss_trades, row.open_trades) == (0, 1, 1)
    assert row.profit_factor is None


def test_result_includes_symbol_without_trades(spark):
    result_df = backtest.backtest(make_analysis_df(spark, EXAMPLE_BARS, signal="Hold"))
    assert result_df.first() == ("A", 0, 0, 0, 5, 0, None, None, math.inf, 0, None)


def test_rejects_unknown_accounting_mode(spark):
    with pytest.raises(ValueError):
        backtest.backtest(make_analysis_df(spark, EXAMPLE_BARS), accounting="day")


@pytest.mark.parametrize("multipliers", [(1, 0.5), (2, 3)])
def test_block_search_matches_linear_scan(random_analysis, histories, multipliers):
    expected = [
        simulate_trade_exit(*entry, *multipliers)
        for entry in iter_trade_entries(histories)
    ]
    entries_df = trades.get_trade_entries(random_analysis, *multipliers)
    stepwise_df = trades.add_trade_outcomes(
        trades.add_first_touch_exit(entries_df, random_analysis)
    )
    for trades_df in (
        trades.backtest_trades(random_analysis, *multipliers),
        stepwise_df,
    ):
        assert (
            values(trades_df, "exit_date", "outcome", "exit_price", order=TRADE_KEY)
            == expected
        )


def test_handles_entries_without_matching_bar(spark):
    orders = [("A", -5), ("A", 2), ("A", 4), ("B", 0)]
    rows = [
        {"symbol": symbol, "entry_date": day(n), "target": 10.0} for symbol, n in orders
    ]
    entries_df = make_df(spark, rows, schemas.MONITORED_TRADES).select(
        *trades.ENTRY_COLUMNS
    )
    exits_df = trades.add_first_touch_exit(
        entries_df, make_analysis_df(spark, EXAMPLE_BARS)
    )
    assert values(exits_df, "exit_date", order=TRADE_KEY) == [
        day(2),
        day(4),
        None,
        None,
    ]


@pytest.mark.parametrize("stop_mult", [1, 4])
def test_trailing_stop_search_matches_linear_scan(
    random_analysis, histories, stop_mult
):
    def simulate_trailing_stop(entry, future_bars):
        peak = entry["close"]
        for bar in future_bars:
            stop = peak - stop_mult * number(entry["atr"])
            if number(bar["low"]) <= stop:
                return bar["date"], True, stop
            peak = max(peak, number(bar["close"]))
        return future_bars[-1]["date"], False, future_bars[-1]["close"]

    trades_df = trade_studies.trailing_stop_trades(random_analysis, stop_mult)
    expected = [
        simulate_trailing_stop(*entry) for entry in iter_trade_entries(histories)
    ]
    assert (
        values(trades_df, "exit_date", "stopped", "exit_price", order=TRADE_KEY)
        == expected
    )


def test_grid_search_matches_linear_scan_for_each_multiplier_pair(
    random_analysis, histories
):
    grid = tuning.MultiplierGrid((10, 25, 100), (5, 50))
    sweep_rows = tuning.sweep_multipliers(random_analysis, grid).collect()
    assert sorted(row[:2] for row in sweep_rows) == grid.settings
    for row in sweep_rows:
        outcomes, total_return = [], 0.0
        for entry, future_bars in iter_trade_entries(histories):
            _, outcome, exit_price = simulate_trade_exit(
                entry, future_bars, row.target_tenths / 10, row.stop_tenths / 10
            )
            outcomes.append(outcome)
            total_return += (
                exit_price / entry["close"] - 1
                if exit_price is not None and entry["close"]
                else 0
            )
        assert row[2:5] == tuple(map(outcomes.count, (1, -1, 0)))
        assert row.total_return == approx(total_return)
