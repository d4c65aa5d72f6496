"""Tests for indicators and signals: hand-computed cases and invariants of the full analysis."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, isnotnull, lit
from pytest import approx

from barlab import schemas
from barlab.operators import analysis, indicators, signal_studies
from barlab.plans.inputs import load_bars
from barlab.settings import StrategyConfig
from barlab.sources.scratch import checkpoint
from tests.builders import make_bar_rows, make_bars_df, day, make_df, values
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd_bars(spark, markets):
    return checkpoint(load_bars(spark, markets["odd"]))


def make_signals_df(spark, signals):
    rows = [
        {
            "symbol": "A",
            "date": day(n),
            "close": n + 1.0,
            "daily_return": 0.5,
            "signal": signal,
        }
        for n, signal in enumerate(signals)
    ]
    return make_df(spark, rows, schemas.ANALYSIS)


def test_initial_rows_average_over_partial_windows(spark):
    prices = [(11, 9, 10), (13, 10.5, 11), (10, 8.5, 9)]
    rows = [
        {"symbol": "A", "date": day(n), "high": high, "low": low, "close": close}
        for n, (high, low, close) in enumerate(prices)
    ]
    analysis_df = analysis.analyze(make_df(spark, rows, schemas.BARS))
    assert analysis_df.columns == schemas.ANALYSIS.names
    columns = (
        "sma_21",
        "sma_80",
        "daily_return",
        "atr",
        "rsi",
        "target",
        "stop_loss",
        "signal",
    )
    assert values(analysis_df, *columns) == [
        (10, 10, None, 2, None, 14, 7, "Hold"),
        (10.5, 10.5, approx(0.1), 2.5, None, 16, 7.25, "Hold"),
        (10, 10, approx(-2 / 11), 2.5, approx(100 / 3), 14, 5.25, "Hold"),
    ]


@pytest.mark.parametrize(
    ("changed", "signal"),
    [
        ({}, "Buy"),
        ({"rsi": 70.0}, "Hold"),
        ({"rsi": None}, "Hold"),
        ({"volume_above": False}, "Hold"),
        ({"close_rising": None}, "Hold"),
        ({"close": 11 + 1e-10}, "Hold"),
        ({"sma_80": 11 - 1e-10}, "Hold"),
        ({"sma_80": 11 + 1e-10}, "Hold"),
        ({"sma_80": 11.01}, "Sell"),
    ],
)
def test_buy_signal_requires_all_five_conditions(spark, changed, signal):
    bar = {"close": 12.0, "sma_21": 11.0, "sma_80": 10.0, "rsi": 60.0}
    bar |= {"volume_above": True, "close_rising": True} | changed
    bar_df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in bar.items())
    )
    assert analysis.classify_signal(bar_df).first()["signal"] == signal


def test_constant_price_has_no_trend_or_volatility(spark):
    constant_df = make_bars_df(spark, {"A": [0.1] * 200, "B": [1234.57] * 200})
    assert set(values(analysis.analyze(constant_df), "signal", "rsi")) == {
        ("Hold", None)
    }
    assert set(values(indicators.rolling_volatility(constant_df), "volatility_80")) == {
        None,
        0.0,
    }


@pytest.mark.parametrize("periods", [(1, 10), (7, 33), (21, 80)])
def test_chunked_windows_match_naive_rolling_windows(spark, periods):
    rng = np.random.default_rng(1)
    closes = pd.Series(rng.uniform(1, 9, 200)).mask(rng.random(200) < 0.2)
    closes[40:65], closes[100] = np.nan, 1e18
    bars_df = make_bars_df(spark, {"A": closes.replace({np.nan: None}).tolist()})
    result = indicators.rolling_volatility(indicators.sma(bars_df, periods), periods)
    result = result.orderBy("date").toArrow()
    returns = closes.ffill().pct_change()
    for n in periods:
        windows = [slice(max(0, end - n), end) for end in range(1, len(closes) + 1)]
        np.testing.assert_allclose(
            result[f"sma_{n}"], [closes[window].mean() for window in windows]
        )
        expected_volatility = [100 * returns[window].std() for window in windows]
        np.testing.assert_allclose(result[f"volatility_{n}"], expected_volatility)


def test_pct_return_forward_fills_missing_closes(spark):
    bars_df = make_bars_df(spark, {"A": [None, 10.0, 11.0, None, 22.0, 0.0, 5.0]})
    returns_df = indicators.pct_return(indicators.daily_return(bars_df))
    assert values(returns_df, "pct_return") == [None, None, approx(0.1), 0, 1, -1, None]
    assert values(returns_df, "daily_return") == [
        None,
        None,
        approx(0.1),
        None,
        None,
        -1,
        None,
    ]


def test_setup_return_requires_sell_immediately_after_buy(spark):
    result_df = analysis.setup_return(
        make_signals_df(spark, ["Buy", "Hold", "Sell", "Buy", "Sell", "Sell"])
    )
    assert values(result_df, "setup_return") == [None, None, None, None, 0.5, None]


def test_signal_runs_use_first_buy_and_last_sell_price(spark):
    runs_df = signal_studies.signal_runs(
        make_signals_df(spark, ["Buy", "Buy", "Hold", "Sell", "Sell"])
    )
    assert values(
        signal_studies.add_run_prices(runs_df), "run_id", "buy_price", "sell_price"
    ) == [
        (1, 1, None),
        (1, 1, None),
        (2, None, None),
        (3, None, 5),
        (3, None, 5),
    ]


def test_analysis_is_independent_of_future_bars_and_other_symbols(odd_bars):
    predicate = (col("date") < "2024-01-01") & (col("symbol") < "D")
    reordered_df = (
        odd_bars.where(predicate).repartition(5).sortWithinPartitions(desc("close"))
    )
    assert_same_rows(
        analysis.analyze(reordered_df), analysis.analyze(odd_bars).where(predicate)
    )


def test_incremental_recompute_exactly_matches_full_analysis(odd_bars):
    full_df = checkpoint(analysis.analyze(odd_bars))
    changed_df = full_df.where(isnotnull("setup_return") | (col("date") > "2024-10-01"))
    recomputed_df = analysis.recompute_analysis(odd_bars, changed_df).drop(
        "renewed_from"
    )
    assert changed_df.exceptAll(recomputed_df).isEmpty()
    assert recomputed_df.exceptAll(full_df).isEmpty()
    assert recomputed_df.count() < full_df.count()


def test_recompute_lookback_includes_only_required_years(spark):
    dense_rows = make_bar_rows("DENSE", [1.0] * 1200, start=-1100)
    sparse_rows = [row | {"symbol": "SPARSE"} for row in dense_rows[::7]]
    stored_df = make_df(
        spark,
        [*dense_rows, *sparse_rows, *make_bar_rows("UNTOUCHED", [1.0])],
        schemas.BARS,
    )
    changed_df = make_bars_df(spark, {"DENSE": [2.0], "SPARSE": [2.0]})
    assert sorted(
        analysis.find_years_to_recompute(stored_df, changed_df).collect()
    ) == [
        *(("DENSE", year) for year in (2023, 2024)),
        *(("SPARSE", year) for year in (2022, 2023, 2024)),
    ]


def test_custom_periods_determine_column_names(spark):
    config = StrategyConfig(short_period=2, long_period=3)
    analysis_df = analysis.analyze(make_bars_df(spark, {"A": [9.0, 6.0, 3.0]}), config)
    assert values(analysis_df, "sma_2", "sma_3", "signal")[-1] == (4.5, 6, "Sell")


@pytest.mark.parametrize("fields", [{"short_period": 80}, {"atr_period": 0}])
def test_rejects_invalid_strategy_config(fields):
    with pytest.raises(ValueError):
        StrategyConfig(**fields)
