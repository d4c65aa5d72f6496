"""Test market, signal and trade studies against hand-computed results for synthetic prices."""

import datetime as dt

from pytest import approx

from barlab import schemas
from barlab.operators import (
    ingest,
    listings,
    market,
    quality,
    risk,
    signal_studies,
    trade_studies,
)
from barlab.operators.resample import build_period_candles
from barlab.operators.selection import unpivot_price_lines
from barlab.operators.summary import symbol_screener, watchlist_overview
from barlab.operators.tuning import (
    best_multipliers,
    sweep_sma_periods,
    run_walk_forward,
)
from barlab.settings import BENCHMARK
from tests.builders import (
    DEFAULT_FETCHED_AT,
    make_bar_rows,
    make_bars_df,
    make_closes_from_returns,
    day,
    make_df,
    make_quote_response,
    make_raw_row,
    response,
    values,
)


def make_analysis_df(spark, symbol="A", start=0, **columns):
    """Build an analysis DataFrame for consecutive days from per-column value lists."""
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    dated_rows = [
        row | {"symbol": symbol, "date": day(n)} for n, row in enumerate(rows, start)
    ]
    return make_df(spark, dated_rows, schemas.ANALYSIS)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def make_three_trade_scenario(spark):
    """Build analysis rows that yield three trades with target multiplier 2 and stop multiplier 1.

    Two trades hit their target on the third bar, and the trade opened on that bar is stopped out.
    """
    return make_analysis_df(
        spark,
        signal=["Buy", "Buy", "Buy", "Sell", "Buy"],
        open=[10.0, 10.0, 12.0, 4.0, 4.0],
        high=[10.0, 11.0, 16.0, 8.0, 4.0],
        low=[10.0, 9.5, 9.5, 4.0, 4.0],
        close=[10.0, 10.0, 16.0, 5.0, 4.0],
        atr=[1.0] * 5,
    )


def test_excursions_can_exceed_exit_levels_and_break_ties_by_earliest_date(spark):
    columns = ["best_return", "best_date", "worst_return", "worst_date"]
    result_df = trade_studies.trade_excursions(make_three_trade_scenario(spark), 2, 1)
    assert values(result_df, *columns, order=["entry_date"]) == [
        (approx(0.6), day(2), approx(-0.05), day(1)),
        (approx(0.6), day(2), approx(-0.05), day(2)),
        (-0.5, day(3), -0.75, day(3)),
    ]


def test_fill_is_gapped_only_when_open_is_beyond_exit_level(spark):
    result_df = trade_studies.gap_aware_fills(make_three_trade_scenario(spark), 2, 1)
    fills = values(
        result_df, "gapped", "fill_price", "fill_return", order=["entry_date"]
    )
    assert fills == [(False, 12, 0.2), (False, 12, 0.2), (True, 4, -0.75)]


def test_single_position_can_reopen_on_exit_bar(spark):
    result_df = trade_studies.simulate_single_position_trades(
        make_three_trade_scenario(spark), 2, 1
    )
    executed_trades = values(result_df, "entry_date", "equity", order=["trade_number"])
    assert executed_trades == [(day(0), approx(1.2)), (day(2), approx(1.2 * 15 / 16))]


def test_position_is_held_from_first_buy_to_next_sell(spark):
    assert collect_sorted_rows(
        trade_studies.buy_to_sell_trades(make_three_trade_scenario(spark))
    ) == [
        ("A", day(0), 10, day(3), 5, 3, -0.5),
        ("A", day(4), 4, None, None, 1, None),
    ]


def test_max_drawdown_spans_last_peak_to_first_trough(spark):
    bars_df = make_bars_df(
        spark, {"A": [8.0, 8.0, 4.0, 4.0, 8.0, 6.0], "UP": [1.0, 2.0]}
    )
    assert collect_sorted_rows(risk.max_drawdown(bars_df)) == [
        ("A", -0.5, day(1), day(2), day(4)),
        ("UP", 0, None, None, None),
    ]


def test_yearly_performance_starts_from_prior_year_close(spark):
    bars_df = make_bars_df(
        spark, {"A": [4.0, 8.0, 2.0], BENCHMARK: [4.0, 5.0]}, start=-2
    )
    assert collect_sorted_rows(
        risk.compute_yearly_performance(bars_df).filter("symbol = 'A'")
    ) == [
        ("A", 2023, 2, 4, 8, 100, 25),
        ("A", 2024, 1, 8, 2, -75, None),
    ]


def test_beta_is_regression_slope_on_benchmark_and_requires_sixty_days(spark):
    benchmark_returns = [0.01, -0.02, 0.03] * 20
    stock_returns = [2 * daily_return + 0.001 for daily_return in benchmark_returns]
    returns = {
        BENCHMARK: benchmark_returns,
        "A": stock_returns,
        "SHORT": stock_returns[:59],
    }
    bars_df = make_bars_df(
        spark,
        {
            symbol: make_closes_from_returns(series)
            for symbol, series in returns.items()
        },
    )
    regressions = values(
        risk.benchmark_beta(bars_df),
        "n",
        "beta",
        "alpha",
        "correlation",
        order=["symbol"],
    )
    assert regressions == [approx((60, 2, 0.001, 1)), approx((60, 1, 0, 1))]


def test_breadth_excludes_zero_and_null_returns_from_advancers_and_decliners(spark):
    symbol_a_df = make_analysis_df(
        spark, signal=["Buy", "Hold"], daily_return=[0.5, None]
    )
    symbol_b_df = make_analysis_df(
        spark, "B", signal=["Sell", "Hold"], daily_return=[0.0, -0.25]
    )
    assert collect_sorted_rows(
        market.compute_market_breadth(symbol_a_df.union(symbol_b_df))
    ) == [
        (day(0), 2, 1, 1, 0, 1, 0, 0.25, 1),
        (day(1), 2, 0, 0, 2, 0, 1, -0.25, 0),
    ]


def test_monthly_leaders_break_ties_by_symbol(spark):
    bars_df = make_bars_df(
        spark, {"B": [1.0, 2.0], "A": [2.0, 4.0], "C": [2.0, 1.0], "NEW": [1.0]}
    )
    assert collect_sorted_rows(market.monthly_leaders(bars_df, count=1)) == [
        (day(30), "best", 1, "A", 100),
        (day(30), "worst", 1, "C", -50),
    ]


def test_stitching_prefers_most_recent_symbol_on_overlapping_dates(spark):
    bars_df = make_bars_df(spark, {"OLD": [1.0, 2.0], "MID": [None]})
    renames = [{"symbol": "OLD", "successor_symbol": "MID"}]
    renames += [{"symbol": "MID", "successor_symbol": "NEW"}]
    stitched_df = listings.stitch_renamed_symbols(
        bars_df, make_df(spark, renames, schemas.TICKERS)
    )
    assert collect_sorted_rows(stitched_df) == [
        ("NEW", day(0), "MID", 1, None, 100),
        ("NEW", day(1), "OLD", 2, 2, 100),
    ]


def test_equal_smas_do_not_count_as_crossover(spark):
    short_sma = [2.0, 1.0, 2.0, 0.0, None, 2.0]
    analysis_df = make_analysis_df(
        spark, sma_21=short_sma, sma_80=[1.0] * 6, close=[7.0] * 6
    )
    assert collect_sorted_rows(signal_studies.sma_crossovers(analysis_df)) == [
        ("A", day(3), "down", 7, day(5), 2),
        ("A", day(5), "up", 7, None, 1),
    ]


def test_transition_probabilities_are_normalized_by_source_signal(spark):
    assert collect_sorted_rows(
        signal_studies.signal_transitions(make_three_trade_scenario(spark))
    ) == [
        ("A", "Buy", "Buy", 2, approx(2 / 3)),
        ("A", "Buy", "Sell", 1, approx(1 / 3)),
        ("A", "Sell", "Buy", 1, 1),
    ]


def test_weekly_candles_end_on_monday_and_ignore_null_prices(spark):
    assert collect_sorted_rows(
        build_period_candles(make_bars_df(spark, {"A": [5.0, None, 7.0, 3.0, None]}))
    ) == [
        ("A", "monthly", day(30), 5, 8, 2, 3, 500, 5),
        ("A", "weekly", day(0), 5, 6, 4, 5, 100, 1),
        ("A", "weekly", day(7), 7, 8, 2, 3, 400, 4),
    ]


def test_unpivot_price_lines_keeps_null_smas(spark):
    lines_df = unpivot_price_lines(make_analysis_df(spark, close=[3.0], sma_21=[2.0]))
    assert [row[2:] for row in collect_sorted_rows(lines_df)] == [
        ("close", 3),
        ("sma_21", 2),
        ("sma_80", None),
    ]


def test_fetch_run_report_distinguishes_recovered_failed_and_empty_symbols(spark):
    retry = make_quote_response("A", {0: 1}, 2) | {"attempt": 2}
    rows = [
        response("A", None, 1),
        retry,
        retry,
        response("B", None, 3),
        response("C", "{}", 4),
    ]
    report_df = ingest.build_fetch_run_report(
        make_df(spark, rows, schemas.QUOTE_PAYLOADS)
    )
    assert report_df.first()[1:] == (4, 1, 1, 3, 1, 1, 1)


def test_fetch_counts_include_duplicate_and_invalid_rows(spark):
    rows = [make_raw_row("A", "total", 1)] * 2 + [
        make_raw_row(symbol, day(0), 1) for symbol in "BC"
    ]
    heavy_hitters_df = quality.find_most_fetched_symbols(
        make_df(spark, rows, schemas.RAW_BARS), one_in=2
    )
    assert collect_sorted_rows(heavy_hitters_df) == [("A", 2, 4)]


def test_sector_rollup_counts_distinct_symbols_and_ignores_null_returns(spark):
    rows = [
        ("A", day(-1), 1, 0.5, 2),
        ("A", day(0), -1, -0.25, 4),
        ("a", day(0), 0, None, 3),
    ]
    schema = "symbol string, entry_date date, outcome int, trade_return double, bars_held long"
    tickers_df = make_df(spark, [{"symbol": "A", "sector": "Energy"}], schemas.TICKERS)
    assert collect_sorted_rows(
        trade_studies.compute_sector_rollup(
            spark.createDataFrame(rows, schema), tickers_df
        )
    ) == [
        ("sector", "Energy", 0, 1, 1, 1, 0, 50, 0.125, 3),
        ("sector", "Unknown", 0, 1, 0, 0, 1, 0, None, 3),
        ("sector_year", "Energy", 2023, 1, 1, 0, 0, 100, 0.5, 2),
        ("sector_year", "Energy", 2024, 1, 0, 1, 0, 0, -0.25, 4),
        ("sector_year", "Unknown", 2024, 1, 0, 0, 1, 0, None, 3),
        ("total", "All", 0, 2, 1, 1, 1, 50, 0.125, 3),
    ]


def test_equity_curve_weights_symbols_by_trades_held_after_entry_through_exit(spark):
    bars_df = make_bars_df(
        spark, {"A": [8.0, 4.0, 8.0, 8.0], "B": [2.0, 4.0, None, 1.0]}
    )
    holding_periods = [
        ("A", day(0), day(2)),
        ("A", day(1), day(2)),
        ("B", day(1), day(2)),
    ]
    trades_df = spark.createDataFrame(
        holding_periods, "symbol string, entry_date date, exit_date date"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            trade_studies.compute_equity_curve(bars_df, trades_df)
        )
    ] == [
        (0, 0, 1, 0),
        (1, -0.5, 0.5, -0.5),
        approx((3, 2 / 3, 5 / 6, -1 / 6)),
        approx((0, 0, 5 / 6, -1 / 6)),
    ]


def make_dip_and_rally_scenario(spark, start=0):
    """Build one trade that enters at 10, dips 0.75 ATR, rallies to 3 ATR above entry and ends at 11."""
    prices = {
        "high": [10.0, 10.0, 13.0],
        "low": [10.0, 9.25, 10.0],
        "close": [10.0, 10.0, 11.0],
    }
    return make_analysis_df(
        spark, start=start, signal=["Buy", "Hold", "Hold"], atr=[1.0] * 3, **prices
    )


def test_best_multipliers_selects_tightest_untriggered_stop(spark):
    assert collect_sorted_rows(
        best_multipliers(make_dip_and_rally_scenario(spark))
    ) == [("A", 3, 1, approx(0.3), 1, 0, 0, approx(0.1))]


def test_walk_forward_evaluates_multipliers_only_on_next_calendar_year(spark):
    prices = {"high": [10.0, 12.0], "low": [10.0, 8.5], "close": [10.0, 12.0]}
    deeper_dip_df = make_analysis_df(
        spark, signal=["Buy", "Hold"], atr=[1.0] * 2, **prices
    )
    analysis_df = (
        make_dip_and_rally_scenario(spark, -3)
        .union(deeper_dip_df)
        .union(make_dip_and_rally_scenario(spark, 800))
    )
    assert collect_sorted_rows(run_walk_forward(analysis_df)) == [
        ("A", 2024, 3, 1, approx(0.3), 1, approx(-0.1), approx(0.2))
    ]


def make_single_buy_scenario(spark):
    """Build a history that ends with five uptrend bars, only one of which is a Buy.

    In order: null RSI, close below the moving average, Buy, falling price, and low volume.
    """
    rows = make_bar_rows("A", map(float, [*range(1, 22), 22, 2, 20, 19, 19]))
    volumes = [*[100] * 21, 200, 100, 300, 400, 100]
    return make_df(
        spark,
        (row | {"volume": volume} for row, volume in zip(rows, volumes)),
        schemas.BARS,
    )


def test_buy_filter_funnel_drops_one_bar_per_condition(spark):
    funnel_df = signal_studies.compute_buy_filter_funnel(
        make_single_buy_scenario(spark)
    )
    assert collect_sorted_rows(funnel_df) == [(2024, 26, 5, 4, 3, 2, 1, 1)]


def test_sma_sweep_reports_no_trades_when_both_periods_exceed_history(spark):
    assert collect_sorted_rows(
        sweep_sma_periods(make_single_buy_scenario(spark), (21, 50), (80, 120))
    ) == [
        (21, 80, 1, 0, 0, 0, 1, approx(-0.05)),
        (21, 120, 1, 0, 0, 0, 1, approx(-0.05)),
        (50, 80, 0, 0, 0, 0, 0, None),
        (50, 120, 0, 0, 0, 0, 0, None),
    ]


def test_momentum_requires_close_exactly_six_months_prior_and_breaks_ties_by_symbol(
    spark,
):
    monthly_closes = {
        "A": {1: 10, 7: 20, 8: 30},
        "B": {1: 5, 7: 10, 9: 1},
        "C": {1: 10, 7: 5, 8: 10},
        "D": {2: 1, 7: 9},
    }
    rows = [
        {"symbol": symbol, "date": dt.date(2024, month, 5), "close": close}
        for symbol, closes in monthly_closes.items()
        for month, close in closes.items()
    ]
    july_end = dt.date(2024, 7, 31)
    assert collect_sorted_rows(
        market.compute_momentum_deciles(make_df(spark, rows, schemas.BARS))
    ) == [
        (july_end, 1, 1, -0.5, 1, 1),
        (july_end, 4, 1, 1, 1, 0.5),
        (july_end, 7, 1, 1, 0, None),
    ]


def test_later_split_notices_correct_and_cancel_earlier_ones(spark):
    base_notice = {"symbol": "A", "announced_at": DEFAULT_FETCHED_AT, "old_shares": 1}
    notices = [
        base_notice
        | {"notice_id": notice_id, "ex_date": day(offset), "new_shares": shares}
        for notice_id, (offset, shares) in enumerate(
            [(1, 5), (1, 2), (2, 4), (2, 0), (9, 3)]
        )
    ]
    bars_df = make_bars_df(spark, {"A": [12.0, 12.0, None]})
    adjusted_df = listings.split_adjusted_bars(
        bars_df, make_df(spark, notices * 2, schemas.STOCK_SPLITS)
    )
    assert values(adjusted_df, "factor", "close", "volume") == [
        (6, 2, 600),
        (3, 4, 300),
        (3, None, 300),
    ]


def test_forward_horizon_counts_null_close_bars_and_zero_return_is_neutral(spark):
    analysis_df = make_analysis_df(
        spark, signal=["Buy"] * 3 + ["Hold"] * 2, close=[4.0, 8.0, 4.0, None, 8.0]
    )
    assert collect_sorted_rows(
        signal_studies.compute_signal_forward_returns(analysis_df, (1, 2))
    ) == [
        ("Buy", 1, 2, 0.25, 0.25, 50, 50),
        ("Buy", 2, 2, 0.5, 0.5, 50, 0),
    ]


def test_screener_preserves_nulls_in_latest_bar_and_uses_365_day_lookback(spark):
    year_ago_df = make_analysis_df(
        spark, start=-365, signal=["Buy", "Sell"], high=[99.0, 9.0], low=[1.0, 3.0]
    )
    recent_df = make_analysis_df(
        spark, start=-1, signal=["Hold"] * 2, high=[None, 5.0], close=[4.5, None]
    )
    assert collect_sorted_rows(
        symbol_screener(
            year_ago_df.union(recent_df), make_df(spark, [], schemas.TICKERS)
        )
    ) == [("A", None, day(0), None, "Hold", None, None, 2, day(-365), 9, 3)]


def test_watchlist_deduplicates_members_and_breaks_ties_by_symbol(spark):
    symbol_a_df = make_analysis_df(
        spark, signal=["Buy", "Hold", "Hold"], close=[4.0, 8.0, 4.0]
    )
    symbol_b_df = make_analysis_df(spark, "B", signal=["Hold", "Buy"], close=[2.0, 3.0])
    members = [
        {"watchlist_id": n, "symbol": symbol}
        for n, symbol in zip([1, 1, 1, 1, 2], "BBAXX")
    ]
    assert collect_sorted_rows(
        watchlist_overview(
            symbol_a_df.union(symbol_b_df), make_df(spark, members, schemas.WATCHLISTS)
        )
    ) == [
        (1, 3, 1, 5, "A", 50, "A", 50, approx(75 * 2**0.5), "A", 1),
        (2, 1, 1, 0, *[None] * 7),
    ]


def test_backfills_and_corrections_at_or_after_cutoff_change_only_current_values(spark):
    before_cutoff = DEFAULT_FETCHED_AT - dt.timedelta(hours=1)
    rows = [make_raw_row("A", day(n), 10, 2, before_cutoff) for n in range(22)]
    rows += [make_raw_row("A", day(0), 77, 1, before_cutoff)]
    rows += [
        make_raw_row("A", day(n), close, 3, DEFAULT_FETCHED_AT)
        for n, close in {-1: 50, 21: 5, 22: 5}.items()
    ]
    assert collect_sorted_rows(
        quality.signals_as_of(
            make_df(spark, rows, schemas.RAW_BARS), DEFAULT_FETCHED_AT
        )
    ) == [
        *[("A", day(n), 10, "Hold", 10, "Hold", False) for n in range(20)],
        ("A", day(20), 10, "Hold", 10, "Sell", True),
        ("A", day(21), 10, "Hold", 5, "Sell", True),
    ]


def test_reverted_flag_is_true_for_spike_false_for_level_shift_and_null_for_last_bar(
    spark,
):
    bars_df = make_bars_df(spark, {"A": [10.0, 14.0, 140.0, 14.0, 28.0, 28.0, 7.0]})
    assert values(
        quality.find_unexplained_jumps(bars_df), "date", "ratio", "reverted"
    ) == [
        (day(2), 10, True),
        (day(3), 0.1, False),
        (day(4), 2, False),
        (day(6), 0.25, None),
    ]


def test_coverage_lag_counts_only_sessions_up_to_delisting(spark):
    bars_df = make_bars_df(
        spark, {"A": [1.0] * 5, "GONE": [1.0] * 2, "OLD": [1.0], "a": [1.0] * 2}
    )
    active_tickers = [{"symbol": symbol} for symbol in ("A", "NEW", "OLD")]
    tickers_df = make_df(
        spark,
        [*active_tickers, {"symbol": "GONE", "delisted_on": day(2)}],
        schemas.TICKERS,
    )
    sessions_df = make_df(
        spark, ({"session_date": day(n)} for n in (0, 1, 3, 4, 5)), schemas.TRADING_DAYS
    )
    assert collect_sorted_rows(
        quality.compute_universe_coverage(bars_df, tickers_df, sessions_df).drop(
            "due_date"
        )
    ) == [
        ("A", "current", 5, day(4), 0),
        ("GONE", "current", 2, day(1), 0),
        ("NEW", "no_bars", 0, None, None),
        ("OLD", "stale", 1, day(0), 3),
        ("a", "unlisted", 2, day(1), 2),
    ]


def test_fetch_attempt_counts_once_in_each_of_four_half_open_sliding_windows(spark):
    slide_interval = dt.timedelta(minutes=15)
    retry = response("B", None, 2, DEFAULT_FETCHED_AT + slide_interval, attempt=2)
    payloads_df = make_df(
        spark, [make_quote_response("A", {0: 1}), retry, retry], schemas.QUOTE_PAYLOADS
    )
    health_df = ingest.compute_fetch_health(ingest.deduplicate_attempts(payloads_df))
    assert collect_sorted_rows(health_df.drop("window_end")) == [
        (DEFAULT_FETCHED_AT - 3 * slide_interval, 1, 0, 1, 0, 0, 0),
        *[
            (DEFAULT_FETCHED_AT - n * slide_interval, 2, 1, 1, 1, 0, 50)
            for n in (2, 1, 0)
        ],
        (DEFAULT_FETCHED_AT + slide_interval, 1, 1, 0, 1, 0, 100),
    ]
