"""Test request handling against hand-computed results for a short synthetic price history."""

import pytest
from pytest import approx

from barlab import schemas
from barlab.jobs.serve import serve_requests
from barlab.operators import requests
from barlab.plans.backtests.queries import requested_ledgers
from barlab.sources.tables import write_analysis
from tests.builders import DEFAULT_FETCHED_AT, day, make_df, values, write

# (day offset, close, signal). Day 0 is a Monday, and the week ending on day 14 has no bars.
HISTORY = [
    (0, 10.0, "Buy"),
    (1, 11.0, "Buy"),
    (2, None, "Hold"),
    (7, 22.0, "Buy"),
    (15, 11.0, "Sell"),
    (16, 5.5, "Sell"),
]


def make_request(request_id, start=None, end=None, symbol="A", **settings):
    start, end = (None if offset is None else day(offset) for offset in (start, end))
    base_fields = {
        "request_id": request_id,
        "symbol": symbol,
        "requested_at": DEFAULT_FETCHED_AT,
    }
    return base_fields | {"start_date": start, "end_date": end} | settings


HISTORY_REQUESTS = [
    *[make_request(1, 1, 7)] * 2,
    make_request(2, 1, 15, timeframe="weekly"),
    make_request(3, 7, 1),
    make_request(4, timeframe="Weekly"),
    make_request(5, symbol="a", timeframe="yearly"),
]
BACKTEST_REQUESTS = [
    make_request(1, target_mult=2.0, stop_mult=1.0),
    make_request(2, target_mult=2.0, stop_mult=1.0),
    make_request(3, 1, 7),
    make_request(4, 3, 6),
    make_request(5, stop_mult=0.4),
]


@pytest.fixture(scope="module")
def analysis(spark):
    rows = [
        {
            "symbol": "A",
            "date": day(offset),
            "signal": signal,
            "atr": 1.0,
            "sma_21": offset / 2,
        }
        | dict.fromkeys(["high", "low", "close"], close)
        for offset, close, signal in HISTORY
    ]
    return make_df(spark, rows, schemas.ANALYSIS)


@pytest.fixture
def histories(spark):
    return make_df(spark, HISTORY_REQUESTS, schemas.HISTORY_REQUESTS)


@pytest.fixture
def backtests(spark):
    return make_df(spark, BACKTEST_REQUESTS, schemas.BACKTEST_REQUESTS)


def test_daily_range_is_inclusive_and_first_return_uses_prior_close(
    analysis, histories
):
    daily_df = requests.daily_history(analysis, histories)
    assert values(daily_df, "request_id", "position", "date", "pct_return") == [
        (1, 3, day(1), approx(0.1)),
        (1, 2, day(2), 0),
        (1, 1, day(7), 1),
    ]


def test_weekly_resampling_filters_to_range_and_keeps_empty_weeks(analysis, histories):
    weekly_df = requests.resample_requested_history(analysis, histories)
    assert values(weekly_df, "position", "date", "close", "pct_return", "signal") == [
        (3, day(7), 22, approx(1.1), "Buy"),
        (2, day(14), None, 0, None),
        (1, day(21), 11, -0.5, "Sell"),
    ]


def test_price_lines_use_requested_timeframe(analysis, histories):
    lines_df = requests.get_requested_price_lines(analysis, histories).filter(
        "indicator = 'sma_21'"
    )
    assert values(lines_df, "timeframe", "price", order=["request_id", "date"]) == [
        *[("daily", 0.5), ("daily", 1), ("daily", 3.5)],
        *[("weekly", 3.5), ("weekly", None), ("weekly", 7.5)],
    ]


def test_signal_shares_count_only_bars_in_range(analysis, backtests):
    shares_df = requests.compute_requested_signal_shares(analysis, backtests).filter(
        "request_id in (3, 4)"
    )
    assert values(shares_df, "signal", "n", "share_pct", order=["signal"]) == [
        ("Buy", 2, approx(200 / 3)),
        ("Hold", 1, approx(100 / 3)),
    ]


def test_each_backtest_uses_its_own_range_and_multipliers(analysis, backtests):
    result_df = requests.run_requested_backtests(analysis, backtests)
    columns = [
        "request_id",
        "bars",
        "win_trades",
        "loss_trades",
        "open_trades",
        "total_return",
    ]
    assert values(result_df, *columns, order=["request_id"]) == [
        (1, 6, 1, 1, 4, approx(2 / 11 - 1 / 22)),
        (2, 6, 1, 1, 4, approx(2 / 11 - 1 / 22)),
        (3, 3, 1, 0, 2, approx(10 / 11)),
        (4, 0, 0, 0, 0, 0),
    ]


def test_ledger_truncates_runs_and_trades_at_range_boundaries(analysis, backtests):
    ledger_df = requests.build_requested_ledgers(analysis, backtests).filter(
        "request_id > 2"
    )
    assert values(
        ledger_df, "run_id", "buy_price", "entry_price", "outcome", "trade_return"
    ) == [
        (1, 11, 11, 0, 0),
        (2, None, 0, 0, 0),
        (3, 22, 0, 1, approx(10 / 11)),
    ]


def test_serve_requests_reports_status_per_request_and_is_idempotent(
    spark, analysis, tmp_path
):
    write_analysis(analysis, str(tmp_path / "analysis"))
    paths = [
        str(tmp_path / "analysis"),
        write(
            tmp_path / "histories.parquet", HISTORY_REQUESTS, schemas.HISTORY_REQUESTS
        ),
        write(
            tmp_path / "backtests.parquet",
            BACKTEST_REQUESTS[1:],
            schemas.BACKTEST_REQUESTS,
        ),
        str(tmp_path / "out"),
    ]
    serve_requests(spark, *paths)
    report_df = serve_requests(spark, *paths)
    columns = ["status", "end_date", "bars", "buy_pct", "answer_rows"]
    assert values(report_df, *columns, order=["page", "request_id"]) == [
        ("ok", day(16), 6, 50, 1),
        ("ok", day(7), 3, approx(200 / 3), 1),
        ("no_bars", day(6), 0, None, 0),
        ("bad_setting", day(16), 6, 50, 0),
        ("ok", day(7), 3, approx(200 / 3), 3),
        ("ok", day(15), 4, 50, 3),
        ("no_bars", day(1), 0, None, 0),
        ("bad_setting", day(16), 6, 50, 0),
        ("unknown_symbol", None, 0, None, 0),
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "daily")).count() == 3
