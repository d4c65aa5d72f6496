"""Tests for resampling, overviews, recent signals and requests against hand-computed results."""

import datetime as dt

import pytest
from pytest import approx

from barlab import schemas
from barlab.operators import requests, resample, selection, summary
from barlab.operators.analysis import analyze
from barlab.sources.scratch import checkpoint
from barlab.sources.tables import scan_input
from tests.builders import make_bars_df, day, make_df, values


def make_analysis_df(spark, closes_by_day, signal="Buy"):
    rows = [
        {"symbol": "A", "date": day(offset), "close": close, "signal": signal}
        for offset, close in closes_by_day.items()
    ]
    return make_df(spark, rows, schemas.ANALYSIS)


@pytest.fixture
def gappy(spark):
    """Analysis rows with date gaps: Monday, Tuesday, next Monday (null close), and nine days later."""
    return make_analysis_df(spark, {0: 10.0, 1: 11.0, 7: None, 16: 22.0})


def collect_history_rows(history_df):
    return [
        tuple(row) for row in history_df.select("date", "close", "pct_return").collect()
    ]


def test_weekly_resampling_ends_on_monday_and_includes_empty_weeks(gappy):
    assert collect_history_rows(
        resample.get_symbol_history(gappy, "A", timeframe="weekly")
    ) == [
        (day(21), 22, 1),
        (day(14), None, 0),
        (day(7), 11, approx(0.1)),
        (day(0), 10, 0),
    ]


def test_returns_are_summed_not_compounded(gappy):
    monthly_df = resample.get_symbol_history(gappy, "A", timeframe="monthly")
    assert collect_history_rows(monthly_df) == [(day(30), 22, approx(1.1))]
    assert summary.compute_cumulative_return(gappy).first()[1] == approx(110)


def test_date_filter_preserves_returns_computed_from_full_history(gappy):
    assert collect_history_rows(
        resample.get_symbol_history(gappy, "A", start=day(16))
    ) == [(day(16), 22, 1)]
    assert collect_history_rows(resample.get_symbol_history(gappy, "a")) == []


def test_empty_months_use_correct_month_end_date(spark):
    february_and_may_df = make_analysis_df(spark, {40: 1.0, 130: 1.0})
    monthly_df = resample.get_symbol_history(
        february_and_may_df, "A", timeframe="monthly"
    )
    assert [date.day for date in values(monthly_df, "date")] == [29, 31, 30, 31]


def test_unknown_timeframe_raises_value_error(gappy):
    with pytest.raises(ValueError):
        resample.get_symbol_history(gappy, "A", timeframe="yearly")


@pytest.mark.parametrize(("hour", "dates"), [(0, [0, 1, 99]), (9, [1, 99])])
def test_lookback_cutoff_respects_time_of_day(spark, hour, dates):
    buys_df = make_analysis_df(spark, dict.fromkeys([-1, 0, 1, 99], 1.0))
    recent_df = selection.get_recent_buys(buys_df, dt.datetime(2024, 1, 16, hour))
    assert values(recent_df, "date") == [day(offset) for offset in dates]


def test_overview_breaks_ties_by_symbol_and_skips_single_bar_volatility(spark):
    closes = {"C": [4.0, 6.0, 3.0], "B": [8.0, 4.0, 6.0 + 1e-9], "D": [1.0]}
    analysis_df = checkpoint(analyze(make_bars_df(spark, closes)))
    metrics = summary.overview(analysis_df).first()
    assert (metrics.total_records, metrics.best_symbol, metrics.worst_symbol) == (
        7,
        "B",
        "B",
    )
    assert metrics.avg_volatility_pct == approx(100 * 0.5**0.5)
    assert (metrics.most_buys_symbol, metrics.most_buys) == (None, None)
    assert summary.find_symbol_with_most_buys(analysis_df).isEmpty()


def test_sorting(spark):
    bars_df = make_bars_df(spark, {"b": [1.0, 2.0], "C": [3.0, 4.0]})
    assert [row.close for row in selection.sort_bars(bars_df).collect()] == [3, 4, 1, 2]
    assert [row.close for row in selection.sort_by_date(bars_df).collect()] == [
        4,
        2,
        3,
        1,
    ]
    assert [row.close for row in selection.sort_by_date(bars_df, True).collect()] == [
        3,
        1,
        4,
        2,
    ]
