"""Tests for physical plans: scan pruning, predicate pushdown, shuffle counts and avoided operators."""

import datetime as dt
import re

import pytest

from barlab.operators.analysis import analyze
from barlab.operators.backtest import backtest
from barlab.operators.selection import filter_symbol, latest_buys
from barlab.plans.catalog import get_all_queries
from barlab.plans.inputs import build_analysis
from barlab.sources.tables import scan_analysis, scan_bars

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_analysis_uses_one_shuffle_one_sort_and_three_windows(spark, tmp_path, plan_of):
    plan = plan_of(analyze(scan_bars(spark, str(tmp_path))))
    assert (count_shuffles(plan), plan.count("- Sort ["), plan.count("- Window [")) == (
        1,
        1,
        3,
    )


def test_backtest_pushes_down_date_filter_with_one_shuffle_and_no_join(
    spark, tmp_path, plan_of
):
    plan = plan_of(
        backtest(scan_analysis(spark, str(tmp_path)), start=dt.date(2024, 1, 1))
    )
    assert count_shuffles(plan) == 1
    assert "Join" not in plan and "sma_21" not in plan
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan


def test_latest_buys_pushes_down_filters_and_avoids_shuffle(spark, tmp_path, plan_of):
    plan = plan_of(
        latest_buys(scan_analysis(spark, str(tmp_path)), dt.datetime(2024, 12, 31, 18))
    )
    assert (
        "EqualTo(signal,Buy)" in plan and "GreaterThanOrEqual(date,2024-12-17)" in plan
    )
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_latest_buys_prunes_year_partitions(spark, markets, plan_of):
    plan = plan_of(QUERIES["latest_buys"](spark, markets["odd"]))
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2024", plan)


@pytest.mark.parametrize(
    ("name", "most"),
    [("distinct_symbols", 1), ("date_bounds", 1), ("symbol_catalog", 2)],
)
def test_key_only_queries_skip_latest_record_deduplication(
    spark, markets, plan_of, name, most
):
    plan = plan_of(QUERIES[name](spark, markets["odd"]))
    assert count_shuffles(plan) == most and "Sort" not in plan


def test_requests_are_not_rescanned_after_materialization(spark, markets, plan_of):
    assert "requests.parquet" not in plan_of(
        QUERIES["daily_history"](spark, markets["odd"])
    )


def test_symbol_filter_is_pushed_down_to_raw_scan(spark, markets, plan_of):
    assert "EqualTo(symbol,A)" in plan_of(
        filter_symbol(build_analysis(spark, markets["odd"]), "A")
    )


def test_partial_deduplication_runs_before_first_shuffle(spark, markets, plan_of):
    before_shuffle = plan_of(QUERIES["filled_returns"](spark, markets["odd"])).split(
        "Exchange"
    )[-1]
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert "close_text" in before_shuffle and "open_text" not in before_shuffle


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_beta",
        "return_quantiles",
        "risk_parity_weights",
        "sector_backtest_rollup",
        "signal_share",
        "signals_as_of",
        "split_adjusted_bars",
        "stitch_renamed_symbols",
        "symbol_screener",
        "watchlist_overview",
    ],
)
def test_symbol_joins_are_not_pushed_below_deduplication(spark, markets, plan_of, name):
    plan = plan_of(QUERIES[name](spark, markets["odd"]))
    fragments_above_scans = re.split(r"FileScan parquet \[fetch_id", plan)[:-1]
    assert fragments_above_scans and not re.search("Cartesian|NestedLoop", plan)
    for fragment in fragments_above_scans:
        assert re.match(
            r"hashpartitioning\(symbol#\d+, date_text", fragment.split("Exchange ")[-1]
        )


def test_payload_is_validated_once_and_parsed_once(spark, markets, plan_of):
    plan = plan_of(QUERIES["rename_quote_fields"](spark, markets["odd"]))
    (from_json_line,) = (line for line in plan.splitlines() if "from_json" in line)
    assert from_json_line.count("from_json(ArrayType") == 1
    assert from_json_line.count("columnNameOfCorruptRecord") == 1


@pytest.mark.parametrize(
    "name",
    [
        "backtest_every_trade",
        "backtest_ledger",
        "backtest_with_costs",
        "backtest_trades",
        "buy_to_sell_trades",
        "gap_aware_fills",
        "resample_all_symbols",
        "return_autoregression",
        "rolling_volatility",
        "signal_runs",
        "signal_transitions",
        "single_position_backtest",
        "sma_crossovers",
        "symbol_performance",
        "trade_excursions",
        "trailing_stop_trades",
    ],
)
def test_per_symbol_queries_reuse_partitioning_without_joins_or_python_udfs(
    spark, markets, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, markets["odd"]))
    assert count_shuffles(plan) == len(["by symbol and date", "by symbol"])
    assert not re.search("Join|Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("name", ["best_multipliers", "walk_forward_backtest"])
def test_grid_search_evaluates_udf_once_and_adds_no_shuffle(
    spark, markets, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, markets["odd"]))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("play("),
        count_shuffles(plan),
    ) == (1, 1, 2)


def test_as_of_and_current_signals_share_one_scan_without_join(spark, markets, plan_of):
    plan = plan_of(QUERIES["signals_as_of"](spark, markets["odd"]))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (
        1,
        2,
    ) and "Join" not in plan


def test_monthly_leaders_applies_partial_top_n_before_shuffle(spark, markets, plan_of):
    plan = plan_of(QUERIES["monthly_leaders"](spark, markets["odd"]))
    assert re.search(r"WindowGroupLimit \[month_end.*Partial", plan)
