"""Scalability tests for shuffle volume, write plans and per-task memory usage."""

import datetime as dt
import itertools
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, date_add, lit, nullif, sqrt, when

from barlab import schemas
from barlab.jobs import merge, nightly
from barlab.models import risk_parity
from barlab.operators import correlation, signal_studies
from barlab.operators.backtest import backtest, collapse_exits
from barlab.plans.catalog import get_all_queries
from barlab.scaling.tasks import repartition_if_oversized
from barlab.sources.files import Folder
from barlab.sources.tables import get_input_path, scan_input
from barlab.sources.upserts import BUCKETS_SETTING, KeyedTable, TableLayout
from tests.builders import (
    DEFAULT_FETCHED_AT,
    day,
    make_df,
    make_quote_response,
    make_raw_row,
    values,
    write,
)
from tests.compare import assert_same_rows, run_reference_sql

QUERIES = get_all_queries()
LAYOUT = TableLayout(schemas.BARS, schemas.BAR_KEY)


@pytest.fixture
def market(tmp_path):
    """Six symbols with 100 bars each, and a response that corrects one bar and adds another."""
    rows_by_table = {
        "raw_bars": [
            make_raw_row(symbol, day(n), 100 + n % 7)
            for symbol in "ABCDEF"
            for n in range(100)
        ],
        "quote_payloads": [
            make_quote_response(
                "A", {98: 1, 100: 2}, 2, DEFAULT_FETCHED_AT + dt.timedelta(days=1)
            )
        ],
        "history_requests": [{"request_id": 1, "symbol": "A", "start_date": day(99)}],
    }
    for name, schema in schemas.INPUT_SCHEMAS.items():
        write(
            get_input_path(str(tmp_path / "market"), name),
            rows_by_table.get(name, []),
            schema,
        )
    return str(tmp_path / "market")


@pytest.fixture
def written(monkeypatch, capsys, setting):
    """Capture Parquet write plans and return a function that filters them by output path regex."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        writer._df.explain()
        plans.append((path, capsys.readouterr().out))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda pattern: [plan for path, plan in plans if re.search(pattern, path)]


def make_long_history_bars(spark, close):
    """Build 300 bars for each of 40 symbols, all in the same year and at a constant price."""
    return spark.range(12_000).select(
        concat(lit("S"), (col("id") % 40).cast("string")).alias("symbol"),
        date_add(lit(day(0)), (col("id") / 40).cast("int")).alias("date"),
        *(lit(close).alias(name) for name in schemas.PRICES),
        col("id").alias("volume"),
    )


def test_analysis_write_and_journal_apply_add_no_extra_shuffle(spark, market, written):
    assert values(QUERIES["incremental_analysis"](spark, market), "close") == [
        1,
        101,
        2,
    ]
    initial_plan, _, overwrite_plan = written("/analysis-")
    assert [plan.count("- Exchange ") for plan in (initial_plan, overwrite_plan)] == [
        1,
        0,
    ]


def test_upsert_preserves_rows_around_and_between_updated_keys(
    spark, tmp_path, written, setting
):
    setting(BUCKETS_SETTING, "2")
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    table.upsert(make_long_history_bars(spark, 1.0))
    updates_df = make_long_history_bars(spark, 2.0).where(
        "volume > 11000 OR volume IN (3, 4003)"
    )
    table.upsert(
        updates_df, withdrawn=make_long_history_bars(spark, 0.0).where("volume = 7")
    )
    assert values(table.read(), "volume", "close", order=["volume"]) == [
        (n, 2 if n > 11000 or n in (3, 4003) else 1) for n in range(12_000) if n != 7
    ]
    (journal_plan,) = written("_journal")
    assert "- Exchange " not in journal_plan.split("FileScan")[0]


def test_interrupted_file_move_does_not_lose_or_duplicate_rows(
    spark, tmp_path, setting, monkeypatch
):
    def move_then_fail(*args, original_move=Folder.move):
        original_move(*args)
        raise InterruptedError

    setting(BUCKETS_SETTING, "2")
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    table.upsert(make_long_history_bars(spark, 1.0))
    updates_df = (
        make_long_history_bars(spark, 2.0)
        .where("volume >= 9000")
        .repartition(4, "symbol")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_then_fail)
        table.upsert(updates_df, gathered=True)
    reopened_table = KeyedTable(spark, str(tmp_path), LAYOUT)
    assert (
        values(reopened_table.read(), "close", order=["volume"])
        == [1] * 9000 + [2] * 3000
    )


def test_existing_table_preserves_xxhash_bucketing_and_replays_unpartitioned_journal(
    spark, tmp_path
):
    (tmp_path / "_BUCKETS_2").touch()
    make_long_history_bars(spark, 1.0).write.parquet(
        str(tmp_path / "_journal" / "upsert-0")
    )
    (tmp_path / "_journal" / "upsert-0" / "_PENDING").touch()
    KeyedTable(spark, str(tmp_path), LAYOUT).upsert(
        make_long_history_bars(spark, 2.0).where("volume < 40")
    )
    stored_df = spark.read.parquet(str(tmp_path))
    assert values(stored_df, "close", order=["volume"]) == [2] * 40 + [1] * 11_960
    assert stored_df.where("bucket != pmod(xxhash64(symbol), 2)").isEmpty()


def test_first_nightly_run_does_not_shuffle_after_analysis(
    spark, market, tmp_path, written
):
    responses_path, tickers_path, raw_path = (
        get_input_path(market, n) for n in ("quote_payloads", "tickers", "raw_bars")
    )
    nightly.nightly_run(
        spark,
        responses_path,
        tickers_path,
        str(tmp_path / "out"),
        DEFAULT_FETCHED_AT,
        raw_path,
    )
    (plan,) = written("/out/analysis")
    assert "- Exchange " not in plan[: plan.rindex("- Window ")]


@pytest.fixture
def sized_plan(spark, market, capsys, setting):
    """Return a function that explains a query with rowsPerTask set to split 600 bars into 15 tasks."""
    setting("spark.barlab.rowsPerTask", "40")

    def explain(query_name):
        QUERIES[query_name](spark, market).explain()
        return capsys.readouterr().out

    return explain


def get_symbol_partition_counts(plan):
    return {
        int(n)
        for n in re.findall(r"Exchange hashpartitioning\(symbol#\d+, (\d+)\)", plan)
    }


def test_equity_curve_partitions_scale_with_row_count(sized_plan):
    assert get_symbol_partition_counts(sized_plan("strategy_equity_curve")) == {15}


def test_adjustment_and_strategy_vs_holding_partitions_scale_with_row_count(
    sized_plan, written
):
    assert get_symbol_partition_counts(sized_plan("strategy_vs_holding")) == {15}
    assert 15 in get_symbol_partition_counts(*written("/adjusted-"))


def test_backtest_ledger_partitions_scale_with_row_count(sized_plan):
    assert get_symbol_partition_counts(sized_plan("backtest_ledger")) == {15}


def test_serve_requests_routes_bars_to_shards_without_symbol_shuffle(
    spark, market, written
):
    assert values(
        QUERIES["serve_requests"](spark, market), "answer_rows", order=["page"]
    ) == [1]
    daily_plan, resampled_plan = written("/answers-.*/(daily|resampled)")
    assert not get_symbol_partition_counts(
        daily_plan
    ) and not get_symbol_partition_counts(resampled_plan)


def test_first_micro_batch_is_written_without_reshuffling(spark, market, written):
    assert QUERIES["stream_signals"](spark, market).count() == 600
    assert [plan.count("- Exchange ") for plan in written("/(bars|table)-")] == [0, 0]


def test_history_is_written_without_rebalance_despite_symbol_skew(
    spark, market, written
):
    hot_key_rows = [
        make_raw_row("HOT", day(n % 2), n, fetch_id=n) for n in range(40_000)
    ]
    other_rows = [
        make_raw_row("A", day(98), 5),
        make_raw_row("A", day(99), 6),
        make_raw_row("A", day(99), 7, 2),
    ]
    write(
        get_input_path(market, "raw_bars"), hot_key_rows + other_rows, schemas.RAW_BARS
    )
    assert values(QUERIES["upsert_bars"](spark, market), "close", "action") == [
        *[(1, "updated"), (7, "kept"), (2, "inserted")],
        *[(39_998, "kept"), (39_999, "kept")],
    ]
    assert "REBALANCE" not in written("/bars-")[0]


def test_trade_counts_partitions_scale_with_row_count(sized_plan):
    assert get_symbol_partition_counts(sized_plan("trade_counts")) == {15}


def make_yearly_return_vectors(num_symbols):
    returns = np.random.default_rng(1).normal(0, 0.01, (num_symbols, 250))
    symbols = [f"S{n}" for n in range(num_symbols)]
    days = [np.arange(1, 251)] * num_symbols
    return pd.DataFrame({"symbol": symbols, "days": days, "values": list(returns)})


def measure_peak_memory_mb(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_full_tile_correlation_has_low_memory_overhead():
    tile = make_yearly_return_vectors(correlation.SYMBOLS_PER_TILE)
    (overlap_counts, actual), peak_mb = measure_peak_memory_mb(
        correlation._correlate, tile, tile
    )
    expected = np.corrcoef(np.stack(tile["values"]))
    np.fill_diagonal(expected, np.nan)
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert (overlap_counts == 250).all() and peak_mb < 70


def test_trade_payoff_partitions_scale_with_row_count(sized_plan):
    assert get_symbol_partition_counts(sized_plan("trade_payoff")) == {15}


def test_trade_returns_partitions_scale_with_row_count(sized_plan):
    assert get_symbol_partition_counts(sized_plan("trade_returns")) == {15}


def test_signal_runs_partitions_scale_with_row_count(sized_plan):
    assert get_symbol_partition_counts(sized_plan("signal_runs")) == {15}


def test_risk_parity_batch_peak_memory_is_bounded_by_single_watchlist():
    members_pdf = make_yearly_return_vectors(4000).assign(
        watchlist_id=np.arange(4000) // 20
    )
    weights_pdf, peak_mb = measure_peak_memory_mb(
        risk_parity._solve_watchlists, members_pdf
    )
    np.testing.assert_allclose(weights_pdf.groupby("watchlist_id")["weight"].sum(), 1)
    assert peak_mb < 5


@pytest.fixture
def shuffled(setting):
    """Return a function that executes a DataFrame and sums shuffle ``Bytes`` or ``Records`` written."""
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def sum_exchange_metric(node, metric):
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return node_value + sum(
            sum_exchange_metric(children.apply(n), metric)
            for n in range(children.size())
        )

    def measure_shuffle_write(df, unit):
        df.collect()
        return sum_exchange_metric(
            df._jdf.queryExecution().executedPlan(), f"shuffle{unit}Written"
        )

    return measure_shuffle_write


def test_backtest_shuffles_atr_only_for_entry_bars(spark, shuffled):
    def build_backtest(non_entry_atr):
        is_buy = col("volume") < 40
        signal = when(is_buy, "Buy").otherwise("Hold")
        atr = when(is_buy, 0.0).otherwise(non_entry_atr)
        return backtest(
            make_long_history_bars(spark, 1.0).withColumns(
                {"signal": signal, "atr": atr}
            )
        )

    constant_atr_df = build_backtest(lit(0.0))
    varying_atr_df = build_backtest(sqrt("volume"))
    assert shuffled(varying_atr_df, "Bytes") == shuffled(constant_atr_df, "Bytes") > 0
    assert values(varying_atr_df, "win_trades", order=["symbol"]) == [1] * 40


def test_upsert_rechecks_keys_only_where_existing_rows_are_retained(
    spark, tmp_path, written, setting
):
    setting(BUCKETS_SETTING, "2")
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    table.upsert(make_long_history_bars(spark, 1.0))
    table.upsert(make_long_history_bars(spark, 2.0).where("volume NOT IN (4003, 4083)"))
    assert values(table.read(), "close", order=["volume"]) == [
        1 if n in (4003, 4083) else 2 for n in range(12_000)
    ]
    (journal_plan,) = written("_journal")
    assert journal_plan.count("LeftSemi") == len(["stored rows", "replaced keys"])


def test_merge_actions_shuffle_only_bars_from_first_change_onward(
    spark, market, shuffled
):
    num_bars_since_change, num_changes = 3, 2
    assert (
        shuffled(QUERIES["upsert_bars"](spark, market), "Records")
        == num_bars_since_change + num_changes
    )


@pytest.mark.parametrize("broadcast_symbols", [0, 40])
def test_merge_actions_are_correct_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_symbols
):
    monkeypatch.setattr(merge, "BROADCAST_SPANS", broadcast_symbols)
    merged_df = make_long_history_bars(spark, 1.0).withColumn(
        "symbol", nullif("symbol", lit("S0"))
    )
    changes_df = merged_df.where("volume IN (400, 403, 4003)").withColumn(
        "action", lit("updated")
    )
    assert values(
        merge.with_merge_actions(merged_df, changes_df), "action", order=["volume"]
    ) == ["updated" if n in (403, 4003) else "kept" for n in range(12_000)]


@pytest.fixture
def sorts_in_crowded_scan(spark, markets, capsys, setting):
    """Return a function that runs a query with oversized scan partitions.

    It checks the result against the reference SQL and returns whether the scan stage has a sort.
    """
    input_dir = markets["odd"]
    raw_df = scan_input(spark, input_dir, "raw_bars")
    setting(
        "spark.barlab.rowsPerTask",
        str(raw_df.count() // (4 * raw_df.rdd.getNumPartitions())),
    )

    def has_sort_in_scan_stage(query_name):
        result_df = QUERIES[query_name](spark, input_dir)
        result_df.explain()
        _, _, scan_stage = capsys.readouterr().out.split("- Exchange ")
        assert_same_rows(result_df, run_reference_sql(query_name, input_dir))
        return "- Sort " in scan_stage

    return has_sort_in_scan_stage


def test_clean_bars_repartitions_oversized_scan_once_before_sorting(sized_plan):
    after_shuffle, before_shuffle = sized_plan("clean_bars").split("- Exchange ")
    assert re.match(
        r"hashpartitioning\(symbol#\d+, date_text#\d+, 15\)", before_shuffle
    )
    assert (before_shuffle.count("- Sort "), after_shuffle.count("- Sort ")) == (0, 1)


def test_trade_payoff_avoids_per_bar_hash_aggregation(sized_plan):
    plan = sized_plan("trade_payoff")
    assert {
        keys.count("#") for keys in re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    } == {1}
    assert plan.count("- Sort ") == len(["deliveries", "bars", "exits"])


def test_collapse_exits_handles_null_keys_duplicates_and_missing_entry_dates(spark):
    rows = [
        *[(None, day(5), day(1), 1, 0.5), (None, day(5), day(2), 0, None)] * 2,
        *[
            ("A", day(5), None, 1, 0.5),
            ("A", day(5), day(0), -1, -0.25),
            ("A", None, None, 1, 0.5),
        ],
    ]
    schema = "symbol string, exit_date date, entry_date date, outcome int, trade_return double"
    exits_df = collapse_exits(spark.createDataFrame(rows, schema))
    assert values(exits_df, *exits_df.columns, order=["symbol", "exit_date"]) == [
        (None, day(5), 0, None),
        ("A", None, None, None),
        ("A", day(5), -1, -0.25),
    ]


def test_trade_returns_shuffles_oversized_scan_without_buffering(sized_plan, setting):
    setting("spark.barlab.rowsPerTask", "2")
    plan = sized_plan("trade_returns")
    assert re.findall(r"Exchange hashpartitioning\(.*date_text#\d+, (\d+)\)", plan) == [
        "200"
    ]
    assert get_symbol_partition_counts(plan) == {300}


@pytest.mark.parametrize(("splits", "tasks"), [(30, 200), (200, 300)])
def test_repartitioning_oversized_scan_always_increases_partition_count(
    spark, setting, splits, tasks
):
    setting("spark.barlab.rowsPerTask", "2")
    setting("spark.sql.adaptive.enabled", "false")
    repartitioned_df = repartition_if_oversized(
        spark.range(600, numPartitions=splits), "id"
    )
    assert repartitioned_df.rdd.getNumPartitions() == tasks


def test_signal_run_prices_add_no_extra_sort(sized_plan):
    assert sized_plan("signal_runs").count("- Sort ") == len(["deliveries", "bars"])


@pytest.mark.parametrize("plain_buffer_rows", ["8", "4096"])
def test_run_prices_skip_null_closes_within_run_boundaries(
    spark, setting, plain_buffer_rows
):
    setting("spark.sql.windowExec.buffer.in.memory.threshold", plain_buffer_rows)
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for symbol in (None, "A"):
        signals = np.repeat(
            rng.choice(["Buy", "Sell", "Hold"], 80), rng.integers(1, 5, 80)
        )
        for signal, run in itertools.groupby(signals.tolist()):
            closes = [rng.random() if rng.random() < 0.5 else None for _ in run]
            non_null_closes = [close for close in closes if close is not None] or [None]
            prices = {
                "Buy": (non_null_closes[0], None),
                "Sell": (None, non_null_closes[-1]),
                "Hold": (None, None),
            }
            for close in closes:
                rows.append(
                    dict(symbol=symbol, date=day(len(rows)), signal=signal, close=close)
                )
                expected.append(prices[signal])
    runs_df = signal_studies.signal_runs(make_df(spark, rows, schemas.ANALYSIS))
    assert (
        values(signal_studies.add_run_prices(runs_df), "buy_price", "sell_price")
        == expected
    )
