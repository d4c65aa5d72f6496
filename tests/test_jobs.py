"""Tests for batch job output, including retries, recovery after interruption and idempotency."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlab import schemas
from barlab.jobs import merge, publish, refresh
from barlab.operators.analysis import analyze
from barlab.sources import tables
from barlab.sources.tables import get_input_path
from tests.builders import make_quote_response, response, values, write
from tests.compare import assert_same_rows

NIGHTLY_TIMESTAMP = dt.datetime(2025, 1, 10, 23)


@pytest.fixture
def stored(tmp_path):
    """Output paths for the bars and analysis tables."""
    return str(tmp_path / "bars"), str(tmp_path / "analysis")


@pytest.fixture
def land(tmp_path_factory):
    def write_responses(*rows):
        return write(
            tmp_path_factory.mktemp("run") / "run.parquet", rows, schemas.QUOTE_PAYLOADS
        )

    return write_responses


@pytest.fixture
def odd(markets):
    return lambda table_name: get_input_path(markets["odd"], table_name)


def test_refresh_overwrites_both_tables_unless_input_has_no_bars(spark, land, stored):
    no_bars_path = land(
        response("A", None), response("B", '{"Time Series (Daily)": {"total": {}}}', 2)
    )
    assert refresh.refresh(spark, no_bars_path, *stored).isEmpty()
    refresh.refresh(spark, land(make_quote_response("A", {0: 1})), *stored)
    refresh.refresh(
        spark, land(make_quote_response("B", {0: 2}), response("A", None, 2)), *stored
    )
    assert values(refresh.refresh(spark, no_bars_path, *stored), "symbol", "close") == [
        ("B", 2)
    ]
    assert values(tables.scan_bars(spark, stored[0]), "symbol") == ["B"]
    assert (
        spark.read.parquet(stored[1], recursiveFileLookup=True).schema
        == schemas.ANALYSIS
    )


def test_refresh_retries_each_stage_once(spark, land, stored, fail_next):
    fail_next(tables, "write_bars")
    fail_next(tables, "write_analysis")
    assert values(
        refresh.refresh(spark, land(make_quote_response("A", {0: 1})), *stored), "close"
    ) == [1]


def test_refresh_skips_analysis_when_ingest_fails(spark, land, stored, fail_next):
    fail_next(tables, "write_bars", times=2)
    with pytest.raises(InterruptedError):
        refresh.refresh(spark, land(make_quote_response("A", {0: 1})), *stored)
    assert not tables.table_exists(spark, stored[1])


def test_repeated_merge_rewrites_no_files(spark, odd, stored, tmp_path):
    merge.load_history(spark, odd("raw_bars"), stored[0])
    assert not merge.merge_responses(spark, odd("quote_payloads"), stored[0]).isEmpty()
    files = sorted(tmp_path.rglob("*.parquet"))
    assert merge.merge_responses(spark, odd("quote_payloads"), stored[0]).isEmpty()
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_interrupted_incremental_analysis_matches_full_recompute_on_retry(
    spark, odd, stored, fail_next, monkeypatch
):
    monkeypatch.setattr(merge, "BROADCAST_SYMBOLS_PER_YEAR", 12)
    merge.load_history(spark, odd("raw_bars"), *stored)
    fail_next(merge.BarMerge, "commit")
    with pytest.raises(InterruptedError):
        merge.merge_and_renew(spark, odd("quote_payloads"), *stored)
    assert not merge.merge_and_renew(spark, odd("quote_payloads"), *stored).isEmpty()
    assert merge.merge_and_renew(spark, odd("quote_payloads"), *stored).isEmpty()
    expected_df = analyze(tables.scan_bars(spark, stored[0]))
    assert_same_rows(tables.scan_analysis(spark, stored[1]), expected_df)


def test_every_distinct_row_is_either_passed_or_quarantined(spark, odd, tmp_path):
    output_paths = str(tmp_path / "passed"), str(tmp_path / "quarantine")
    publish.quarantine_bars(
        spark, odd("raw_bars"), odd("tickers"), odd("trading_days"), *output_paths
    )
    valid_df, quarantined_df = (spark.read.parquet(path) for path in output_paths)
    raw_df = spark.read.parquet(odd("raw_bars")).distinct()
    expected_valid_df = raw_df.exceptAll(quarantined_df.drop("reasons")).select(
        "fetch_id", "date_text"
    )
    assert_same_rows(
        valid_df.selectExpr("fetch_id", "string(date) AS date_text"), expected_valid_df
    )
    assert valid_df.count() + quarantined_df.count() == raw_df.count()
    assert valid_df.schema == schemas.TRACKED_BARS


def test_export_is_globally_sorted_when_read_in_filename_order(
    spark, odd, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    publish.export_sorted_bars(spark, odd("raw_bars"), str(tmp_path))
    files = sorted(tmp_path.glob("*.parquet"))
    columns = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    keys = list(zip(columns["symbol"], columns["date"]))
    assert len(files) > 1
    assert keys == sorted(keys)
    assert columns["position"] == list(range(1, len(keys) + 1))
