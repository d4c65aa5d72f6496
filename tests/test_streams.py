"""Test streaming queries across micro-batches with out-of-order data, duplicates and restarts."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from barlab import schemas
from barlab.sources.tables import get_input_path, scan, write_analysis
from barlab.sources.upserts import BUCKETS_SETTING
from barlab.streaming import quotes, responses, trades
from tests.builders import DEFAULT_FETCHED_AT, day, make_raw_row, values, write

# SQL statement name -> (stream function, input table, auxiliary tables, output schema).
STREAMS = {
    "stream_ingest_quotes": (
        responses.keep_bars,
        "quote_payloads",
        [],
        schemas.TRACKED_BARS,
    ),
    "stream_fetch_health": (
        responses.keep_fetch_health,
        "quote_payloads",
        [],
        schemas.FETCH_HEALTH,
    ),
    "stream_latest_bar": (quotes.keep_quote_board, "raw_bars", [], schemas.QUOTE_BOARD),
    "stream_signals": (quotes.keep_analysis, "raw_bars", ["bars"], schemas.ANALYSIS),
    "stream_weekly_candles": (
        quotes.keep_weekly_candles,
        "raw_bars",
        ["bars"],
        schemas.CANDLES,
    ),
    "stream_trade_monitor": (
        trades.keep_trades,
        "raw_bars",
        ["bars"],
        schemas.MONITORED_TRADES,
    ),
}


@pytest.fixture
def arrivals(markets, tmp_path):
    """Write a random third of an edge-case table, plus some duplicates, to ``in`` at each step."""

    def write_batches(table_name):
        table = pq.read_table(get_input_path(markets["odd"], table_name))
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        (tmp_path / "in").mkdir()
        for batch_id, indices in enumerate(np.array_split(shuffled_indices, 3)):
            indices_with_duplicates = np.concatenate(
                [indices, shuffled_indices[: len(indices) // 4]]
            )
            pq.write_table(
                table.take(indices_with_duplicates),
                tmp_path / "in" / f"{batch_id}.parquet",
            )
            yield batch_id

    return write_batches


def test_corrections_close_reopen_and_delete_trade(spark, tmp_path):
    paths = [str(tmp_path / folder) for folder in ("in", "bars", "out", "progress")]
    fetch_ids = iter(range(99))

    def process_batch(closes, volume=100):
        fetch_id = next(fetch_ids)
        fetched_at = DEFAULT_FETCHED_AT + dt.timedelta(hours=fetch_id)
        rows = [
            make_raw_row("A", day(n), close, fetch_id, fetched_at)
            for n, close in closes.items()
        ]
        rows[-1]["volume_text"] = str(volume)
        write(tmp_path / "in" / f"{fetch_id}.parquet", rows, schemas.RAW_BARS)
        trades.keep_trades(spark, *paths).awaitTermination()
        trades_df = scan(spark, paths[2], schemas.MONITORED_TRADES)
        return values(
            trades_df, "entry_date", "status", "exit_date", order=["entry_date"]
        )

    uptrend_closes = {n: 100 + n / 10 + n % 2 for n in range(30)}
    assert process_batch(uptrend_closes, volume=900) == [(day(29), "open", None)]
    assert process_batch({30: 150}) == [(day(29), "target", day(30))]
    assert process_batch({30: 103.9}) == [(day(29), "open", None)]
    assert process_batch({29: 103.9}) == []


def test_batch_reads_trades_only_from_affected_buckets(spark, tmp_path, setting):
    setting(BUCKETS_SETTING, "4")
    paths = [str(tmp_path / folder) for folder in ("in", "bars", "out", "progress")]
    rows = [
        make_raw_row(symbol, day(n), 100 + n / 10 + n % 2, 0, DEFAULT_FETCHED_AT)
        | {"volume_text": "900" if n == 29 else "100"}
        for symbol in "ABCDEF"
        for n in range(30)
    ]
    write(tmp_path / "in" / "0.parquet", rows, schemas.RAW_BARS)
    trades.keep_trades(spark, *paths).awaitTermination()

    files = tmp_path.glob("out/year=*/bucket=*/*.parquet")
    symbols_by_file = {
        file: pq.ParquetFile(file).read()["symbol"].to_pylist() for file in files
    }
    unaffected_files = {
        file: file.read_bytes()
        for file in symbols_by_file
        if "A" not in symbols_by_file[file]
    }
    assert unaffected_files
    # Deliberately corrupt the other buckets' files so the batch fails if it opens any of them.
    for file, content in unaffected_files.items():
        file.write_bytes(bytes(len(content)))
    write(
        tmp_path / "in" / "1.parquet",
        [make_raw_row("A", day(30), 150, 1, DEFAULT_FETCHED_AT)],
        schemas.RAW_BARS,
    )
    trades.keep_trades(spark, *paths).awaitTermination()

    for file, content in unaffected_files.items():
        file.write_bytes(content)
    statuses_df = scan(spark, paths[2], schemas.MONITORED_TRADES).select(
        "symbol", "status"
    )
    assert dict(statuses_df.collect()) == {
        "A": "target",
        **dict.fromkeys("BCDEF", "open"),
    }
