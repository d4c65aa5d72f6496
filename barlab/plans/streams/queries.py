"""Streaming queries that run until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barlab import schemas
from barlab.plans.inputs import store_analysis
from barlab.sources.scratch import create_scratch_path
from barlab.sources.tables import get_input_path, scan
from barlab.streaming import alerts, quotes, responses, trades


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bars table incrementally as responses arrive."""
    input_path = get_input_path(data_dir, "quote_payloads")
    return _run_stream_to_completion(
        spark, responses.keep_bars, input_path, table=schemas.TRACKED_BARS
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provider fetch attempts, failures and retries over sliding windows."""
    input_path = get_input_path(data_dir, "quote_payloads")
    return _run_stream_to_completion(
        spark, responses.keep_fetch_health, input_path, table=schemas.FETCH_HEALTH
    )


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a quote board with each symbol's latest close and daily return."""
    input_path = get_input_path(data_dir, "raw_bars")
    board = _run_stream_to_completion(
        spark, quotes.keep_quote_board, input_path, table=schemas.QUOTE_BOARD
    )
    return board.drop("newest_bars")


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update indicators and signals as bars, corrections and backfills arrive."""
    input_path = get_input_path(data_dir, "raw_bars")
    bars_path = create_scratch_path(spark, "bars")
    return _run_stream_to_completion(
        spark, quotes.keep_analysis, input_path, bars_path, table=schemas.ANALYSIS
    )


def stream_weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly candles from daily bars that may include duplicates and corrections."""
    input_path = get_input_path(data_dir, "raw_bars")
    bars_path = create_scratch_path(spark, "bars")
    return _run_stream_to_completion(
        spark, quotes.keep_weekly_candles, input_path, bars_path, table=schemas.CANDLES
    )


def stream_trade_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each Buy signal has reached its published target or stop-loss."""
    input_path = get_input_path(data_dir, "raw_bars")
    bars_path = create_scratch_path(spark, "bars")
    return _run_stream_to_completion(
        spark, trades.keep_trades, input_path, bars_path, table=schemas.MONITORED_TRADES
    )


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit Buy signal alerts per watchlist, starting 15 days before each symbol was added."""
    input_path = get_input_path(data_dir, "watchlists")
    analysis_path = store_analysis(spark, data_dir)
    return _run_stream_to_completion(
        spark, alerts.send_alerts, input_path, analysis_path, table=schemas.ALERTS
    )


def _run_stream_to_completion(
    spark: SparkSession,
    start_query: Callable[..., StreamingQuery],
    *paths: str,
    table: StructType
) -> DataFrame:
    """Stream all available input into a new table and return that table."""
    table_path = create_scratch_path(spark, "table")
    start_query(
        spark, *paths, table_path, create_scratch_path(spark, "progress")
    ).awaitTermination()
    return scan(spark, table_path, table)
