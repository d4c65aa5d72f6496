"""Serve all dashboard requests in one batch, using only the stored analysis table."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, try_divide, when

from barlab import schemas
from barlab.functions.numbers import zero_if_null
from barlab.functions.periods import DAILY, MONTHLY, WEEKLY
from barlab.operators import requests
from barlab.operators.summary import symbol_catalog
from barlab.settings import SIGNALS
from barlab.sources.scratch import COMPRESSION
from barlab.sources.tables import replace_table, scan, scan_analysis


def serve_requests(
    spark: SparkSession,
    analysis_path: str,
    history_requests_path: str,
    backtest_requests_path: str,
    output_path: str,
) -> DataFrame:
    """Process all history and backtest requests, and return one status row per request.

    The tables ``symbols``, ``daily``, ``resampled``, ``backtests`` and ``requests`` under
    ``output_path`` are fully overwritten, so the job is idempotent.
    """

    def write_output(df: DataFrame, table_name: str) -> DataFrame:
        return replace_table(
            df, posixpath.join(output_path, table_name), compression=COMPRESSION
        )

    analysis_df = scan_analysis(spark, analysis_path)
    history_requests_df = scan(spark, history_requests_path, schemas.HISTORY_REQUESTS)
    backtest_requests_df = scan(
        spark, backtest_requests_path, schemas.BACKTEST_REQUESTS
    )
    catalog_df = write_output(symbol_catalog(analysis_df), "symbols").drop("bars")
    daily_df = write_output(
        requests.daily_history(analysis_df, history_requests_df), "daily"
    )
    resampled_df = write_output(
        requests.resample_requested_history(analysis_df, history_requests_df),
        "resampled",
    )
    metrics_df = write_output(
        requests.run_requested_backtests(analysis_df, backtest_requests_df).filter(
            "bars > 0"
        ),
        "backtests",
    )

    history_keys_df = daily_df.select(_request_key("history")).union(
        resampled_df.select(_request_key("history"))
    )
    row_counts_df = (
        history_keys_df.union(metrics_df.select(_request_key("backtest")))
        .groupBy("request_id")
        .count()
    )
    is_valid_timeframe = coalesce("timeframe", lit(DAILY)).isin(DAILY, WEEKLY, MONTHLY)
    requests_df = _select_page_requests(
        history_requests_df, "history", is_valid_timeframe
    ).union(
        _select_page_requests(
            backtest_requests_df, "backtest", requests.has_allowed_multipliers()
        )
    )
    request_stats_df = (
        requests_df.join(catalog_df, "symbol", "left")
        .distinct()
        .join(
            requests.count_requested_signals(analysis_df, requests_df).drop("symbol"),
            "request_id",
        )
        .join(row_counts_df, "request_id", "left")
    )
    return write_output(_report(request_stats_df), "requests")


def _request_key(page: str) -> Column:
    """Build a composite key of page and request ID, since IDs are only unique within a page."""
    return struct(lit(page).alias("page"), "request_id").alias("request_id")


def _select_page_requests(
    requests_df: DataFrame, page: str, is_allowed: Column
) -> DataFrame:
    return requests_df.select(
        _request_key(page),
        "symbol",
        "start_date",
        "end_date",
        is_allowed.alias("allowed"),
    )


def _report(request_stats_df: DataFrame) -> DataFrame:
    bar_count = sum(map(col, SIGNALS))
    status = (
        when(isnull("min_date"), "unknown_symbol")
        .when(~col("allowed"), "bad_setting")
        .when(bar_count == 0, "no_bars")
        .otherwise("ok")
    )
    return request_stats_df.select(
        *["request_id.*", "symbol", status.alias("status"), "min_date", "max_date"],
        coalesce("start_date", "min_date").alias("start_date"),
        coalesce("end_date", "max_date").alias("end_date"),
        bar_count.alias("bars"),
        *(
            try_divide(col(signal) * 100.0, bar_count).alias(f"{signal.lower()}_pct")
            for signal in SIGNALS
        ),
        zero_if_null("count").alias("answer_rows"),
    )
