"""Nightly pipeline, from landed responses to the report of recent Buy signals."""

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from barlab import schemas
from barlab.jobs import merge
from barlab.operators.backtest import backtest
from barlab.operators.selection import get_recent_buys
from barlab.sources import tables

OUTPUTS = ("bars", "analysis", "metrics", "report")


def nightly_run(
    spark: SparkSession,
    responses_path: str,
    tickers_path: str,
    warehouse: str,
    as_of: dt.datetime,
    raw_path: str | None = None,
) -> DataFrame:
    """Merge, analyze, backtest and report, writing one table per step under ``warehouse``.

    The first run backfills from ``raw_path``, if given, and analyzes all bars. Later runs recompute
    only the analysis affected by their responses. The job is safe to rerun after an interruption.
    """
    bars_path, analysis_path, metrics_path, report_path = (
        posixpath.join(warehouse, name) for name in OUTPUTS
    )
    # Metrics are only written after a complete analysis, so they mark the initial load as done.
    if tables.table_exists(spark, metrics_path):
        merge.merge_and_renew(spark, responses_path, bars_path, analysis_path)
    else:
        if raw_path is not None:
            merge.load_history(spark, raw_path, bars_path)
        merge.merge_responses(spark, responses_path, bars_path)
        merge.analyze_all(spark, bars_path, analysis_path)
    analysis_df = merge.open_analysis_table(spark, analysis_path).read()
    metrics_df = tables.replace_table(backtest(analysis_df), metrics_path)
    tickers_df = tables.scan(spark, tickers_path, schemas.TICKERS)
    return tables.replace_table(
        build_buy_report(analysis_df, metrics_df, tickers_df, as_of), report_path
    )


def build_buy_report(
    analysis_df: DataFrame,
    metrics_df: DataFrame,
    tickers_df: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Return recent Buy signals enriched with company details and backtest metrics."""
    company_cols = ["company_name", "sector"]
    metric_cols = ["total_trades", "win_rate", "total_return"]
    return (
        get_recent_buys(analysis_df, as_of)
        .join(metrics_df, "symbol")
        .join(tickers_df, "symbol", "left")
        .select(
            *schemas.BAR_KEY,
            *company_cols,
            "close",
            "target",
            "stop_loss",
            *metric_cols
        )
    )
