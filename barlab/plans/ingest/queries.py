"""Queries for bar ingestion: API responses, stored history, upserts and the nightly run."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs import merge, nightly, publish, refresh
from barlab.operators import ingest
from barlab.plans.inputs import load_bars, load_responses
from barlab.sources import landing
from barlab.sources.scratch import create_scratch_path
from barlab.sources.tables import get_input_path, scan_input

NIGHTLY_RUN_TIME = dt.datetime(2025, 1, 10, 23)


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed responses and write them to a table of typed bars."""
    responses_path = get_input_path(data_dir, "quote_payloads")
    return refresh.run_ingest(spark, responses_path, create_scratch_path(spark, "bars"))


def ingest_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's latest response to a landing directory and ingest it as typed bars."""
    landing_dir = create_scratch_path(spark, "landing")
    landing.land_payloads(scan_input(spark, data_dir, "quote_payloads"), landing_dir)
    return ingest.ingest(landing.scan_payloads(spark, landing_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw history into typed bars and deduplicate, keeping the latest version of each."""
    return load_bars(spark, data_dir)


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bars and analysis tables using only the landed responses."""
    return refresh.refresh(
        spark,
        get_input_path(data_dir, "quote_payloads"),
        create_scratch_path(spark, "bars"),
        create_scratch_path(spark, "analysis"),
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into the history and return each bar with its merge action."""
    bars_path = create_scratch_path(spark, "bars")
    merge.load_history(spark, get_input_path(data_dir, "raw_bars"), bars_path)
    upserted = merge.merge_responses(
        spark, get_input_path(data_dir, "quote_payloads"), bars_path
    )
    merged = merge.open_bars_table(spark, bars_path).read().drop("fetch_id")
    return merge.with_merge_actions(merged, upserted)


def incremental_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into an analyzed history and return the recomputed rows."""
    table_paths = create_scratch_path(spark, "bars"), create_scratch_path(
        spark, "analysis"
    )
    merge.load_history(spark, get_input_path(data_dir, "raw_bars"), *table_paths)
    return merge.merge_and_renew(
        spark, get_input_path(data_dir, "quote_payloads"), *table_paths
    )


def nightly_run(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = NIGHTLY_RUN_TIME
) -> DataFrame:
    """Merge, analyze and backtest, then report recent Buy signals with their track records."""
    return nightly.nightly_run(
        spark,
        get_input_path(data_dir, "quote_payloads"),
        get_input_path(data_dir, "tickers"),
        create_scratch_path(spark, "warehouse"),
        as_of,
        raw_path=get_input_path(data_dir, "raw_bars"),
    )


def audit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response contained bars and how many of them were invalid."""
    return ingest.audit_payloads(load_responses(spark, data_dir))


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful and failed symbols and retry outcomes for each fetch date."""
    return ingest.build_fetch_run_report(load_responses(spark, data_dir))


def export_sorted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bars in one total order, by symbol and date, and return them as written."""
    raw_path = get_input_path(data_dir, "raw_bars")
    return publish.export_sorted_bars(
        spark, raw_path, create_scratch_path(spark, "export")
    )
