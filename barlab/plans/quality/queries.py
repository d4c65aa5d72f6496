"""Queries for data quality checks on the stored history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from barlab.jobs import publish
from barlab.operators import bars, quality, repairs
from barlab.plans.inputs import load_adjusted_bars, load_bars, load_adjusted_closes
from barlab.sources.scratch import create_scratch_path, stage
from barlab.sources.tables import get_input_path, scan_input

MID_YEAR = dt.datetime(2024, 7, 1)


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into valid and quarantined tables, and list every rule violation."""
    quarantine = publish.quarantine_bars(
        spark,
        get_input_path(data_dir, "raw_bars"),
        get_input_path(data_dir, "tickers"),
        get_input_path(data_dir, "trading_days"),
        create_scratch_path(spark, "passed"),
        create_scratch_path(spark, "quarantine"),
    )
    reason = explode("reasons").alias("reason")
    return quarantine.select("fetch_id", "date_text", reason, "symbol")


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of trading days missing from each symbol's history, for refetching."""
    calendar = scan_input(spark, data_dir, "trading_days")
    return quality.missing_sessions(load_bars(spark, data_dir), calendar)


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ticker list with the history: current, stale, never loaded or not listed."""
    return quality.compute_universe_coverage(
        load_bars(spark, data_dir),
        scan_input(spark, data_dir, "tickers"),
        scan_input(spark, data_dir, "trading_days"),
    ).drop("due_date")


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each bar with its validity interval."""
    return bars.build_bar_versions(scan_input(spark, data_dir, "raw_bars"))


def signals_as_of(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = MID_YEAR
) -> DataFrame:
    """Rebuild point-in-time signals as of the cutoff and flag those changed by later fetches."""
    return quality.signals_as_of(scan_input(spark, data_dir, "raw_bars"), cutoff)


def most_fetched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols whose repeated fetches account for the most stored rows."""
    return quality.find_most_fetched_symbols(scan_input(spark, data_dir, "raw_bars"))


def unexplained_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps not explained by splits and classify them as bad prints or level shifts."""
    return quality.find_unexplained_jumps(load_adjusted_closes(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols to refetch and whether a compact response is enough to repair each."""
    return repairs.build_refetch_plan(
        stage(load_bars(spark, data_dir), "bars"),
        scan_input(spark, data_dir, "tickers"),
        scan_input(spark, data_dir, "trading_days"),
    )


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unrecorded splits from persistent price jumps that match a common split ratio."""
    return repairs.find_suspected_splits(load_adjusted_bars(spark, data_dir))
