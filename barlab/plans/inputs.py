"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs.refresh import run_analysis
from barlab.operators.analysis import analyze
from barlab.operators.bars import clean_stored_bars, select_bar_dates
from barlab.operators.listings import (
    select_positive_closes,
    split_adjusted_bars,
    compute_total_return_bars,
)
from barlab.scaling.tasks import repartition_by_symbol, tasks_for
from barlab.sources.landing import scan_responses
from barlab.sources.scratch import create_scratch_path, stage
from barlab.sources.tables import get_input_path, scan_analysis, scan_input


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newly landed responses."""
    return scan_responses(spark, get_input_path(data_dir, "quote_payloads"))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored history as typed bars, deduplicated by symbol and date."""
    return clean_stored_bars(scan_input(spark, data_dir, "raw_bars"))


def get_history_task_count(spark: SparkSession, data_dir: str) -> int:
    """Return the number of tasks for per-symbol processing of the full history."""
    return tasks_for(scan_input(spark, data_dir, "raw_bars"))


def load_bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the symbol and date of every bar in the history, without deduplication."""
    return select_bar_dates(scan_input(spark, data_dir, "raw_bars"))


def load_total_return_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history adjusted for splits and dividends."""
    corporate_actions = (
        scan_input(spark, data_dir, name) for name in ("stock_splits", "cash_dividends")
    )
    return compute_total_return_bars(
        load_bars(spark, data_dir),
        *corporate_actions,
        get_history_task_count(spark, data_dir)
    )


def load_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history adjusted for splits."""
    splits = scan_input(spark, data_dir, "stock_splits")
    return split_adjusted_bars(load_bars(spark, data_dir), splits)


def load_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history's positive closes, adjusted for splits."""
    return select_positive_closes(load_adjusted_bars(spark, data_dir))


def build_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis without materializing it, so Spark can prune unused columns."""
    return analyze(
        repartition_by_symbol(
            load_bars(spark, data_dir), get_history_task_count(spark, data_dir)
        )
    )


def stage_trade_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the analysis columns needed for trades, for queries that read them repeatedly."""
    required_columns = ["symbol", "date", "signal", "high", "low", "close", "atr"]
    return stage(build_analysis(spark, data_dir).select(required_columns), "tradable")


def store_analysis(spark: SparkSession, data_dir: str) -> str:
    """Run the analysis job on the history and return the output table's path."""
    path = create_scratch_path(spark, "analysis")
    run_analysis(spark, get_input_path(data_dir, "raw_bars"), path, raw=True)
    return path


def load_stored_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the history and read back its output table."""
    return scan_analysis(spark, store_analysis(spark, data_dir))
