"""Jobs that publish auxiliary outputs: a quarantine table, a sorted export, sketches and a model."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlab import schemas
from barlab.models import win_probability
from barlab.models.linear import LinearModel
from barlab.operators.bars import clean_stored_bars
from barlab.operators.quality import validate_bars
from barlab.operators.selection import filter_date_range, number_bars
from barlab.operators.signal_studies import (
    estimate_distinct_symbols,
    build_monthly_symbol_sketches,
)
from barlab.scaling.skew import ensure_min_parallelism
from barlab.sources.scratch import checkpoint
from barlab.sources.tables import replace_table, scan, scan_analysis


def quarantine_bars(
    spark: SparkSession,
    raw_path: str,
    tickers_path: str,
    calendar_path: str,
    passed_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Split distinct raw rows into valid and quarantine tables, and return the quarantine table.

    Valid rows are written with typed columns. Invalid rows keep their raw strings and get a
    ``reasons`` column.
    """
    valid_df, invalid_df = validate_bars(
        ensure_min_parallelism(scan(spark, raw_path, schemas.RAW_BARS)),
        scan(spark, tickers_path, schemas.TICKERS),
        scan(spark, calendar_path, schemas.TRADING_DAYS),
    )
    replace_table(valid_df, passed_path)
    return replace_table(invalid_df, quarantine_path)


def export_sorted_bars(
    spark: SparkSession, raw_path: str, export_path: str
) -> DataFrame:
    """Replace the export, whose files in name order hold all bars by symbol and date."""
    bars_df = clean_stored_bars(scan(spark, raw_path, schemas.RAW_BARS))
    # Override the session config to write one file per task: split file numbers don't sort as text.
    return replace_table(number_bars(bars_df), export_path, maxRecordsPerFile="0")


def store_symbol_sketches(
    spark: SparkSession, analysis_path: str, sketches_path: str
) -> DataFrame:
    """Overwrite and return the monthly distinct-symbol sketches for each signal."""
    sketches_df = build_monthly_symbol_sketches(scan_analysis(spark, analysis_path))
    return replace_table(sketches_df, sketches_path)


def count_signal_symbols(
    spark: SparkSession, sketches_path: str, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct symbols per signal over a range of months (yyyy-MM) from the sketches."""
    sketches_df = scan(spark, sketches_path, schemas.SYMBOL_SKETCHES)
    return estimate_distinct_symbols(
        sketches_df.filter(col("month").between(first_month, last_month))
    )


def train_win_model(
    spark: SparkSession, analysis_path: str, model_path: str, cut: dt.date
) -> DataFrame:
    """Fit the win model on trades closed before the cutoff date, save it, and score all trades."""
    trades_df = checkpoint(
        win_probability.build_labelled_trades(scan_analysis(spark, analysis_path), cut)
    )
    win_probability.fit_win_model(trades_df).save(spark, model_path)
    probability = win_probability.win_probability(LinearModel.load(spark, model_path))
    return trades_df.select(
        "symbol", "entry_date", "outcome", "sample_role", probability
    )


def score_signals(
    spark: SparkSession,
    analysis_path: str,
    model_path: str,
    start: dt.date | None = None,
) -> DataFrame:
    """Score Buy signals on or after ``start`` with a saved win model."""
    analysis_df = filter_date_range(scan_analysis(spark, analysis_path), start)
    return win_probability.score_signals(
        analysis_df, LinearModel.load(spark, model_path)
    )
