"""Full refresh: rebuild the bars table from a download run, and the analysis table from the bars."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from barlab import schemas
from barlab.operators.analysis import analyze
from barlab.operators.bars import clean_bars
from barlab.operators.ingest import ingest
from barlab.scaling.tasks import tasks_for
from barlab.sources import tables
from barlab.sources.landing import scan_responses

_log = logging.getLogger(__name__)
_Result = TypeVar("_Result")


def run_ingest(spark: SparkSession, responses_path: str, bars_path: str) -> DataFrame:
    """Overwrite the bars table with the bars parsed from the responses, and return the table.

    Symbols without a usable response are dropped; use a merge to preserve them. If the responses
    contain no bars, the existing table is left unchanged.
    """
    if not tables.write_bars(ingest(scan_responses(spark, responses_path)), bars_path):
        _log.warning("no bars in %s; %s is left as it was", responses_path, bars_path)
    return tables.scan_bars(spark, bars_path)


def run_analysis(
    spark: SparkSession, bars_path: str, analysis_path: str, raw: bool = False
) -> DataFrame:
    """Rebuild and return the analysis table from the stored bars, either typed or ``raw``."""
    if raw:
        raw_df = tables.scan(spark, bars_path, schemas.RAW_BARS)
        bars_df = clean_bars(raw_df, tasks_for(raw_df))
    else:
        bars_df = tables.scan_bars(spark, bars_path)
    return tables.write_analysis(analyze(bars_df), analysis_path)


def refresh(
    spark: SparkSession,
    responses_path: str,
    bars_path: str,
    analysis_path: str,
    retry_seconds: float = 0.0,
) -> DataFrame:
    """Ingest the responses, analyze the stored bars, and return the analysis table.

    Each stage is retried once on failure. The analysis starts only after ingestion succeeds.
    """
    bars_df = _retry_once(
        lambda: run_ingest(spark, responses_path, bars_path), retry_seconds
    )
    return _retry_once(
        lambda: tables.write_analysis(analyze(bars_df), analysis_path), retry_seconds
    )


def _retry_once(stage: Callable[[], _Result], wait_seconds: float) -> _Result:
    try:
        return stage()
    except Exception:
        _log.exception("a stage failed; trying it again in %s seconds", wait_seconds)
        time.sleep(wait_seconds)
        return stage()
