"""Streaming queries that update the bars table and fetch health metrics from provider responses."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from barlab import schemas
from barlab.jobs.merge import BarMerge
from barlab.operators.ingest import (
    deduplicate_attempts,
    compute_fetch_health,
    ingest_with_lineage,
)
from barlab.scaling.skew import ensure_min_parallelism
from barlab.sources.scratch import Hold
from barlab.sources.tables import FILES_PER_BATCH, scan_stream
from barlab.sources.upserts import KeyedTable, TableLayout
from barlab.streaming.batches import for_each_batch, with_staging

FETCH_HEALTH_LAYOUT = TableLayout(
    schemas.FETCH_HEALTH,
    key=["window_start"],
    period="month",
    period_sql="year(window_start) * 100 + month(window_start)",
    bucket_by=None,
)
ATTEMPTS_LAYOUT = TableLayout(
    schemas.ATTEMPTS,
    key=["fetch_id", "fetched_at"],
    period="day",
    period_sql="unix_date(date(fetched_at))",
    bucket_by=None,
)


def keep_bars(
    spark: SparkSession,
    responses_path: str,
    bars_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Upsert bars from responses. Late responses fill gaps but never overwrite newer data."""

    @with_staging
    def process_batch(batch: DataFrame, materialize: Hold) -> None:
        BarMerge(
            ingest_with_lineage(ensure_min_parallelism(batch)),
            bars_path,
            hold=materialize,
        ).commit()

    responses = scan_stream(
        spark, responses_path, schemas.QUOTE_PAYLOADS, files_per_batch
    )
    return for_each_batch(responses, process_batch, checkpoint_path, interval)


def keep_fetch_health(
    spark: SparkSession,
    responses_path: str,
    health_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update the sliding-window counts of fetch attempts and failures.

    Duplicates can arrive at any time, so every attempt is stored in a table partitioned by day
    under the checkpoint path. Each batch recomputes only the windows it affects.
    """

    @with_staging
    def process_batch(batch: DataFrame, materialize: Hold) -> None:
        attempts = KeyedTable(
            batch.sparkSession,
            posixpath.join(checkpoint_path, "attempts"),
            ATTEMPTS_LAYOUT,
        )
        incoming = materialize(deduplicate_attempts(ensure_min_parallelism(batch)))
        attempts.upsert(incoming)
        affected_windows = compute_fetch_health(incoming)
        bounds = affected_windows.select(
            explode(array("window_start", "window_end")).alias("fetched_at")
        )
        recomputed = compute_fetch_health(attempts.read(attempts.partitions_of(bounds)))
        updates = materialize(
            recomputed.join(affected_windows, "window_start", "left_semi")
        )
        KeyedTable(batch.sparkSession, health_path, FETCH_HEALTH_LAYOUT).upsert(updates)

    responses = scan_stream(
        spark, responses_path, schemas.QUOTE_PAYLOADS, files_per_batch
    )
    return for_each_batch(responses, process_batch, checkpoint_path, interval)
