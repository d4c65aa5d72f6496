"""Stream Buy signal alerts for the symbols added to each watchlist."""

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from barlab import schemas
from barlab.functions.periods import lookback_start_date, in_date_range
from barlab.operators.selection import get_buy_levels
from barlab.scaling.skew import shard_by_demand
from barlab.settings import RECENT_DAYS
from barlab.sources import tables
from barlab.sources.scratch import staging
from barlab.sources.tables import FILES_PER_BATCH, scan_stream
from barlab.sources.upserts import KeyedTable, TableLayout
from barlab.streaming.batches import for_each_batch

WATCHLISTS_PER_SHARD = 1000

_COVERAGE_KEY = ["watchlist_id", "symbol"]
COVERAGE_LAYOUT = TableLayout(
    schemas.ALERT_COVERAGE,
    _COVERAGE_KEY,
    "period",
    period_sql="0",
    bucket_by="watchlist_id",
)
_STORED_ALERTS_SCHEMA = StructType(
    [*schemas.ALERTS, StructField("batch", schemas.LONG)]
)


def send_alerts(
    spark: SparkSession,
    watchlists_path: str,
    analysis_path: str,
    alerts_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append the stored Buy signals of added symbols to the alerts table, each exactly once.

    A coverage table under the checkpoint path tracks the earliest date covered per watchlist and
    symbol, so a batch emits only signals before that date and never reads previous alerts. Each
    batch writes its own partition of the alerts table and overwrites it on retry.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        coverage = KeyedTable(
            session, posixpath.join(checkpoint_path, "coverage"), COVERAGE_LAYOUT
        )
        with staging(session, f"batch-{batch_id}") as materialize:
            start_dates = materialize(get_watch_start_dates(batch))
            previous_start = when(col("batch") == batch_id, col("until")).otherwise(
                col("since")
            )
            existing = coverage.read(coverage.partitions_of(start_dates))
            ranges = start_dates.join(
                existing.select(*_COVERAGE_KEY, previous_start.alias("until")),
                _COVERAGE_KEY,
                "left",
            )
            new_ranges = materialize(
                ranges.filter(isnull("until") | (col("since") < col("until")))
            )
            start = new_ranges.agg(F.min("since")).first()[0] or dt.date.max
            buy_signals = get_buy_levels(
                tables.scan_analysis(session, analysis_path, start)
            )
            partition_path = posixpath.join(alerts_path, f"batch={batch_id}")
            tables.replace_table(build_alerts(new_ranges, buy_signals), partition_path)
            coverage.upsert(new_ranges.withColumn("batch", lit(batch_id).cast("long")))

    additions = scan_stream(spark, watchlists_path, schemas.WATCHLISTS, files_per_batch)
    return for_each_batch(additions, process_batch, checkpoint_path, interval)


def get_watch_start_dates(additions: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return the date ``days`` days before each symbol was first added to each watchlist.

    A null ``added_at`` makes the lookback unbounded.
    """
    since = coalesce(
        lookback_start_date(col("added_at"), days), lit("0001-01-01").cast("date")
    )
    return additions.groupBy(*_COVERAGE_KEY).agg(F.min(since).alias("since"))


def build_alerts(ranges: DataFrame, buy_signals: DataFrame) -> DataFrame:
    """Join watchlist symbols to Buy signals in ``[since, until)``. A null ``until`` is unbounded."""
    sharded, replicated = shard_by_demand(
        ranges, buy_signals, "watchlist_id", WATCHLISTS_PER_SHARD
    )
    in_range = in_date_range(col("date"), col("since"), date_sub("until", 1))
    return (
        sharded.join(replicated, ["symbol", "shard"])
        .filter(in_range)
        .select(*schemas.ALERTS.names)
    )


def scan_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts table, including the ``batch`` that emitted each alert."""
    if not tables.table_exists(spark, path):
        return tables.create_empty_df(spark, _STORED_ALERTS_SCHEMA)
    return spark.read.schema(_STORED_ALERTS_SCHEMA).parquet(path)
