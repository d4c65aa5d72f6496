"""A streaming query that monitors each Buy signal's published target and stop loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from barlab import schemas
from barlab.operators.analysis import get_earliest_changes
from barlab.operators.selection import filter_signal
from barlab.operators.trades import (
    ENTRY_COLUMNS,
    convert_to_entries,
    add_first_touch_exit,
    add_trade_outcomes,
)
from barlab.settings import BUY, LOSS, OPEN, WIN
from barlab.sources.scratch import Hold
from barlab.sources.tables import FILES_PER_BATCH, scan_stream
from barlab.sources.upserts import KeyedTable, TableLayout
from barlab.streaming.batches import for_each_batch, with_staging
from barlab.streaming.quotes import merge_batch

TRADES_LAYOUT = TableLayout(
    schemas.MONITORED_TRADES,
    key=["symbol", "entry_date"],
    period_sql="year(entry_date)",
)


def keep_trades(
    spark: SparkSession,
    raw_path: str,
    bars_path: str,
    trades_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update the bars and trade statuses. Corrections can delete or reopen trades.

    Trades that closed before their symbol's earliest changed date are unaffected. Trades still open
    on that date had hit neither target nor stop, so only bars from that date on are rescanned.
    Buckets without a changed symbol are not read.
    """

    @with_staging
    def process_batch(batch: DataFrame, materialize: Hold) -> None:
        merge = merge_batch(batch, bars_path, materialize)
        table = KeyedTable(batch.sparkSession, trades_path, TRADES_LAYOUT)
        required_cols = [
            *schemas.BAR_KEY,
            "high",
            "low",
            "close",
            "signal",
            "target",
            "stop_loss",
        ]
        recomputed = materialize(merge.renewed_analysis().select(required_cols))

        change_date = col("renewed_from")
        existing = table.read_buckets_of(merge.revised)
        candidates = existing.join(get_earliest_changes(merge.revised), "symbol")
        affected = candidates.filter(
            isnull("exit_date") | (col("exit_date") >= change_date)
        )
        open_entries = affected.filter(col("entry_date") < change_date).select(
            *ENTRY_COLUMNS
        )
        entries = open_entries.union(convert_to_entries(filter_signal(recomputed, BUY)))

        table.upsert(
            materialize(compute_trade_statuses(entries, recomputed)), withdrawn=affected
        )
        merge.commit()

    raw_bars = scan_stream(spark, raw_path, schemas.RAW_BARS, files_per_batch)
    return for_each_batch(raw_bars, process_batch, checkpoint_path, interval)


def compute_trade_statuses(entries: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each entry's ``status`` (target, stop or open), plus exit date and return if closed."""
    outcome = col("outcome")
    status = (
        when(outcome == WIN, "target").when(outcome == LOSS, "stop").otherwise("open")
    )
    return add_trade_outcomes(add_first_touch_exit(entries, bars)).select(
        *ENTRY_COLUMNS,
        status.alias("status"),
        when(outcome != OPEN, col("exit_date")).alias("exit_date"),
        when(outcome != OPEN, col("trade_return")).alias("trade_return"),
    )
