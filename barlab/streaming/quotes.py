"""Streaming queries that update the analysis, weekly candles and quote board from raw bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    date_sub,
    desc,
    explode,
    get,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from barlab import schemas
from barlab.functions.numbers import pct_change
from barlab.functions.periods import WEEKLY, week_end
from barlab.jobs.merge import BarMerge, commit_with_analysis, open_bars_table
from barlab.operators.bars import DELIVERY_ORDER, deduplicate_with_lineage
from barlab.operators.resample import build_period_candles
from barlab.scaling.ranking import get_first_per_group, get_top_n_per_group
from barlab.sources.scratch import Hold
from barlab.sources.tables import FILES_PER_BATCH, scan_stream
from barlab.sources.upserts import KeyedTable, TableLayout
from barlab.streaming.batches import for_each_batch, with_staging

CANDLES_LAYOUT = TableLayout(schemas.CANDLES, schemas.BAR_KEY)
QUOTE_BOARD_LAYOUT = TableLayout(
    schemas.QUOTE_BOARD, key=["symbol"], period="period", period_sql="0"
)


def keep_analysis(
    spark: SparkSession,
    raw_path: str,
    bars_path: str,
    analysis_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update the bars and analysis tables, handling corrections and backfills."""

    @with_staging
    def process_batch(batch: DataFrame, materialize: Hold) -> None:
        commit_with_analysis(
            merge_batch(batch, bars_path, materialize), analysis_path, materialize
        )

    raw_bars = scan_stream(spark, raw_path, schemas.RAW_BARS, files_per_batch)
    return for_each_batch(raw_bars, process_batch, checkpoint_path, interval)


def keep_weekly_candles(
    spark: SparkSession,
    raw_path: str,
    bars_path: str,
    candles_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update the bars and weekly candles tables.

    A correction can lower a high or a volume, so each affected week is recomputed from its bars.
    """

    @with_staging
    def process_batch(batch: DataFrame, materialize: Hold) -> None:
        merge = merge_batch(batch, bars_path, materialize)
        weeks = merge.revised.select("symbol", week_end("date").alias("week"))
        week_bounds = weeks.withColumn(
            "date", explode(array(date_sub("week", 6), "week"))
        )
        bars = merge.merged(merge.table.partitions_of(week_bounds)).withColumn(
            "week", week_end("date")
        )
        candles = build_period_candles(
            bars.join(weeks, ["symbol", "week"], "left_semi"), [WEEKLY]
        )
        KeyedTable(batch.sparkSession, candles_path, CANDLES_LAYOUT).upsert(
            materialize(candles)
        )
        merge.commit()

    raw_bars = scan_stream(spark, raw_path, schemas.RAW_BARS, files_per_batch)
    return for_each_batch(raw_bars, process_batch, checkpoint_path, interval)


def keep_quote_board(
    spark: SparkSession,
    raw_path: str,
    board_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Incrementally update each symbol's latest close and daily return.

    Bars are never deleted, so the only state needed is the latest two bars per symbol.
    """

    @with_staging
    def process_batch(batch: DataFrame, materialize: Hold) -> None:
        board = KeyedTable(batch.sparkSession, board_path, QUOTE_BOARD_LAYOUT)
        incoming = materialize(_get_latest_two_bars(deduplicate_with_lineage(batch)))
        existing = (
            board.read()
            .join(incoming, "symbol", "left_semi")
            .select(inline("newest_bars"))
        )
        latest_first = [desc(name) for name in DELIVERY_ORDER]
        deduplicated = get_first_per_group(
            existing.unionByName(incoming), schemas.BAR_KEY, latest_first
        )
        board.upsert(materialize(build_quote_board(deduplicated)))

    raw_bars = scan_stream(spark, raw_path, schemas.RAW_BARS, files_per_batch)
    return for_each_batch(raw_bars, process_batch, checkpoint_path, interval)


def merge_batch(batch: DataFrame, bars_path: str, materialize: Hold) -> BarMerge:
    """Deduplicate raw bars and prepare their merge, aligning tasks with the table's buckets."""
    num_tasks = open_bars_table(batch.sparkSession, bars_path).tasks_for(batch)
    return BarMerge(
        deduplicate_with_lineage(batch, tasks=num_tasks),
        bars_path,
        hold=materialize,
        tasks=num_tasks,
    )


def build_quote_board(bars: DataFrame) -> DataFrame:
    """Build one quote board row per symbol from tracked bars that are unique by symbol and date."""
    sorted_bars = sort_array(
        collect_list(struct(*schemas.TRACKED_BARS.names)), asc=False
    )
    latest = get("newest_bars", 0)
    previous = get("newest_bars", 1)
    return (
        _get_latest_two_bars(bars)
        .groupBy("symbol")
        .agg(sorted_bars.alias("newest_bars"))
        .select(
            "symbol",
            *(latest[name].alias(name) for name in ("date", "close", "volume")),
            *(previous[name].alias(f"prev_{name}") for name in ("date", "close")),
            pct_change(latest["close"], previous["close"]).alias("daily_return"),
            "newest_bars",
        )
    )


def _get_latest_two_bars(bars: DataFrame) -> DataFrame:
    return get_top_n_per_group(bars, ["symbol"], [desc("date")], 2).drop("position")
