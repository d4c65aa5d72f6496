"""Upsert new bars into the bars table and recompute only the affected analysis rows.

Both tables are partitioned by year and symbol bucket, and only affected partitions are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, lit

from barlab import schemas
from barlab.operators import bars
from barlab.operators.analysis import (
    analyze,
    get_earliest_changes,
    recompute_analysis,
    find_years_to_recompute,
)
from barlab.operators.ingest import ingest_with_lineage
from barlab.scaling.skew import BROADCAST_SPANS
from barlab.scaling.tasks import repartition_by_symbol
from barlab.sources import upserts
from barlab.sources.landing import scan_responses
from barlab.sources.scratch import Hold, checkpoint
from barlab.sources.tables import scan
from barlab.sources.upserts import KeyedTable

BROADCAST_SYMBOLS_PER_YEAR = 50_000

# One task can handle this many responses for a symbol, even if each contains its full history.
SKEW_RESPONSE_THRESHOLD = 16

# IDs are not comparable across download runs, so only a later fetch overwrites a stored bar.
_MERGE_ORDER_COLUMNS = ("fetched_at",)


class BarMerge:
    """An upsert of bars with lineage into the bars table, computed eagerly and saved by ``commit``.

    Update downstream tables before committing. If a run is interrupted between the two steps, the
    rerun detects the same changes and completes the work.

    If the incoming bars are already partitioned by symbol into the table's ``tasks`` partitions,
    the initial load needs no shuffle.
    """

    def __init__(
        self,
        incoming_df: DataFrame,
        bars_path: str,
        order: Sequence[str] = bars.DELIVERY_ORDER,
        hold: Hold = checkpoint,
        tasks: int | None = None,
    ) -> None:
        self.table = open_bars_table(incoming_df.sparkSession, bars_path)
        self._hold = hold
        existing_df = self.table.read([])
        if not self.table.is_empty():
            incoming_df = hold(incoming_df)
            symbol_years_df = incoming_df.select(
                "symbol", F.year("date").alias("year")
            ).distinct()
            existing_df = self._stored_in(symbol_years_df)
            tasks = self.table.tasks_for(existing_df, incoming_df)
        self._gathered = tasks is not None
        self.changes = hold(
            bars.detect_bar_changes(existing_df, incoming_df, order, tasks)
        )

    @property
    def revised(self) -> DataFrame:
        """The changes that insert a bar or update its values."""
        return self.changes.filter(col("action") != bars.CONFIRMED)

    def merged(self, partitions: Sequence[int]) -> DataFrame:
        """Return the post-commit bars. Only the given partitions are guaranteed complete."""
        return bars.apply_changes(self.table.read(partitions), self.revised)

    def renewed_analysis(self) -> DataFrame:
        """Recompute the affected analysis rows from the post-commit state of the bars."""
        required_df = self._within_reach()
        tasks = self.table.tasks_for(required_df, self.revised)
        return recompute_analysis(
            bars.apply_changes(required_df, self.revised, tasks), self.revised, tasks
        )

    def commit(self) -> None:
        """Upsert the changes into the bars table."""
        self.table.upsert(self.changes, gathered=self._gathered)

    def _within_reach(self) -> DataFrame:
        """Read a superset of the stored bars needed to recompute the analysis."""
        if self.table.is_empty():
            return self.table.read()
        existing_df = self.table.read_buckets_of(self.revised)
        return self._stored_in(find_years_to_recompute(existing_df, self.revised))

    def _stored_in(self, symbol_years_df: DataFrame) -> DataFrame:
        """Read a superset of the bars for the given symbols and years, without shuffling them.

        A daily load touches every symbol, but only its last year or two. Those years are read in
        full, years with only a few corrections are filtered with a broadcast semi join, and the
        rest are pruned.
        """
        keys_df = self._hold(symbol_years_df)
        partitions_agg = collect_set(self.table.partition_in(col("year")))
        sparse_years = []
        sparse_partitions = []
        dense_partitions = []
        for year, symbol_count, partition_ids in (
            keys_df.groupBy("year").agg(count("*"), partitions_agg).collect()
        ):
            if symbol_count <= BROADCAST_SYMBOLS_PER_YEAR:
                sparse_years.append(year)
                sparse_partitions += partition_ids
            else:
                dense_partitions += partition_ids
        sparse_keys_df = broadcast(keys_df.filter(col("year").isin(sparse_years)))
        sparse_bars_df = self.table.read(sparse_partitions).withColumn(
            "year", F.year("date")
        )
        matched_df = sparse_bars_df.join(
            sparse_keys_df, ["symbol", "year"], "left_semi"
        ).drop("year")
        return matched_df.unionByName(self.table.read(dense_partitions))


def open_bars_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the merged bars table."""
    return KeyedTable(spark, path, upserts.TRACKED_BARS_LAYOUT)


def open_analysis_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the incrementally updated analysis table."""
    return KeyedTable(spark, path, upserts.ANALYSIS_LAYOUT)


def load_history(
    spark: SparkSession, raw_path: str, bars_path: str, analysis_path: str | None = None
) -> None:
    """Backfill the merged bars table from raw history, and its analysis if a path is given."""
    raw_df = scan(spark, raw_path, schemas.RAW_BARS)
    table = open_bars_table(spark, bars_path)
    history_df = bars.deduplicate_with_lineage(raw_df, tasks=table.tasks_for(raw_df))
    if table.is_empty():
        table.upsert(history_df, gathered=True)
    else:
        BarMerge(history_df, bars_path).commit()
    if analysis_path is not None:
        analyze_all(spark, bars_path, analysis_path)


def analyze_all(spark: SparkSession, bars_path: str, analysis_path: str) -> None:
    """Analyze all merged bars and write the result in the layout used for incremental updates."""
    merged_df = open_bars_table(spark, bars_path).read()
    table = open_analysis_table(spark, analysis_path)
    table.upsert(
        analyze(repartition_by_symbol(merged_df, table.tasks_for(merged_df))),
        gathered=True,
    )


def merge_responses(
    spark: SparkSession, responses_path: str, bars_path: str
) -> DataFrame:
    """Merge responses into the bars table and return the upserted bars with their ``action``.

    The merge is idempotent and never deletes rows.
    """
    merge = _prepare_merge(spark, responses_path, bars_path)
    merge.commit()
    return merge.changes


def with_merge_actions(merged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add the ``action`` of each committed change to the merged bars, defaulting to ``KEPT``.

    Bars before their symbol's earliest change skip the join, at the cost of scanning twice.
    """
    join_keys = list(schemas.BAR_KEY)

    def with_action(df: DataFrame) -> DataFrame:
        return df.join(
            changes_df.select(*join_keys, "action"), join_keys, "left"
        ).fillna({"action": bars.KEPT})

    earliest_df = checkpoint(
        get_earliest_changes(changes_df).withColumnRenamed("symbol", "changed")
    )
    if earliest_df.count() > BROADCAST_SPANS:
        return with_action(merged_df)
    is_affected = (col("symbol") == col("changed")) & (
        col("date") >= col("renewed_from")
    )
    unaffected_df = merged_df.join(broadcast(earliest_df), is_affected, "left_anti")
    affected_df = merged_df.join(broadcast(earliest_df), is_affected, "left_semi")
    return with_action(affected_df).unionByName(
        unaffected_df.withColumn("action", lit(bars.KEPT))
    )


def merge_and_renew(
    spark: SparkSession, responses_path: str, bars_path: str, analysis_path: str
) -> DataFrame:
    """Merge responses into the bars table, update its analysis, and return the recomputed rows."""
    return commit_with_analysis(
        _prepare_merge(spark, responses_path, bars_path), analysis_path
    )


def commit_with_analysis(
    merge: BarMerge, analysis_path: str, hold: Hold = checkpoint
) -> DataFrame:
    """Recompute and upsert the affected analysis rows, commit the merge, and return those rows."""
    recomputed_df = hold(merge.renewed_analysis())
    open_analysis_table(recomputed_df.sparkSession, analysis_path).upsert(
        recomputed_df, gathered=True
    )
    merge.commit()
    return recomputed_df


def _prepare_merge(
    spark: SparkSession, responses_path: str, bars_path: str
) -> BarMerge:
    responses_df = scan_responses(spark, responses_path)
    incoming_df = ingest_with_lineage(
        responses_df, bars.find_skewed_symbols(responses_df, SKEW_RESPONSE_THRESHOLD)
    )
    return BarMerge(incoming_df, bars_path, _MERGE_ORDER_COLUMNS)
