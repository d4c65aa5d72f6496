"""Upserts into plain partitioned Parquet tables.

Tables are partitioned by period and hash bucket, so correcting a bar rewrites only one year of data
for a few symbols. The session setting ``spark.barlab.buckets`` sets the bucket count of a new
table; the default is one bucket per four cluster cores.

An upsert rewrites only the affected partitions, using Spark's dynamic partition overwrite. That
overwrite deletes a partition before moving its replacement in, so the new data is first written to
a journal folder inside the table. The overwrite copies only the smallest file of each partition;
the remaining files are then moved in. An interrupted upsert is recovered the next time the table is
opened, so a failure at any point loses no data. Concurrent writers are not supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from barlab import schemas
from barlab.scaling.skew import BROADCAST_SPANS
from barlab.scaling.tasks import tasks_for
from barlab.sources.files import Folder, ManagedFolder
from barlab.sources.scratch import COMPRESSION, Hold, staging
from barlab.sources.tables import (
    JOURNAL,
    PENDING,
    create_empty_df,
    list_pending_journal_entries,
)

BUCKETS_SETTING = "spark.barlab.buckets"

_APPLIED = "_APPLIED"
_OVERWRITTEN = "_OVERWRITTEN"
_EMPTIED_MARKER_PREFIX = "_EMPTIED_"
_BUCKETS_MARKER_PREFIX = "_BUCKETS_"
_DATA_FILE_GLOB = "part-*.parquet"

# Marker suffix for tables bucketed with Spark's shuffle hash. Other tables use xxhash64.
_SHUFFLE_HASH = "_murmur3"

# Partitions whose files average fewer rows than this are compacted when they are rewritten.
_ROWS_PER_FILE = 2000


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, primary key and partitioning, which must be derivable from the key.

    ``period_sql`` is an integer SQL expression. Without ``bucket_by``, each period has one bucket.
    """

    schema: StructType
    key: Sequence[str]
    period: str = "year"
    period_sql: str = "year(date)"
    bucket_by: str | None = "symbol"


TRACKED_BARS_LAYOUT = TableLayout(schemas.TRACKED_BARS, schemas.BAR_KEY)
ANALYSIS_LAYOUT = TableLayout(schemas.ANALYSIS, schemas.BAR_KEY)


class KeyedTable:
    """A writable table with one row per key, created by the first upsert.

    Each partition has an integer ID: ``period * buckets + bucket``.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self._journal = self._folder.child(JOURNAL)
        bucket_spec = self._settle_buckets()
        self.buckets = int(bucket_spec.removesuffix(_SHUFFLE_HASH))
        self._hash = F.hash if bucket_spec.endswith(_SHUFFLE_HASH) else xxhash64
        for entry in list_pending_journal_entries(self._folder):
            self._apply(entry)

    def is_empty(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self._folder.has(f"{self.layout.period}=*")

    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is stale after an upsert."""
        return self._read(
            f"{self.layout.period} * {self.buckets}L + bucket", partition_ids
        )

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that the rows of ``df`` hash to, across all periods."""
        bucket_rows = (
            [] if self.is_empty() else df.select(self._bucket()).distinct().collect()
        )
        return self._read("bucket", [bucket for (bucket,) in bucket_rows])

    def partition_in(self, period: Column) -> Column:
        """Return the partition ID expression for a row's bucket in the given period."""
        return period.cast("long") * self.buckets + self._bucket()

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs for the keys in ``df``."""
        id_rows = (
            df.select(self.partition_in(expr(self.layout.period_sql)))
            .distinct()
            .collect()
        )
        return [partition_id for (partition_id,) in id_rows]

    def tasks_for(self, *stored_dfs: DataFrame) -> int:
        """Return a task count for the inputs so a shuffle by symbol gives each task one bucket."""
        return math.ceil(tasks_for(*stored_dfs) / self.buckets) * self.buckets

    def upsert(
        self,
        updates: DataFrame,
        withdrawn: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Insert or replace rows by key, and delete existing rows whose keys are in ``withdrawn``.

        Unless the table is empty, both DataFrames are evaluated several times, so materialize
        expensive ones first. Set ``gathered`` to avoid another shuffle if ``updates`` is already
        hash-partitioned into :meth:`tasks_for` partitions.
        """
        key = list(self.layout.key)
        updates = updates.select(*self.layout.schema.names)
        clustered = (
            updates if gathered and self._hash is F.hash else self._gather(updates)
        )
        changed_keys = updates.select(key)
        if withdrawn is not None:
            changed_keys = changed_keys.union(withdrawn.select(key))
        affected_ids = [] if self.is_empty() else self.partitions_of(changed_keys)
        existing_ids = {
            pid for pid in affected_ids if self._partition(self._folder, pid).exists()
        }
        if not existing_ids:
            self._overwrite_partitions(clustered)
            return

        existing = self.read(affected_ids)
        entry = ManagedFolder(self._journal, "upsert")
        num_files = sum(
            self._partition(self._folder, pid).count(_DATA_FILE_GLOB)
            for pid in existing_ids
        )
        needs_compaction = existing.count() < _ROWS_PER_FILE * num_files
        with staging(self.spark, "spans") as materialize:
            retained = (
                None
                if needs_compaction
                else self._kept_in_place(existing, changed_keys, materialize)
            )
            if retained is None:
                merged = self._gather(
                    existing.join(changed_keys, key, "left_anti").unionByName(updates)
                )
            else:
                merged = retained.unionByName(clustered)
            self._writer(merged).mode("append").parquet(entry.path)
            for pid in existing_ids:
                if not self._partition(entry, pid).exists():
                    entry.mark(f"{_EMPTIED_MARKER_PREFIX}{pid}")
            entry.mark(PENDING)
            self._apply(entry)
            entry.delete()

    def _kept_in_place(
        self, existing: DataFrame, changed_keys: DataFrame, materialize: Hold
    ) -> DataFrame | None:
        """Return the unchanged rows with minimal shuffling, or None if a full shuffle is needed.

        Rows outside a symbol's range of changed keys come directly from the scan. Within the range,
        keys are compared first, and full rows are shuffled only for ranges that retain some rows.
        """
        key = list(self.layout.key)
        if key[:-1] != [self.layout.bucket_by]:
            return None
        bucket_key, range_key = map(col, key)
        in_range = (bucket_key == col("_owner")) & range_key.between(
            col("_first"), col("_last")
        )

        def get_ranges(df: DataFrame) -> DataFrame:
            bounds = F.min(range_key).alias("_first"), F.max(range_key).alias("_last")
            return materialize(df.groupBy(bucket_key.alias("_owner")).agg(*bounds))

        def get_retained_rows(ranges: DataFrame) -> DataFrame:
            rows_in_range = existing.join(broadcast(ranges), in_range, "left_semi")
            keys_to_remove = changed_keys.join(broadcast(ranges), in_range, "left_semi")
            return rows_in_range.join(keys_to_remove, key, "left_anti")

        ranges = get_ranges(changed_keys)
        if ranges.count() > BROADCAST_SPANS:
            return None
        out_of_range = existing.join(broadcast(ranges), in_range, "left_anti")
        return out_of_range.unionByName(
            self._gather(get_retained_rows(get_ranges(get_retained_rows(ranges))))
        )

    def _apply(self, entry: Folder) -> None:
        to_copy = [entry.child(name).path for name in entry.names(_DATA_FILE_GLOB)]
        to_move = []
        for period in entry.names(f"{self.layout.period}=*"):
            for bucket in entry.child(period).names("bucket=*"):
                source, target = (
                    root.child(f"{period}/{bucket}") for root in (entry, self._folder)
                )
                smallest, *remaining = source.names_by_size(_DATA_FILE_GLOB)
                to_copy.append(source.child(smallest).path)
                to_move += [(source, name, target) for name in remaining]
        # Repeating the overwrite would delete any files already moved out of the journal entry.
        if not entry.has(_OVERWRITTEN):
            schema = self.layout.schema
            if to_copy:
                self._overwrite_partitions(
                    self.spark.read.schema(schema).parquet(*to_copy)
                )
            # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
            for marker in entry.names(f"{_EMPTIED_MARKER_PREFIX}*"):
                partition = self._partition(
                    self._folder, int(marker.removeprefix(_EMPTIED_MARKER_PREFIX))
                )
                create_empty_df(self.spark, schema).write.mode("overwrite").parquet(
                    partition.path
                )
            entry.mark(_OVERWRITTEN)
        for source, name, target in to_move:
            source.move(name, target)
        entry.rename(PENDING, _APPLIED)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self._folder.path)

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, splitting large partitions across tasks and files."""
        partition_cols = self._levels()
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .select(*df.columns)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = self._levels()
        return (
            df.select(*self.layout.schema.names)
            .withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, *self.layout.key)
            .write.option("compression", COMPRESSION)
            .partitionBy(*partition_cols)
        )

    def _levels(self) -> dict[str, Column]:
        return {
            self.layout.period: expr(self.layout.period_sql),
            "bucket": self._bucket(),
        }

    def _read(self, filter_expr: str, filter_values: Sequence[int] | None) -> DataFrame:
        schema = self.layout.schema
        if self.is_empty() or (filter_values is not None and not filter_values):
            return create_empty_df(self.spark, schema)
        partition_fields = [
            StructField(name, schemas.INT) for name in (self.layout.period, "bucket")
        ]
        df = self.spark.read.schema(StructType([*schema, *partition_fields])).parquet(
            self._folder.path
        )
        if filter_values:
            df = df.filter(
                f"{filter_expr} IN ({', '.join(map(str, set(filter_values)))})"
            )
        return df.select(*schema.names)

    def _bucket(self) -> Column:
        return pmod(self._hash(self.layout.bucket_by or lit(0)), lit(self.buckets))

    def _partition(self, parent: Folder, partition_id: int) -> Folder:
        period, bucket = divmod(partition_id, self.buckets)
        return parent.child(f"{self.layout.period}={period}/bucket={bucket}")

    def _settle_buckets(self) -> str:
        """Read or create the marker that fixes the bucket count and hash for the table's lifetime."""
        for marker in self._folder.names(f"{_BUCKETS_MARKER_PREFIX}*"):
            return marker.removeprefix(_BUCKETS_MARKER_PREFIX)
        if self._folder.has("*.parquet") or not self.is_empty():
            raise ValueError(
                f"{self._folder.path} is not divided into buckets: cannot upsert"
            )
        default_buckets = max(1, self.spark.sparkContext.defaultParallelism // 4)
        num_buckets = (
            int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
            if self.layout.bucket_by
            else 1
        )
        self._folder.mark(f"{_BUCKETS_MARKER_PREFIX}{num_buckets}{_SHUFFLE_HASH}")
        return f"{num_buckets}{_SHUFFLE_HASH}"
