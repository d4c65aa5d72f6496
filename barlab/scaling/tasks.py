"""Partition sizing by row count for per-symbol processing.

Adaptive query execution coalesces partitions by compressed size. Bars compress well, and a task
buffers its rows once per sort and aggregate, so it needs many times that size in memory.
The session setting ``spark.barlab.rowsPerTask`` sets a target row count per task instead.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.barlab.rowsPerTask"
ROWS_PER_TASK = 1_000_000

# Minimum number of rows that justifies using another core.
_ROWS_PER_CORE = 25_000

# Spark setting for the maximum number of partitions a shuffle writes without buffering rows first.
_BYPASS_MERGE_SETTING = "spark.shuffle.sort.bypassMergeThreshold"


def tasks_for(*dfs: DataFrame) -> int:
    """Return the task count for the total rows of the DataFrames, which must be cheap to count."""
    return _choose_task_count(dfs[0].sparkSession, sum(df.count() for df in dfs))


def repartition_by_symbol(df: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Repartition by symbol into ``num_tasks`` partitions, or let Spark choose if omitted."""
    return (
        df.repartition(num_tasks, "symbol") if num_tasks else df.repartition("symbol")
    )


def repartition_if_oversized(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by key if its size-based input splits have too many rows to sort.

    Above the bypass merge threshold, the shuffle itself buffers all rows of each map task. The
    partition count is capped at that threshold, provided it still exceeds the number of splits.
    """
    spark = df.sparkSession
    num_rows = df.count()
    num_splits = df.rdd.getNumPartitions()
    if _min_task_count(spark, num_rows) <= num_splits:
        return df
    num_tasks = _choose_task_count(spark, num_rows)
    bypass_threshold = int(spark.conf.get(_BYPASS_MERGE_SETTING, "200"))
    return df.repartition(
        (
            min(num_tasks, bypass_threshold)
            if num_splits < bypass_threshold
            else num_tasks
        ),
        *keys,
    )


def _choose_task_count(spark: SparkSession, num_rows: int) -> int:
    num_cores = min(spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_CORE)
    return max(1, _min_task_count(spark, num_rows), num_cores)


def _min_task_count(spark: SparkSession, num_rows: int) -> int:
    return math.ceil(
        num_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
