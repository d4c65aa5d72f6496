"""Exact medians of groups that are too large for one task.

Spark's ``median`` collects all of a group's values in one task. This module uses histogram-based
selection instead: each pass counts the remaining candidates in equal-width bins and keeps only the
bin containing the target rank. Counts are aggregated map-side, and each pass narrows the range by a
factor of a few thousand, so three or four passes are enough for trillions of values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    try_divide,
    when,
)

from barlab.sources.scratch import checkpoint

HISTOGRAM_BINS = 4096
MAX_VALUES_TO_SORT = 50_000
MAX_BROADCAST_SEARCHES = 200_000


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, sortable: int = MAX_VALUES_TO_SORT
) -> DataFrame:
    """Return the keys and exact ``median`` of each group that has a non-null value.

    A search switches to sorting once at most ``sortable`` candidates remain. The input is read once
    per pass, so it should be materialized. Keys must not be null.
    """
    keys = list(keys)
    values = df.select(*keys, col(column).alias("value")).filter(
        col("value").isNotNull()
    )
    size = col("candidates")
    middle_ranks = array_distinct(array(floor((size + 1) / 2), floor(size / 2) + 1))
    searches = checkpoint(
        _compute_value_ranges(values, keys)
        .withColumn("middle", explode(middle_ranks))
        .withColumn("rank", col("middle"))
    )
    needs_narrowing = (size > sortable) & (col("low") < col("high"))
    while True:
        num_searches, num_pending = searches.agg(
            count("*"), count_if(needs_narrowing)
        ).first()
        search_ranges = (
            broadcast(searches) if num_searches <= MAX_BROADCAST_SEARCHES else searches
        )
        narrowed = _narrow_search_ranges(values, search_ranges, keys, sortable)
        if not num_pending:
            return narrowed.groupBy(*keys).agg(avg("low").alias("median"))
        searches = checkpoint(narrowed)


def _compute_value_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        count("*").alias("candidates"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _narrow_search_ranges(
    values: DataFrame, searches: DataFrame, keys: list[str], sortable: int
) -> DataFrame:
    """Run one pass, narrowing each search range to the bin containing its target rank."""
    value = col("value")
    low = col("low")
    high = col("high")
    size = col("candidates")
    rank = col("rank")
    num_preceding = col("before")
    # Each bound gets its own bin, so a pass makes progress even if the bounds are infinite.
    bin_key = (
        when(size <= sortable, value)
        .when(value == low, -1)
        .when(value == high, HISTOGRAM_BINS + 1)
        .otherwise(
            floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * HISTOGRAM_BINS)
        )
    )
    candidates = values.join(searches, keys).filter(value.between(low, high))
    bins = _compute_value_ranges(
        candidates.withColumn("cell", bin_key), [*keys, "middle", "rank", "cell"]
    )
    cumulative_window = Window.partitionBy(*keys, "middle").orderBy("low")
    return (
        bins.withColumn("before", F.sum(size).over(cumulative_window) - size)
        .filter((num_preceding < rank) & (rank <= num_preceding + size))
        .select(
            *keys,
            "candidates",
            "low",
            "high",
            "middle",
            (rank - num_preceding).alias("rank"),
        )
    )
