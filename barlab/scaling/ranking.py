"""Top-N selection and exact ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from barlab.sources.scratch import checkpoint

# Spark pads part file numbers to five digits; with more partitions the names would sort incorrectly.
MAX_SLICES = 100_000


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    group, regardless of skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group with all its columns."""
    return get_top_n_per_group(df, keys, order_by, 1).drop("position")


def rank_in_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    Intended for a few large groups, such as calendar months, or for a global ranking with no keys.
    A window would sort each group in one task. Instead, rows are range-partitioned and sorted, and
    only the partition counts are combined: at most one row per partition plus one per group, which
    bounds the broadcast. Keys must not be null and ``order_by`` must have no ties. The output
    partitions preserve the sort order.
    """
    sort_columns = [*keys, *order_by]
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_limit = [MAX_SLICES] if shuffle_partitions > MAX_SLICES else []
    sorted_rows = checkpoint(
        df.repartitionByRange(*partition_limit, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"slice": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    counts = sorted_rows.groupBy(*keys, "slice").agg(
        count("*").alias("rows"), F.max("row").alias("end")
    )
    group_window = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys,
        "slice",
        (F.sum("rows").over(group_window.orderBy("slice")) - col("end")).alias(
            "offset"
        ),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    position = (col("row") + col("offset")).alias("position")
    with_offsets = sorted_rows.join(broadcast(offsets), [*keys, "slice"])
    return with_offsets.select(*df.columns, position, "group_size")
