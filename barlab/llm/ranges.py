"""Exact, deterministic range partitioning into ranges of equal weight.

Spark's range partitioner samples the data, so its boundaries vary between runs. These boundaries are
computed from all rows and depend only on the data.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    from_json,
    get,
    lit,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from barlab.llm.columns import evaluate_once
from barlab.sources.scratch import checkpoint


@dataclass(frozen=True)
class RangeBounds:
    """The first key of each range, as an array literal, and the cumulative weight ``before`` it."""

    starts: Column
    before: list[int]

    def __len__(self) -> int:
        return len(self.before)

    def index_of(self, key: Column) -> Column:
        """Return the zero-based index of the range containing ``key``, using binary search."""
        steps = lit([1 << power for power in range(len(self).bit_length(), -1, -1)])

        def binary_search(target: Column) -> Column:
            def advance(low: Column, step: Column) -> Column:
                return when(
                    get(self.starts, low + step) <= target, low + step
                ).otherwise(low)

            return aggregate(steps, lit(0), advance)

        return evaluate_once(key, binary_search)


def compute_range_bounds(
    df: DataFrame, key: Column, weight: Column, num_ranges: int
) -> RangeBounds:
    """Compute bounds for up to ``num_ranges`` ranges of a struct key with roughly equal total weight.

    Weights must be positive. Equal keys stay in the same range, and null fields sort first. The
    driver collects one row per range and one per shuffle partition.
    """
    weights = df.groupBy(key.alias("key")).agg(F.sum(weight).alias("weight"))
    keys = checkpoint(
        weights.repartitionByRange("key").withColumn("slice", spark_partition_id())
    )
    partition_weights = dict(keys.groupBy("slice").sum("weight").collect())
    *offsets, total_weight = accumulate(
        (
            partition_weights.get(index, 0)
            for index in range(max(partition_weights, default=0) + 1)
        ),
        initial=0,
    )

    running_weight = F.sum("weight").over(Window.partitionBy("slice").orderBy("key"))
    preceding_weight = (
        long_array_literal(offsets)[col("slice")] + running_weight - col("weight")
    )
    bounds = (
        keys.withColumn("before", preceding_weight)
        .groupBy(floor(col("before") * (num_ranges / max(total_weight, 1))))
        .agg(F.min("before").alias("before"), to_json(F.min("key")).alias("key"))
    )
    bounds = sorted(bounds.select("before", "key").collect())
    start_keys_json = lit(f"[{','.join(row.key for row in bounds)}]")
    return RangeBounds(
        from_json(start_keys_json, ArrayType(keys.schema["key"].dataType)),
        [row.before for row in bounds],
    )


def long_array_literal(values: list[int]) -> Column:
    """Build an ``array<long>`` literal from JSON to avoid one JVM call per element."""
    return from_json(lit(str(values)), "array<long>")
