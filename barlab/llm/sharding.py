"""Shard documents into contiguous ranges of a Hilbert curve over their metadata.

Neighbours on the curve are close in every dimension, so each shard covers a narrow range of languages,
sources and lengths, and a filter on any of them can skip most files using their statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    col,
    expr,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from barlab.llm.columns import evaluate_once, text_key, unique_column_name
from barlab.llm.ranges import compute_range_bounds, long_array_literal
from barlab.sources.scratch import staging

DIMENSIONS = ("lang", "source", "n_chars")

# A hypercube has 2 ** dimensions corners, and beyond this limit the curve loses locality anyway.
_MAX_DIMENSIONS = 10

_HILBERT_STATE_SCHEMA = "struct<index: long, entry: long, turn: int>"


def assign_shards(
    docs: DataFrame, shards: int, dimensions: Sequence[str] = DIMENSIONS, bits: int = 8
) -> DataFrame:
    """Add each row's ``curve`` index, zero-based ``shard`` and consecutive ``slot`` in that shard.

    Each dimension is split into up to ``2 ** bits`` equal-frequency buckets in its sort order, with
    nulls first. Shard sizes differ by at most one row, so a skewed source or bucket spans several
    shards, and some are empty if there are fewer rows than shards. Within a grid cell, identical
    texts are adjacent and ordered by ``doc_id``; duplicate rows get distinct slots. The three columns
    overwrite any with the same names, and other columns pass through. The texts are shuffled once,
    into equally sized range partitions.
    """
    if (
        shards < 1
        or len(dimensions) > _MAX_DIMENSIONS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"needs a shard, and 1 to 63 bits over up to {_MAX_DIMENSIONS} dimensions"
        )
    spark = docs.sparkSession
    point = struct(
        *[struct(docs[name]).alias(f"d{i}") for i, name in enumerate(dimensions)]
    )
    axes = range(len(dimensions))
    with staging(spark, "sharding") as materialize:
        keys = materialize(docs.select(point.alias("point"), text_key(), "doc_id"))
        total_rows = max(keys.count(), 1)
        axis_bounds = [
            compute_range_bounds(keys, col(f"point.d{i}"), lit(1), 1 << bits)
            for i in axes
        ]

        def compute_curve_index(point: Column) -> Column:
            coordinates = [
                long_array_literal(
                    [(offset << bits) // total_rows for offset in bounds.before]
                )[bounds.index_of(point[f"d{i}"])]
                for i, bounds in enumerate(axis_bounds)
            ]
            return hilbert_index(coordinates, bits).alias("curve")

        sort_key = struct("curve", "text_key", "doc_id")
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ranges = compute_range_bounds(
            keys.select("*", compute_curve_index(col("point"))),
            sort_key,
            lit(1),
            num_partitions,
        )

    range_col = unique_column_name(docs, "run")
    sort_key = struct("curve", text_key(), "doc_id")
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(sort_key)) - 1
    )
    return (
        docs.withColumn("curve", compute_curve_index(point))
        .withColumn(range_col, ranges.index_of(sort_key))
        .repartitionById(max(len(ranges), 1), range_col)
        .withColumn(
            "slot", long_array_literal(ranges.before)[col(range_col)] + index_in_range
        )
        .withColumn("shard", expr(f"int(slot * {shards} div {total_rows})"))
        .withColumn(
            "slot", expr(f"slot - (shard * {total_rows}L + {shards - 1}) div {shards}")
        )
        .drop(range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` as Parquet partitioned by shard, and read it back.

    The path must not exist yet. Each file holds a contiguous range of its shard, in slot order.
    """
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates are less than ``2 ** bits``.

    Each bit, most significant first, selects a corner of the current hypercube. The curve visits the
    corners in Gray code order, reflected to start at ``entry`` and rotated by ``turn`` axes, and each
    corner's subcube has a new orientation. See Hamilton, "Compact Hilbert indices" (2006).
    """
    num_axes = len(coordinates)
    gray_codes = [rank ^ rank >> 1 for rank in range(1 << num_axes)]
    ranks = long_array_literal(
        sorted(range(len(gray_codes)), key=gray_codes.__getitem__)
    )
    # Lookup tables for each subcube's entry corner and axis rotation, in traversal order.
    steps = [(rank - 1) | 1 for rank in range(1, len(gray_codes))]
    entry_corners = long_array_literal([0, *(gray_codes[step - 1] for step in steps)])
    rotations = long_array_literal(
        [1, *((step ^ (step + 1)).bit_length() for step in steps)]
    )

    def rotate_left(corner: Column, shift: Column) -> Column:
        shifted = call_function("shiftleft", corner, shift)
        return (shifted % len(gray_codes)).bitwiseOR(shiftright(shifted, num_axes))

    def encode_point(point: Column) -> Column:
        def update_state(state: Column, level: Column) -> Column:
            corner = sum(
                bit_get(point[i], level).cast("long") * (1 << i)
                for i in range(num_axes)
            )
            rank = ranks[
                rotate_left(corner.bitwiseXOR(state["entry"]), num_axes - state["turn"])
            ]
            return struct(
                shiftleft(state["index"], num_axes) + rank,
                state["entry"].bitwiseXOR(
                    rotate_left(entry_corners[rank], state["turn"])
                ),
                (state["turn"] + rotations[rank]) % num_axes,
            ).cast(_HILBERT_STATE_SCHEMA)

        initial_state = struct(lit(0), lit(0), lit(0)).cast(_HILBERT_STATE_SCHEMA)
        return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, update_state)[
            "index"
        ]

    return evaluate_once(array(*coordinates), encode_point)
