"""Salting utilities for distributing skewed groups across tasks.

Adaptive query execution (AQE) splits join partitions that are large in bytes, but not next to an
aggregate, and it cannot detect that a small row will fan out into thousands or be compared with its
whole group. These helpers count groups first and salt only the large ones, in proportion to size.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barlab.sources.scratch import checkpoint

# Broadcast threshold in rows, for tables with a few small columns.
MAX_BROADCAST_ROWS = 200_000

# Broadcast threshold for (symbol, date range) rows, about 50 MB. Avoids shuffling the bars.
BROADCAST_SPANS = 1_000_000

TileFunction = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few partitions to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into the configured shuffle partition count, preventing AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs fall back to a shuffle join, where AQE splits skewed partitions.
    """
    return broadcast(df) if df.count() <= max_rows else df


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int, num_salts_col: str
) -> DataFrame:
    """Return the groups with more than ``rows_per_salt`` rows and the number of salts each needs.

    Left-join the result and pass ``num_salts_col`` to :func:`hash_salt` or :func:`explode_salts`.
    All other groups get a single salt and are not split.
    """
    size = col("count")
    skewed = df.groupBy(*keys).count().where(size > rows_per_salt)
    return broadcast_if_small(
        checkpoint(
            skewed.select(*keys, ceil(size / rows_per_salt).alias(num_salts_col))
        )
    )


def hash_salt(num_salts_col: str, key: str) -> Column:
    """Return a salt in ``[0, num_salts_col)``. Hashing keeps it deterministic across task retries."""
    return pmod(xxhash64(key), coalesce(num_salts_col, lit(1)))


def explode_salts(num_salts_col: str) -> Column:
    """Replicate a row for every salt that :func:`hash_salt` can produce."""
    return explode(sequence(lit(0), coalesce(num_salts_col, lit(1)) - 1))


def shard_by_demand(
    requests: DataFrame, rows: DataFrame, request_key: str, requests_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition requests and their symbols' rows by ``symbol`` and ``shard``.

    A symbol's requests are hashed into shards of about ``requests_per_shard``, and its rows are
    replicated to each shard. Rarely requested symbols get one shard; unrequested ones are dropped.
    """
    skewed_symbols = find_skewed_groups(
        requests, ["symbol"], requests_per_shard, "copies"
    )

    def assign_shards(df: DataFrame, shard: Column) -> DataFrame:
        sharded = (
            df.join(skewed_symbols, "symbol", "left")
            .withColumn("shard", shard)
            .drop("copies")
        )
        return repartition_without_coalescing(sharded, "symbol", "shard")

    requested_rows = rows.join(
        requests.select("symbol").distinct(), "symbol", "left_semi"
    )
    return assign_shards(requests, hash_salt("copies", request_key)), assign_shards(
        requested_rows, explode_salts("copies")
    )


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_size: int,
    compare: TileFunction,
    schema: str,
    item: str = "symbol",
) -> DataFrame:
    """Apply ``compare`` to two DataFrames in tiles of about ``tile_size`` rows per side.

    Every left-right pair within a group occurs in exactly one tile. ``compare`` can score a tile
    with a matrix product and return only the best matches, so the cross join is never materialized
    and no task holds a whole group. Both DataFrames are read twice.
    """
    left_skewed = find_skewed_groups(left, keys, tile_size, "down")
    right_skewed = find_skewed_groups(right, keys, tile_size, "across")

    def assign_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
        joined = df.join(left_skewed, list(keys), "left").join(
            right_skewed, list(keys), "left"
        )
        return joined.select(
            *df.columns, row.alias("tile_row"), column.alias("tile_column")
        )

    return apply_to_matching_groups(
        assign_tiles(left, hash_salt("down", item), explode_salts("across")),
        assign_tiles(right, explode_salts("down"), hash_salt("across", item)),
        [*keys, "tile_row", "tile_column"],
        compare,
        schema,
    )


def self_compare_in_tiles(
    items: DataFrame,
    keys: Sequence[str],
    tile_size: int,
    compare: TileFunction,
    schema: str,
    item: str = "symbol",
) -> DataFrame:
    """Compare a DataFrame with itself like :func:`compare_in_tiles`, for a symmetric measure.

    Only tiles on or above the diagonal are built, so each pair occurs in one tile instead of two,
    halving the shuffle. On the diagonal, ``compare`` receives the same object as both arguments.
    """

    def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
        row, column = tile[["tile_row", "tile_column"]].iloc[0]
        if row == column:
            return compare(tile, tile)
        left = tile[tile["part"] == row]
        right = tile[tile["part"] == column]
        return pd.DataFrame() if left.empty or right.empty else compare(left, right)

    tile_coords = {
        "tile_row": least("part", "other"),
        "tile_column": greatest("part", "other"),
    }
    return (
        items.join(
            find_skewed_groups(items, keys, tile_size, "parts"), list(keys), "left"
        )
        .select(
            *items.columns,
            hash_salt("parts", item).alias("part"),
            explode_salts("parts").alias("other"),
        )
        .withColumns(tile_coords)
        .groupBy(*keys, *tile_coords)
        .applyInPandas(compare_tile, schema)
    )


def apply_to_matching_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply a pandas function to cogroups with rows on both sides. Each must fit in one task."""

    def apply_if_matched(
        left_pdf: pd.DataFrame, right_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if left_pdf.empty or right_pdf.empty
            else func(left_pdf, right_pdf)
        )

    # Cogroup rejects columns with shared lineage as ambiguous; aliasing assigns new expression IDs.
    aliased_right = right.toDF(*right.columns)
    return (
        left.groupBy(*keys)
        .cogroup(aliased_right.groupBy(*keys))
        .applyInPandas(apply_if_matched, schema)
    )
