"""Test the large-group algorithms with thresholds low enough for small data to exercise them."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from barlab.scaling.graphs import find_chain_ends, find_connected_components
from barlab.scaling.medians import compute_exact_medians
from barlab.scaling.ranking import rank_in_large_groups
from barlab.scaling.skew import compare_in_tiles, shard_by_demand


def test_medians_are_exact_after_many_passes(spark):
    normal = np.random.default_rng(5).normal
    groups = {
        "odd": normal(size=2001).tolist(),
        "even with outliers": [*normal(size=1998).tolist(), 1e12, -1e30],
        "mostly ties": [0.0] * 900 + normal(size=300).tolist(),
        "split middle": [-5.0] * 50 + [7.0] * 50,
        "infinite": [float("inf"), float("-inf"), *normal(size=31).tolist()],
        "single": [4.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    input_df = spark.createDataFrame([*rows, ("nothing", None)], "key string, x double")
    medians = dict(compute_exact_medians(input_df, ["key"], "x", sortable=3).collect())
    assert medians == {key: statistics.median(group) for key, group in groups.items()}


def test_ranks_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = (
        spark.range(5000)
        .select("id", (col("id") % 10 == 0).alias("key"))
        .repartition(3)
    )
    ranked_df = rank_in_large_groups(input_df, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    result = ranked_df.toPandas().sort_values("id")
    assert result["task"].value_counts().max() < 1500
    assert (result["position"] == result.groupby("key").cumcount() + 1).all()
    assert (result["group_size"] == result["key"].map({True: 500, False: 4500})).all()


def test_find_chain_ends_resolves_long_chains_and_excludes_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)] + [(200, 35)]
    cycle_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    ends = find_chain_ends(
        spark.createDataFrame(chain_edges + cycle_edges, "node int, next int")
    ).collect()
    assert sorted(ends) == [(node, 70, 70 - node) for node in range(70)] + [
        (200, 70, 36)
    ]


def test_connected_components_span_long_paths_and_are_computed_per_key(spark):
    nodes = random.Random(2).sample(range(120), 120)
    paths = [(0, nodes[:80]), (0, nodes[80:]), (1, nodes[70:90])]
    edges = [
        (key, *edge) for key, path in paths for edge in zip(path, path[1:] + path[-1:])
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "k int, node int, other int"), ["k"]
    )
    expected = [
        (key, node, min(path))
        for key, path in paths
        for node in path
        if node != min(path)
    ]
    assert sorted(roots_df.collect()) == sorted(expected)


def test_shard_by_demand_salts_only_hot_keys(spark):
    symbol_col = when(col("id") < 3, "RARE").otherwise("HOT").alias("symbol")
    symbols_df = spark.createDataFrame(
        [("HOT",), ("RARE",), ("UNASKED",)], "symbol string"
    )
    salted_df, replicated_df = shard_by_demand(
        spark.range(1003).select("id", symbol_col), symbols_df, "id", 20
    )
    assert dict(replicated_df.groupBy("symbol").count().collect()) == {
        "HOT": 50,
        "RARE": 1,
    }
    joined_df = salted_df.join(replicated_df, ["symbol", "shard"]).withColumn(
        "task", spark_partition_id()
    )
    joined_df = joined_df.toPandas()
    assert sorted(joined_df["id"]) == list(range(1003))
    assert joined_df["task"].value_counts().max() < 300


@pytest.mark.parametrize("tile_rows", [1, 10])
def test_tiles_have_bounded_size_and_cover_each_pair_once(spark, tile_rows):
    def summarize_tile(left, right):
        return left[["symbol"]].assign(met=right["symbol"].sum(), n=len(right))

    input_df = spark.range(30).select(
        col("id").alias("symbol"), (col("id") < 2).alias("key")
    )
    schema = "symbol long, met long, n int"
    result = compare_in_tiles(
        input_df, input_df, ["key"], tile_rows, summarize_tile, schema
    ).toPandas()
    assert (
        result.groupby("symbol")["met"].sum().tolist()
        == [1] * 2 + [sum(range(2, 30))] * 28
    )
    assert result["n"].max() < tile_rows + 8
