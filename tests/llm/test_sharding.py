"""Tests for Hilbert curve indexing and shard assignment."""

import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftright

from barlab.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    normalize_row_order,
    table,
    add_conflicting_columns,
)


def assert_balanced_ordered_shards(rows, num_shards):
    """Assert slots are contiguous, shard sizes differ by at most one, and Hilbert order holds."""
    indices_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert (
            row.slot == len(indices_by_shard[row.shard]) and 0 <= row.shard < num_shards
        )
        indices_by_shard[row.shard].append(row.curve)
    shard_sizes = [len(indices_by_shard[shard]) for shard in range(num_shards)]
    indices = [
        index for shard in range(num_shards) for index in indices_by_shard[shard]
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1 and indices == sorted(indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        shiftright("id", axis * bits) % (1 << bits) for axis in range(dimensions)
    ]
    grid_df = spark.range(1 << bits * dimensions).select(
        hilbert_index(coordinates, bits), *coordinates
    )
    rows = np.array(grid_df.collect())
    indices, cells = rows[:, 0], rows[:, 1:]
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (
            n,
            str(n),
            f"l{rng.randrange(16):02}",
            f"s{rng.randrange(50):02}",
            rng.randrange(9000),
        )
        for n in range(6400)
    ]
    sharded_df = assign_shards(table(spark, rows, DOCUMENTS_SCHEMA), shards=64)
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert normalize_row_order(row[:5] for row in written_rows) == normalize_row_order(
        rows
    )
    assert_balanced_ordered_shards(written_rows, 64)

    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in tmp_path.glob("*/*/*.parquet")
    ]
    assert all(file["slot"] == sorted(file["slot"]) for file in files)
    for column, value in {"lang": "l05", "source": "s31", "n_chars": 1234}.items():
        files_to_scan = [
            file for file in files if min(file[column]) <= value <= max(file[column])
        ]
        assert len(files_to_scan) < len(files) / 2


def test_skewed_input_is_sharded_evenly_and_deterministically(spark):
    rows = [(n, "the same text") for n in range(200)]
    rows += [(n, "x" * (n % 17), "de", f"s{n % 5}") for n in range(200, 503)]
    result = assign_shards(documents(spark, rows), shards=7).collect()
    reordered_result = assign_shards(
        documents(spark, rows[::-1]).repartition(5), shards=7
    ).collect()
    assert_balanced_ordered_shards(result, 7)
    assert normalize_row_order(result) == normalize_row_order(reordered_result)


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    rows = [(None, None, None, None)] * 2 + [(1, "twice")] * 2
    rows += [(1, "", "", 'a "quoted" \\ source'), (2, "long " * 400_000, "fr", None)]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "run point text_key key curve shard slot"
    )
    sharded_rows = assign_shards(docs_df, shards=40).collect()
    assert normalize_row_order(row[:2] for row in sharded_rows) == normalize_row_order(
        row[:2] for row in rows
    )
    assert {(row.run, row.point, row.text_key) for row in sharded_rows} == {
        ("mine",) * 3
    }
    assert_balanced_ordered_shards(sharded_rows, 40)


def test_handles_empty_input(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), shards=3)
    assert write_shards(sharded_df, str(tmp_path / "shards")).isEmpty()
