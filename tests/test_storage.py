"""Test table replacement, upserts, recovery from interrupted writes, and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from barlab import schemas
from barlab.sources import scratch, tables
from barlab.sources.upserts import BUCKETS_SETTING, KeyedTable, TableLayout
from tests.builders import make_bars_df, values

LAYOUT = TableLayout(schemas.BARS, schemas.BAR_KEY)


@pytest.fixture
def table(spark, tmp_path):
    """Return a keyed table with two bars in 2023 and two in 2024."""
    keyed_table = KeyedTable(spark, str(tmp_path / "bars"), LAYOUT)
    keyed_table.upsert(make_bars_df(spark, {"A": [1.0, 2.0, 3.0, 4.0]}, start=-2))
    return keyed_table


@pytest.fixture
def reopen(spark, table, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path / "bars"), LAYOUT)


def test_write_bars_overwrites_table_unless_input_is_empty(spark, tmp_path):
    path = str(tmp_path / "bars")
    assert tables.write_bars(make_bars_df(spark, {"A": [1.0]}), path)
    assert tables.write_bars(make_bars_df(spark, {"B": [2.0]}), path)
    assert not tables.write_bars(make_bars_df(spark, {}), path)
    assert values(tables.scan_bars(spark, path), "symbol", "close") == [("B", 2)]


@pytest.mark.parametrize(
    "names", [["notes.txt"], ["notes.txt", "_SUCCESS", "part-1.parquet"]]
)
def test_replace_table_rejects_non_table_directory(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        tables.replace_table(make_bars_df(spark, {"A": [1.0]}), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_replace_table_rejects_schema_mismatch(spark, table, tmp_path):
    with pytest.raises(FileExistsError):
        tables.replace_table(table.read().select("symbol"), str(tmp_path / "bars"))
    assert table.read().count() == 4
    replaced_df = tables.replace_table(
        make_bars_df(spark, {"B": [1.0]}), str(tmp_path / "bars")
    )
    assert values(replaced_df, "symbol") == ["B"]


def test_dataset_size_counts_only_data_files(spark, table, tmp_path):
    total_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("bars/year=*/*/*.parquet")
    )
    assert (
        tables.dataset_size(spark, str(tmp_path / "bars")).first()[0]
        == total_bytes / 2**20
    )


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    files_before = sorted(tmp_path.glob("bars/year=2023/*/*"))
    table.upsert(make_bars_df(spark, {"A": [40.0, 50.0]}, start=1))
    assert values(tables.scan_bars(spark, str(tmp_path / "bars")), "close") == [
        1,
        2,
        3,
        40,
        50,
    ]
    assert sorted(tmp_path.glob("bars/year=2023/*/*")) == files_before
    assert not list(tmp_path.glob("bars/_journal/*"))


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, setting):
    setting(BUCKETS_SETTING, "4")
    closes = {f"S{i:02}": [1.0, 2.0] for i in range(40)}
    KeyedTable(spark, str(tmp_path), LAYOUT).upsert(
        make_bars_df(spark, closes, start=-1)
    )
    files_before = set(tmp_path.glob("year=*/bucket=*/*.parquet"))

    setting(BUCKETS_SETTING, "7")
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    table.upsert(make_bars_df(spark, {"S00": [9.0]}, start=-1))
    assert (len(files_before), sum(file.exists() for file in files_before)) == (8, 7)
    assert values(table.read(), "close") == [9, 2] + [1, 2] * 39


def test_failed_write_leaves_existing_table_readable(spark, tmp_path):
    tables.write_bars(make_bars_df(spark, {"A": [1.0]}), str(tmp_path))
    failing_col = when(col("close") > 0, raise_error("made-up failure")).cast("double")
    failing_df = (
        make_bars_df(spark, {"B": [2.0]})
        .repartition(2)
        .withColumn("close", failing_col)
    )
    with pytest.raises(Exception, match="made-up failure"):
        tables.write_bars(failing_df, str(tmp_path))
    assert values(tables.scan_bars(spark, str(tmp_path)), "symbol") == ["A"]


def test_upsert_can_delete_all_rows_in_partition(spark, table):
    table.upsert(
        make_bars_df(spark, {}),
        withdrawn=make_bars_df(spark, {"A": [0.0] * 3}, start=-2),
    )
    assert values(table.read(), "close") == [4]


def test_interrupted_overwrite_recovers_without_data_loss(
    spark, table, reopen, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(df):
        (partition,) = tmp_path.glob("bars/year=2024/bucket=*")
        df.limit(0).write.mode("overwrite").parquet(str(partition))
        raise InterruptedError

    monkeypatch.setattr(table, "_overwrite_partitions", truncate_partition_and_fail)
    with pytest.raises(InterruptedError):
        table.upsert(make_bars_df(spark, {"A": [40.0]}, start=1))
    assert values(table.read(), "close") == [1, 2]
    with pytest.raises(RuntimeError, match="was stopped"):
        tables.scan_bars(spark, str(tmp_path / "bars"))

    reopened = reopen()
    assert values(reopened.read(), "close") == [1, 2, 3, 40]
    reopened.upsert(make_bars_df(spark, {"A": [41.0]}, start=1))
    assert values(reopen().read(), "close") == [1, 2, 3, 41]


def test_uncommitted_journal_entry_is_ignored(spark, reopen, tmp_path):
    make_bars_df(spark, {"A": [9.0]}).write.parquet(
        str(tmp_path / "bars" / "_journal" / "upsert-0")
    )
    assert values(reopen().read(), "close") == [1, 2, 3, 4]


def test_keyed_table_rejects_unpartitioned_table(spark, tmp_path):
    tables.write_bars(make_bars_df(spark, {"A": [1.0]}), str(tmp_path))
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path), LAYOUT)


def test_scratch_space_uses_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch.create_scratch_path(spark, "x")).parent == checkpoint_dir
    with scratch.staging(spark, "block") as materialize:
        assert materialize(spark.range(3)).count() == 3
        assert list(checkpoint_dir.glob("block-*"))
    assert not list(checkpoint_dir.glob("block-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
