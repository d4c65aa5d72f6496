"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlab.sources.files import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Compression codec for frequently rewritten Parquet files.
COMPRESSION = "zstd"

# Materializes a DataFrame and returns one that reads the stored result.
Hold = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _create_temp_folder(
            Folder(spark, f"file:{tempfile.gettempdir()}"), "barlab"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    return _create_temp_folder(Folder(spark, get_shared_folder(spark)), label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize as Parquet, which is smaller than a :func:`checkpoint` and allows column pruning."""
    return _materialize(df, create_scratch_path(df.sparkSession, label))


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Hold]:
    """Yield a :func:`stage` variant that deletes its files after the block, for long-running jobs."""
    folder = ManagedFolder(Folder(spark, get_shared_folder(spark)), label)
    try:
        yield lambda df: _materialize(df, ManagedFolder(folder, "rows").path)
    finally:
        folder.delete()


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back, letting Spark clean up the now unneeded shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.mode("append").parquet(path, compression=COMPRESSION)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _create_temp_folder(parent: Folder, label: str) -> str:
    folder = ManagedFolder(parent, label)
    folder.delete_on_exit()
    return folder.path
