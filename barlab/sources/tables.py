"""Read Parquet tables with their declared schemas and overwrite entire tables."""

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year
from pyspark.sql.types import StructType

from barlab import schemas
from barlab.sources.files import Folder
from barlab.sources.scratch import checkpoint

# Limits micro-batch size so a lagging stream does not process its entire backlog at once.
FILES_PER_BATCH = 10_000

# The write-ahead journal folder for upserts, and the marker for entries not yet applied.
JOURNAL, PENDING = "_journal", "_PENDING"

# Entries expected in a table folder after a completed or interrupted write.
_DATA_ENTRIES_GLOB = "{part-*.parquet,year=*,batch=*}"
_TABLE_ENTRIES_GLOB = f"{{{_DATA_ENTRIES_GLOB},{JOURNAL},_BUCKETS_*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}}"


def scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the declared columns of a Parquet file or folder, partitioned or not."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def scan_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream."""
    if Folder(spark, path).is_file():
        # The streaming file source requires a folder or a glob pattern.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return spark.readStream.load(
        path, "parquet", schema, maxFilesPerTrigger=files_per_batch
    )


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def scan_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return scan(spark, get_input_path(data_dir, name), schemas.INPUT_SCHEMAS[name])


def scan_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table of typed bars."""
    _require_no_pending_upserts(Folder(spark, path))
    return scan(spark, path, schemas.BARS)


def scan_analysis(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read a stored analysis table, pruning year partitions before ``start`` or after ``end``."""
    folder = Folder(spark, path)
    _require_no_pending_upserts(folder)
    if not ((start or end) and folder.has("year=*")):
        return scan(spark, path, schemas.ANALYSIS)
    df = scan(spark, path, StructType([*schemas.ANALYSIS]).add("year", schemas.INT))
    year_range = (start or dt.date.min).year, (end or dt.date.max).year
    return df.filter(col("year").between(*year_range)).drop("year")


def list_pending_journal_entries(table: Folder) -> list[Folder]:
    """List the journal entries of upserts that were interrupted while modifying the table."""
    journal = table.child(JOURNAL)
    return [
        entry for entry in map(journal.child, journal.names()) if entry.has(PENDING)
    ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at the path."""
    return Folder(spark, path).has(_TABLE_ENTRIES_GLOB)


def replace_table(
    df: DataFrame, path: str, by_year: bool = False, **options: str
) -> DataFrame:
    """Overwrite the table at the path and read it back. Safe to retry after an interruption.

    The new rows are checkpointed before an existing table is modified, so a failure while computing
    them leaves it readable. Only a table with the same columns is overwritten. Any other content,
    such as the job's own input, indicates a wrong path and raises ``FileExistsError``.
    """
    _replace(df, path, by_year, options)
    return scan(df.sparkSession, path, df.schema)


def write_bars(bars: DataFrame, path: str) -> bool:
    """Overwrite the bars table, unless an empty download would erase existing data.

    Returns whether the table was written.
    """
    return _replace(bars.select(*schemas.BARS.names), path, False, {}, may_empty=False)


def write_analysis(analysis: DataFrame, path: str) -> DataFrame:
    """Overwrite the analysis table, partitioned by year, and read it back.

    Files are sorted by symbol and date, which lets readers skip row groups too.
    """
    return replace_table(analysis.select(*schemas.ANALYSIS.names), path, by_year=True)


def save_bucketed(df: DataFrame, table: str, num_buckets: int) -> DataFrame:
    """Create a catalog table of bars or analysis rows, bucketed by symbol, and return it.

    Prefer this layout for repeated reads when a metastore is available: indicators, overviews and
    backtests can then read the table without a shuffle.
    """
    writer = df.repartition(num_buckets, "symbol").write.format("parquet")
    writer.bucketBy(num_buckets, "symbol").sortBy(*schemas.BAR_KEY).saveAsTable(table)
    return df.sparkSession.table(table)


def dataset_size(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with ``size_mb``, the size of a table's data files, without reading them."""
    files = spark.read.format("binaryFile").load(path)
    return files.agg((F.sum("length") / 2**20).alias("size_mb"))


def _replace(
    df: DataFrame,
    path: str,
    by_year: bool,
    options: dict[str, str],
    may_empty: bool = True,
) -> bool:
    spark = df.sparkSession
    folder = Folder(spark, path)
    if folder.count("*") > folder.count(_TABLE_ENTRIES_GLOB):
        raise FileExistsError(f"{path} holds something other than a table")

    def overwrite(output: DataFrame) -> None:
        if by_year:
            with_year = output.withColumn("year", year("date"))
            writer = with_year.sortWithinPartitions(
                "year", *schemas.BAR_KEY
            ).write.partitionBy("year")
            writer.mode("overwrite").options(
                partitionOverwriteMode="static", **options
            ).parquet(path)
            if folder.has(_DATA_ENTRIES_GLOB):
                return
            # Empty input creates no year partitions, so write an empty file to record the schema.
            output = output.limit(0)
        output.write.mode("overwrite").options(**options).parquet(path)

    if not folder.has(_DATA_ENTRIES_GLOB):
        overwrite(df)
        return True
    existing_columns = spark.read.parquet(path, recursiveFileLookup=True).columns
    if existing_columns != df.columns:
        raise FileExistsError(
            f"{path} holds another table, with columns {existing_columns}"
        )
    checkpointed = checkpoint(df)
    should_write = may_empty or not checkpointed.isEmpty()
    if should_write:
        overwrite(checkpointed)
    return should_write


def _require_no_pending_upserts(table: Folder) -> None:
    if not table.is_file() and list_pending_journal_entries(table):
        raise RuntimeError(
            f"an upsert of {table.path} was stopped; run its job again to finish it"
        )
