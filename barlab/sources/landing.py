"""Read and write a download run's landing folder: one JSON file per ``symbol=<ticker>/`` partition.

Characters that are invalid in a folder name are percent-encoded. A ticker that exceeds the name
length limit is split across nested ``more=<rest>`` subfolders.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    xxhash64,
)

from barlab import schemas
from barlab.scaling.ranking import get_first_per_group
from barlab.scaling.skew import repartition_without_coalescing, ensure_min_parallelism
from barlab.sources.files import Folder
from barlab.sources.tables import create_empty_df, scan

_SYMBOL_FOLDER_GLOB = "symbol=*"
_NAME_LENGTH, _MORE = 200, "/more="
_SYMBOL_PATH_PATTERN = f".*/symbol=([^/]*(?:{_MORE}[^/]*)*)/"
_LANDED_COLUMNS = ("fetch_id", "symbol", "fetched_at", "payload")


def land_payloads(payloads: DataFrame, path: str) -> None:
    """Write each symbol's latest response to a new landing folder.

    Failed requests produce no file. Each file contains the exact bytes of the response body.
    Spark's writers cannot do that, so tasks use ``pyarrow.fs``, which must support the file system.
    """
    folder = Folder(payloads.sparkSession, path)
    if folder.has("*"):
        raise FileExistsError(f"{path} already holds a download run")
    latest = get_first_per_group(
        payloads, ["symbol"], [desc("fetched_at"), desc("fetch_id")]
    )
    with_payload = latest.filter(col("payload").isNotNull())
    # Per-file overhead dominates the write cost, so partitions must not be coalesced by size.
    documents = repartition_without_coalescing(with_payload, "fetch_id").select(
        "symbol", "payload"
    )
    folder.create()
    written = documents.mapInArrow(
        partial(_write_documents, folder.uri()), "symbol string"
    )
    written.write.format("noop").mode("append").save()


def scan_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder as one response per file, parsing the symbol from the file path.

    The file modification time is used as ``fetched_at``, so the latest file takes precedence if a
    symbol has several.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(path)
    if not folder.has(_SYMBOL_FOLDER_GLOB):
        return create_empty_df(spark, schemas.QUOTE_PAYLOADS).select(*_LANDED_COLUMNS)
    files = spark.read.schema("value string").text(
        path, wholetext=True, recursiveFileLookup=True
    )
    file_path = _unquote(col("_metadata.file_path"))
    encoded_symbol = replace(
        regexp_extract(file_path, _SYMBOL_PATH_PATTERN, 1), lit(_MORE)
    )
    return files.filter(col("_metadata.file_path").contains("/symbol=")).select(
        xxhash64("_metadata.file_path").alias("fetch_id"),
        _unquote(encoded_symbol).alias("symbol"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("payload"),
    )


def scan_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from either a landing folder or a Parquet table.

    Payloads compress so well that a day's table may be read as a single partition that is slow to
    parse, so a minimum parallelism is enforced for Parquet input.
    """
    if Folder(spark, path).has(_SYMBOL_FOLDER_GLOB):
        return scan_payloads(spark, path)
    return ensure_min_parallelism(scan(spark, path, schemas.QUOTE_PAYLOADS))


def _write_documents(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each payload to a temporary file and rename it, so task retries are idempotent."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for symbol, payload in zip(batch["symbol"].to_pylist(), batch["payload"]):
            encoded = quote(symbol, safe="")
            segments = (
                encoded[i : i + _NAME_LENGTH]
                for i in range(0, len(encoded), _NAME_LENGTH)
            )
            folder = f"{root}/symbol={_MORE.join(segments)}"
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(payload.as_buffer())
            fs.move(temp_path, f"{folder}/part-00000.json")
        yield batch.select(["symbol"])


def _unquote(text: Column) -> Column:
    """Decode percent-encoding, preserving plus signs. Undecodable text is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
