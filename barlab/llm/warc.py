"""Read and write deterministic WARC archives, whose files depend on the pages but not on the cluster.

Records are sorted by URL into equally sized range partitions, and each range rolls over to a new file
at a compressed size limit. Files are written under a temporary name and then renamed, so task retries
are idempotent. The archive is committed by renaming its manifest into place, and readers open only
the files listed in the manifest.

Tasks open the files through ``pyarrow.fs``, so the folder must be on a mounted file system, HDFS or
an object store that it supports.
"""

import gzip
import hashlib
import math
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    md5,
    min_by,
    nullif,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlab.llm.batches import MAX_BATCH_BYTES, Batches, groups, split_batches
from barlab.llm.columns import empty_if_null
from barlab.llm.ranges import compute_range_bounds
from barlab.llm.warc_records import RECORD_SCHEMA, make_record, read_records
from barlab.sources.files import Folder, ManagedFolder
from barlab.sources.scratch import Hold, staging

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_url string, last_url string"

# Approximate header size per record, and the minimum size worth a separate range, both in bytes.
_HEADER_BYTES, _SMALLEST_RANGE = 512, 256 << 10


@dataclass(frozen=True)
class ArchiveLayout:
    """An archive's file and partition sizes, and the ``date`` of its records, since pages have none.

    A file stays within ``file_bytes`` unless a single record is larger. Each range is written by one
    task and holds about ``range_bytes`` before compression, or less if needed to reach ``min_ranges``.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 10**9
    range_bytes: int = 8 << 30
    min_ranges: int = 64


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    Payloads are deduplicated: the page with the smallest id becomes a response record and the others,
    including duplicates of that row, become revisit records. Null ids sort last and are omitted from
    the headers. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and spaces
    and control characters in a URL are percent-encoded. Empty input produces an empty manifest. An
    interrupted write can be retried, but a committed archive is never overwritten. The payloads are
    shuffled once.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, path)
    if folder.child("manifest").exists():
        raise FileExistsError(f"{path} already holds an archive")
    payload = empty_if_null("html").cast("binary")
    key = struct("url", col("page_id").cast("long"), unhex(sha2(payload, 256)))
    key = key.cast("struct<url: string, page_id: long, content: binary>").alias("key")
    payloads = pages.select(key, payload.alias("payload"))

    with staging(spark, "archive") as materialize:
        size = F.sum(length("payload") + _HEADER_BYTES).alias("size")
        keys = materialize(
            payloads.groupBy("key").agg(count("*").alias("copies"), size)
        )
        total_bytes = keys.agg(F.sum("size")).first()[0] or 1
        num_ranges = max(
            total_bytes / layout.range_bytes,
            min(layout.min_ranges, total_bytes / _SMALLEST_RANGE),
        )
        ranges = compute_range_bounds(
            keys, col("key"), col("size"), math.ceil(num_ranges)
        )

        # Sort each payload directly before the records that use it to avoid a join.
        pending = ManagedFolder(folder, "pending")
        manifest = (
            payloads.unionByName(
                _plan_records(keys, materialize), allowMissingColumns=True
            )
            .withColumn("range", ranges.index_of(col("key")))
            .repartitionById(max(len(ranges), 1), "range")
            .sortWithinPartitions("key", asc_nulls_first("copy"))
            .drop("key", "copy")
            .mapInArrow(
                partial(
                    _write_ranges,
                    folder.uri(),
                    layout,
                    _ddl_to_arrow_schema(MANIFEST_SCHEMA),
                ),
                MANIFEST_SCHEMA,
            )
        )
        manifest.write.json(pending.path, mode="append")
    folder.rename(posixpath.basename(pending.path), "manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest, with one ``MANIFEST_SCHEMA`` row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        posixpath.join(path, "manifest"), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream an archive's records as ``RECORD_SCHEMA`` rows; revisit records have a null ``payload``.

    The read fails if a record's digest or a file's record count differs from what was written.
    """
    read_files = partial(
        _read_files, Folder(spark, path).uri(), _ddl_to_arrow_schema(RECORD_SCHEMA)
    )
    manifest = read_manifest(spark, path).select("file", "records")
    num_partitions = min(manifest.count(), 4 * spark.sparkContext.defaultParallelism)
    return manifest.repartition(max(num_partitions, 1)).mapInArrow(
        read_files, RECORD_SCHEMA
    )


def _plan_records(keys: DataFrame, materialize: Hold) -> DataFrame:
    """Return one row per record with its ``key``, ``copy`` number, ``page`` and ``original``, if any."""
    record_id = md5(to_json(struct("key", "copy"))).alias("record_id")
    records = keys.select(
        "key", explode(sequence(lit(1), "copies")).alias("copy")
    ).select(
        "*", "key.content", struct("key.page_id", "key.url", record_id).alias("page")
    )
    precedence = struct(isnull("key.page_id"), "key.page_id", "key.url", "copy")
    originals = materialize(
        records.groupBy("content").agg(min_by("page", precedence).alias("original"))
    )
    original = nullif("original", "page").alias("original")
    return records.join(originals, "content").select("key", "copy", "page", original)


def _write_ranges(
    uri: str, layout: ArchiveLayout, schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for range_id, range_batches in groups(split_batches(batches), "range"):
        for file_index, members in groupby(
            _compress_records(range_batches, layout), itemgetter(0)
        ):
            entry = _write_file(
                uri, f"pages-{range_id:06d}-{file_index:05d}.warc.gz", members
            )
            yield pa.RecordBatch.from_pylist([entry], schema)


def _compress_records(
    batches: Batches, layout: ArchiveLayout
) -> Iterator[tuple[int, str, bytes]]:
    """Compress each record into its own gzip member and yield ``(file_index, url, member)``."""
    file_index, file_size, payload = 0, 0, b""
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["page"] is None:
            payload = row["payload"]
            continue
        compressor = zlib.compressobj(wbits=16 + zlib.MAX_WBITS)
        record = make_record(row["page"], row["original"], payload, layout.date)
        member = compressor.compress(record) + compressor.flush()
        if file_size and file_size + len(member) > layout.file_bytes:
            file_index, file_size = file_index + 1, 0
        file_size += len(member)
        yield file_index, row["page"]["url"], member


def _write_file(uri: str, name: str, members: Iterable[tuple[int, str, bytes]]) -> dict:
    """Write a temporary file, rename it to ``name`` and return its manifest entry."""
    fs, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    entry = {"file": name, "records": 0, "bytes": 0}
    digest = hashlib.sha256()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for _, url, member in members:
            stream.write(member)
            digest.update(member)
            entry.setdefault("first_url", url)
            entry.update(
                last_url=url, records=entry["records"] + 1, bytes=stream.tell()
            )
    fs.move(temp_path, f"{folder}/{name}")
    return {**entry, "sha256": digest.hexdigest()}


def _read_files(
    uri: str, schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, batch_bytes, record_count = [], 0, 0
        with fs.open_input_stream(
            f"{folder}/{entry['file']}", compression=None
        ) as stream:
            for record_count, row in enumerate(
                read_records(gzip.GzipFile(fileobj=stream)), 1
            ):
                rows.append(row)
                batch_bytes += _HEADER_BYTES + len(row["payload"] or b"")
                if batch_bytes > MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {record_count} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
