"""Tests for writing and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import AnalysisException, PythonException

from barlab.llm.warc import ArchiveLayout, read_archive, read_manifest, write_archive
from barlab.sources.files import Folder
from tests.llm.corpus import (
    normalize_row_order,
    generate_words,
    table,
    text_of,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(file_bytes=8000, range_bytes=60_000)
PAGE_ROWS = [
    (n, f"https://site{n % 7}.test/{n}", text_of(generate_words(n % 150, 100)))
    for n in range(200)
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_record_conforms_to_warc_format(spark, tmp_path):
    write_archive(
        table(spark, [(7, "https://a.test/", "<p>é</p>")], PAGES_SCHEMA), str(tmp_path)
    )
    (data,) = read_warc_files(tmp_path).values()
    header, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    block = body[: int(fields["Content-Length"])]
    payload = "<p>é</p>".encode()
    assert (version, fields["WARC-Type"]) == ("WARC/1.1", "response")
    assert fields["WARC-Record-ID"].startswith("<urn:uuid:") and "WARC-Date" in fields
    assert body == block + b"\r\n\r\n" and block.endswith(
        b"Length: 9\r\n\r\n" + payload
    )
    assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
    assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"


def test_files_are_deterministic_sorted_size_capped_and_in_manifest(
    spark, tmp_path, setting
):
    write_archive(
        table(spark, PAGE_ROWS, PAGES_SCHEMA), str(tmp_path / "one"), SMALL_LAYOUT
    )
    setting("spark.sql.shuffle.partitions", "3")
    write_archive(
        table(spark, PAGE_ROWS[::-1], PAGES_SCHEMA).repartition(5),
        str(tmp_path / "two"),
        SMALL_LAYOUT,
    )
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "two")
    assert len(files) > 10 and max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert not list(tmp_path.glob("*/.*.open"))

    manifest = read_manifest(spark, str(tmp_path / "one")).orderBy("file").collect()
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    lines = b"".join(map(gzip.decompress, files.values())).decode().split("\r\n")
    urls = [line.split()[1] for line in lines if line.startswith("WARC-Target-URI")]
    assert urls == sorted(url for _, url, _ in PAGE_ROWS)

    records_df = read_archive(spark, str(tmp_path / "one")).select(
        "page_id", "refers_to", "payload"
    )
    assert sorted(records_df.collect()) == [
        (n, None, html.encode()) if n < 150 else (n, n - 150, None)
        for n, _, html in PAGE_ROWS
    ]


def test_handles_edge_case_pages(spark, tmp_path):
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = "é" * 3_000_000
    cases = [
        (2, None, "", "about:blank", "revisit", 1),
        (
            1,
            "http://a.test/ b\r\nX: y",
            None,
            "http://a.test/%20b%0D%0AX:%20y",
            "response",
            None,
        ),
        (None, "http://a.test/", fake_record, "http://a.test/", "revisit", 3),
        (3, "http://ü.test/", fake_record, "http://ü.test/", "response", None),
        (3, "http://ü.test/", fake_record, "http://ü.test/", "revisit", 3),
        (3, "http://ü.test/", large_html, "http://ü.test/", "response", None),
    ]
    pages_df = table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    path = str(tmp_path / "an archive")
    write_archive(
        add_conflicting_columns(pages_df, "key payload range copy size page"),
        path,
        SMALL_LAYOUT,
    )
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ]
    payloads = [(case[2] or "").encode() for case in cases]
    assert normalize_row_order(
        read_archive(spark, path).select(columns).collect()
    ) == normalize_row_order(
        (case[0], *case[3:], len(data), digest(data))
        for case, data in zip(cases, payloads)
    )


def test_interrupted_write_is_unreadable_and_committed_archive_is_not_overwritten(
    spark, tmp_path, fail_next
):
    pages_df = table(spark, PAGE_ROWS, PAGES_SCHEMA)
    fail_next(Folder, "rename")
    with pytest.raises(InterruptedError):
        write_archive(pages_df, str(tmp_path), SMALL_LAYOUT)
    with pytest.raises(AnalysisException):
        read_archive(spark, str(tmp_path))
    write_archive(pages_df.filter("page_id < 20"), str(tmp_path), SMALL_LAYOUT)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), SMALL_LAYOUT)
    assert read_archive(spark, str(tmp_path)).count() == 20


def test_detects_corrupted_payload(spark, tmp_path):
    write_archive(
        table(spark, [(1, "http://a.test/", "intact")], PAGES_SCHEMA), str(tmp_path)
    )
    ((name, data),) = read_warc_files(tmp_path).items()
    # Deliberately corrupt the payload.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
