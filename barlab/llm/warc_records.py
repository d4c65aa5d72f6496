"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# The standard profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def make_record(page: dict, original: dict | None, payload: bytes, date: str) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` is given, generating all headers.

    Both pages have a ``page_id``, a ``url`` and a ``record_id`` of 32 hexadecimal digits. A revisit
    record omits the payload but keeps the HTTP headers, including the payload's length.
    """
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": _sha1_digest(payload),
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(original["record_id"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse :func:`make_record` output into ``RECORD_SCHEMA`` rows; raise ``ValueError`` if corrupt."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(4) != _BLANK_LINE or _sha1_digest(block) != fields.get(
            "WARC-Block-Digest"
        ):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")

        http_header, _, payload = block.partition(_BLANK_LINE)
        yield {
            "page_id": _parse_optional_int(fields.get("Page-ID")),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
            "payload_bytes": int(http_header.rpartition(b" ")[2]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if fields["WARC-Type"] == "response" else None,
        }


def _sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _format_urn(hex_id: str) -> str:
    return f"<{uuid.UUID(hex_id, version=3).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
