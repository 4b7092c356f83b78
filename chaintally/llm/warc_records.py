"""Serialization and parsing of WARC 1.1 records, compressed individually for random access."""

import gzip
import re
import string
import zlib
from typing import NamedTuple
from urllib.parse import quote

from chaintally.llm.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record. A revisit has no payload; its ``refers_to`` identifies the original record."""

    record_id: str | None
    record_type: str | None
    url: str | None
    date: str | None
    payload_digest: str | None
    refers_to: str | None
    page_id: int | None
    payload: bytes


def pack_record(record: Record) -> bytes:
    """Serialize a response or revisit record for an HTML page as a single gzip member."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
        + record.payload
    )
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": quote(record.url, safe=string.punctuation),
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": record.payload_digest,
        "WARC-Refers-To": record.refers_to,
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record.record_type == REVISIT else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, *body = _BLANK_LINE.split(message, maxsplit=1)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(body)


def unpack_record(data: bytes) -> Record:
    """Parse an uncompressed or gzipped record. For HTTP messages, the payload is the raw body."""
    try:
        uncompressed = (
            zlib.decompress(data, wbits=31) if data.startswith(_GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise ArchiveError(f"A record cannot be inflated: {error}") from error
    headers, body = _split_headers_and_body(uncompressed)
    length = headers.get("content-length", "")
    if (
        not uncompressed.startswith(b"WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise ArchiveError("An index entry does not lead to a whole record")
    block = body[: int(length)]
    page_id = headers.get("warc-page-id", "")
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(
        headers.get("warc-record-id"),
        headers.get("warc-type"),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-payload-digest"),
        headers.get("warc-refers-to"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        _split_headers_and_body(block)[1] if is_http else block,
    )
