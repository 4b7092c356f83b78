"""Tests for WACZ round trips and compatibility with zipfile and third-party writers."""

import gzip
import hashlib
import io
import json
import shutil
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from chaintally.llm import web_archives as archives
from chaintally.llm.queries import archived_pages
from chaintally.llm.statements import ARCHIVED_PAGES_SQL
from chaintally.llm.tables import CORPUS_TABLES
from chaintally.llm.warc_records import unpack_record
from chaintally.llm.zip_directory import ArchiveError, read_members
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, write_corpus
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4


def plain_record(number: int) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: u{number}\r\nContent-Length: 5"
    return f"{header}\r\n\r\nbody{number}\r\n\r\n".encode()


def write_external_package(
    path, index_name: str, index_compression: int, archive_compression: int = 0
) -> None:
    """Write a package of three plain WARC records and an index with numeric fields and a header."""
    size = len(plain_record(0))
    entries = [
        dict(url=f"u{n}", filename="é.warc", offset=n * size, length=size)
        for n in range(3)
    ]
    index = "".join(
        ["!meta 0 {}\n", *(f"k 2025 {json.dumps(e)}\n" for e in entries)]
    ).encode()
    with zipfile.ZipFile(path, "w") as package:
        content = gzip.compress(index) if index_name.endswith(".gz") else index
        package.writestr(index_name, content, index_compression)
        package.writestr(
            "archive/é.warc", b"".join(map(plain_record, range(3))), archive_compression
        )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 40, 0])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"x" * 50, "empty": b"", "dir/é": b"PK\x05\x06" * 9}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 in a comment is not the end record"
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == (zip64_from <= 40)
    members = read_members(pa.BufferReader(data))
    assert {
        name: data[offset : offset + size] for name, _, offset, size in members
    } == contents


@pytest.mark.parametrize(
    "data", [b"", b"PK\x03\x04 cut short", plain_record(1)[:-7], b"\x1f\x8bx"]
)
def test_corrupt_data_raises_archive_error(data):
    with pytest.raises(ArchiveError):
        list(read_members(pa.BufferReader(data)))
    with pytest.raises(ArchiveError):
        unpack_record(data)


def test_edge_case_pages_round_trip(spark, tmp_path, any_lookup_size):
    texts = [*EDGE_CASE_TEXTS, FAKE_WARC_HEADERS, prose(1, 200_000), *[prose(2)] * 9]
    rows = [
        (page_id, f"http://a.org/é {page_id}\r\nX: y", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [rows[-1], rows[-9], (None, None, prose(2)), (-1, "", "")]
    output_dir, now = tmp_path / "a b%20#c", datetime.now(UTC)
    packages_df = archives.write_packages(
        table(spark, "pages", rows), str(output_dir), now, 2000
    )
    records_df = archives.read_records(
        archives.read_index(packages_df), split_bytes=700
    )
    resolved_df = archives.resolve_revisits(records_df, "payload")
    actual = collect_sorted_tuples(
        resolved_df, "page_id", "original.payload", "record_type"
    )
    expected = [(page_id, (text or "").encode()) for page_id, _, text in rows]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert Counter(row[2] for row in actual)["revisit"] == 10
    assert archives.read_index(
        archives.find_packages(spark, str(output_dir))
    ).count() == len(rows)

    for file in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(file) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert (
                    resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
                )


def test_ignores_files_from_failed_task_attempts_in_copied_directory(spark, tmp_path):
    pages_df = table(
        spark, "pages", [(page_id, None, prose(page_id)) for page_id in range(6)]
    )
    archives.write_packages(pages_df, str(tmp_path / "written"), datetime.now(UTC))
    copy_dir = shutil.copytree(tmp_path / "written", tmp_path / "a copy")
    # Simulate orphan files from failed task attempts: one complete package and one partial.
    package_bytes = next(copy_dir.glob("*.wacz")).read_bytes()
    (copy_dir / "finished.wacz").write_bytes(package_bytes)
    (copy_dir / "unfinished.wacz").write_bytes(package_bytes[:200])

    packages_df = archives.find_packages(spark, str(copy_dir))
    assert all(
        "/a%20copy/" in package for (package,) in collect_sorted_tuples(packages_df)
    )
    records_df = archives.read_records(archives.read_index(packages_df))
    assert collect_sorted_tuples(records_df, "page_id") == collect_sorted_tuples(
        pages_df, "page_id"
    )


def test_reads_selected_records_from_external_packages(spark, tmp_path):
    write_external_package(tmp_path / "1.wacz", "indexes/index.cdx", zipfile.ZIP_STORED)
    write_external_package(
        tmp_path / "2.wacz", "indexes/index.cdx.gz", zipfile.ZIP_STORED
    )
    write_external_package(
        tmp_path / "3.wacz", "indexes/other.cdxj", zipfile.ZIP_DEFLATED
    )
    index_df = archives.read_index(archives.find_packages(spark, str(tmp_path)))
    records_df = archives.read_records(index_df.filter("url != 'u1'"))
    assert (
        collect_sorted_tuples(records_df, "url", "payload")
        == [("u0", b"body0")] * 3 + [("u2", b"body2")] * 3
    )


@pytest.mark.parametrize(
    ("index_name", "method", "message"),
    [("notes.txt", 0, "has no index"), ("indexes/index.cdx", 8, "no stored member")],
)
def test_rejects_packages_without_range_read_support(
    spark, tmp_path, index_name, method, message
):
    write_external_package(tmp_path / "1.wacz", index_name, zipfile.ZIP_STORED, method)
    with pytest.raises(Exception, match=message):
        archives.read_index(archives.find_packages(spark, str(tmp_path))).collect()


def test_archived_pages_matches_sql_at_revisit_threshold(spark, tmp_path):
    texts = ["é" * 50, "x" * 99, None, "", prose(1)] * 3
    data_dir = write_corpus(
        tmp_path, pages=[(20 - n, None, text) for n, text in enumerate(texts)]
    )
    expected = run_sql(data_dir, ARCHIVED_PAGES_SQL, CORPUS_TABLES)
    assert expected["record_type"].to_pylist().count("revisit") == 4
    assert_same_rows(archived_pages(spark, data_dir).toArrow(), expected)
