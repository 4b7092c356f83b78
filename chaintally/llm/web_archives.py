"""Read and write ZIP-packaged web archives (WACZ), using range requests to read them in place.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes with each record's
offset and length. Reads run in three distributed steps: parse the ZIP directories, convert the
indexes to byte ranges, and distribute the ranges across tasks. Nothing is extracted, only index
entries are shuffled, and a package of any size can be read in parallel.

Executors access packages through ``pyarrow.fs``, so any path it supports can be used.
"""

import gzip
import hashlib
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    from_json,
    inline,
    isnull,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    struct,
    substring_index,
    when,
)

from chaintally.llm import web
from chaintally.llm.joins import MaterializedLookup
from chaintally.llm.tasks import map_rows, to_utf8_bytes
from chaintally.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    pack_record,
    unpack_record,
)
from chaintally.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    Member,
    read_members,
)
from chaintally.scratch import materialize
from chaintally.sources.folders import exists, make_folder, to_uri

MIN_REVISIT_BYTES = 100
# Each package's index is sorted in memory, so also roll over to a new package at this index size.
MAX_INDEX_BYTES = 32 << 20

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_MANIFEST = "manifest"
_READ_BYTES = 1 << 20
_MEMBER_SCHEMA = (
    "package string, member string, method int, data_offset long, data_bytes long"
)
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, payload_digest string, "
    "refers_to string, page_id long, payload binary"
)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{package}: {error}") from error


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``package`` URI of each .wacz file in a folder without reading its contents.

    If the folder has a manifest from :func:`write_packages`, only the files in it are returned.
    Any others come from failed task attempts and contain duplicate records or are truncated.
    """
    if exists(spark, f"{folder}/{_MANIFEST}"):
        uri = concat(
            lit(f"{to_uri(spark, folder)}/"), substring_index("package", "/", -1)
        )
        return spark.read.parquet(f"{folder}/{_MANIFEST}").select(uri.alias("package"))
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
    )
    return files.select(col("_metadata.file_path").alias("package"))


def list_members(packages: DataFrame) -> DataFrame:
    """List every ``member`` of each ``package`` with its compression ``method`` and byte range."""

    def read_directories(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (package,) in rows:
            with _open_package(package) as file:
                yield from ((package, *member) for member in read_members(file))

    return map_rows(
        _repartition_for_reads(packages.select("package").dropna().distinct()),
        read_directories,
        _MEMBER_SCHEMA,
    )


def _repartition_for_reads(df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Repartition small but I/O-heavy rows that Spark would otherwise coalesce into a few tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "package", *extra_keys)


class _InflateReader(io.RawIOBase):
    """Reader that lazily decompresses a raw deflate stream."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._packed = stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                _READ_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or decompressed or self._inflater.eof):
                raise ArchiveError("A deflated index ends too early")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_index_lines(indexes: Iterable[tuple]) -> Iterator[tuple]:
    for package, *fields in indexes:
        index = Member(*fields)
        with _open_package(package) as file:
            if index.method not in (STORED, DEFLATED):
                raise ArchiveError(
                    f"{index.member} has compression method {index.method}"
                )
            stream = file.get_stream(index.data_offset, index.data_bytes)
            lines = io.BufferedReader(
                _InflateReader(stream) if index.method else stream, _READ_BYTES
            )
            for line in gzip.open(lines) if index.member.endswith(".gz") else lines:
                if line.strip() and not line.startswith(b"!"):
                    yield package, line.decode(errors="replace")


def read_index(packages: DataFrame) -> DataFrame:
    """Read each entry's ``package``, ``url``, ``mime``, ``digest``, ``offset`` and ``length``.

    Offsets are relative to the start of the package. Filter the result before :func:`read_records`
    to fetch a subset of records. Null packages are skipped and duplicates are read once. The job
    fails if a package has no index or an entry is not within a stored (uncompressed) member.
    """
    members = materialize(list_members(packages), "archive-members")
    indexes = members.filter(col("member").rlike(r"^indexes/.*\.cdxj?(\.gz)?$"))
    if unindexed := members.join(indexes, "package", "left_anti").first():
        raise ArchiveError(f"{unindexed.package} has no index")

    entry = from_json(
        regexp_extract("line", r"(?s)^\S+ \S+ (\{.*)", 1),
        "url string, mime string, digest string, filename string, offset string, length string",
    )
    lines = map_rows(
        _repartition_for_reads(indexes, "member"),
        _read_index_lines,
        "package string, line string",
    )
    entries = lines.select("package", inline(array(entry))).withColumn(
        "member", concat(lit("archive/"), "filename")
    )
    start = col("offset").try_cast("long")
    length = col("length").try_cast("long")
    is_stored = (col("method") == STORED) & start.between(0, col("data_bytes") - length)
    error_msg = format_string(
        "%s: no stored member holds the record of %s", "package", "url"
    )
    offset = when(is_stored, col("data_offset") + start).otherwise(
        raise_error(error_msg)
    )
    return (
        MaterializedLookup(members.filter(col("member").startswith("archive/")))
        .join(entries, ["package", "member"], "left")
        .select(
            "package",
            "url",
            "mime",
            "digest",
            offset.alias("offset"),
            length.alias("length"),
        )
    )


def read_records(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Fetch each index entry's :class:`Record`, with one range read per ``split_bytes`` split."""

    def fetch_records(entries: Iterable[tuple]) -> Iterator[Record]:
        for package, package_entries in groupby(entries, itemgetter(0)):
            with _open_package(package) as file:
                for _, split_entries in groupby(
                    package_entries, lambda entry: entry[1] // split_bytes
                ):
                    ranges = [
                        (offset, offset + length) for _, offset, length in split_entries
                    ]
                    read_start, read_stop = ranges[0][0], max(
                        stop for _, stop in ranges
                    )
                    data = file.read_at(read_stop - read_start, read_start)
                    for start, stop in ranges:
                        yield unpack_record(
                            data[start - read_start : stop - read_start]
                        )

    ranges = index.select("package", "offset", "length")
    splits = _repartition_for_reads(ranges, floor(col("offset") / split_bytes))
    return map_rows(
        splits.sortWithinPartitions("package", "offset"), fetch_records, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the referenced record, or the row if none.

    ``records`` is scanned three times, so materialize it first. Any number of revisits may
    reference the same record. If that record is missing from ``records``, ``original`` is null.
    """
    row_values = struct(*columns)
    referenced_ids = records.select("refers_to").dropna().distinct()
    originals = MaterializedLookup(
        records.select(
            col("record_id").alias("refers_to"), row_values.alias("original")
        )
        .join(referenced_ids, "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.min("original").alias("original"))
    )
    original = when(isnull("refers_to"), row_values).otherwise(col("original"))
    resolved = originals.join(records.drop("original"), ["refers_to"], "left")
    return resolved.withColumn("original", original)


def _pages_to_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Convert pages to rows with an index key followed by the :class:`Record` columns."""
    payload = to_utf8_bytes("html")
    url = coalesce(nullif("url", lit("")), format_string("urn:page:%s", "page_id"))
    record_hash = md5(concat_ws(" ", "page_id", "payload_digest", "date", "url"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        concat(lit("sha256:"), sha2(payload, 256)).alias("payload_digest"),
        payload.alias("payload"),
    ).withColumn("record_id", record_id)

    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    originals = MaterializedLookup(
        records.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(original_id.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    refers_to = nullif("original", "record_id")
    reversed_host = array_join(reverse(split(web.url_host("url"), r"\.")), ",")
    index_key = concat(
        reversed_host, lit(")"), regexp_extract("url", "://[^/?#]*([^#]*)", 1)
    )
    return originals.join(records, ["payload_digest"], "left").select(
        regexp_replace(lower(index_key), r"\s", "%20").alias("index_key"),
        "record_id",
        when(refers_to.isNull(), RESPONSE).otherwise(REVISIT).alias("record_type"),
        "url",
        "date",
        "payload_digest",
        refers_to.alias("refers_to"),
        "page_id",
        when(refers_to.isNull(), col("payload")).otherwise(lit(b"")).alias("payload"),
    )


def _format_index_line(key: str, record: Record, offset: int, length: int) -> bytes:
    entry = {
        "url": record.url,
        "mime": "text/html" if record.record_type == RESPONSE else "warc/revisit",
        "status": "200",
        "digest": record.payload_digest,
        "length": str(length),
        "offset": str(offset),
        "filename": _ARCHIVE.removeprefix("archive/"),
    }
    return f"{key} {''.join(filter(str.isdigit, record.date))} {json.dumps(entry)}\n".encode()


def _fill_package(
    package: zipfile.ZipFile, rows: Iterator[tuple], package_bytes: int
) -> int:
    """Write rows to a package until it reaches a size limit, and return the number written."""
    lines = []
    digest = hashlib.sha256()
    archive_size = 0
    index_size = 0
    with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
        for key, *fields in rows:
            record = Record(*fields)
            serialized = pack_record(record)
            archive.write(serialized)
            digest.update(serialized)
            lines.append(_format_index_line(key, record, archive_size, len(serialized)))
            archive_size, index_size = archive_size + len(serialized), index_size + len(
                lines[-1]
            )
            if archive_size >= package_bytes or index_size >= MAX_INDEX_BYTES:
                break
    index = b"".join(sorted(lines))
    package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
    contents = {
        _ARCHIVE: (digest, archive_size),
        _INDEX: (hashlib.sha256(index), index_size),
    }
    resources = [
        {
            "name": path.split("/")[-1],
            "path": path,
            "hash": f"sha256:{sha.hexdigest()}",
            "bytes": n,
        }
        for path, (sha, n) in contents.items()
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor), zipfile.ZIP_DEFLATED)
    return len(lines)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    package_bytes: int = 1 << 30,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Archive pages in a new ``folder`` and return each ``package`` with its ``records`` count.

    Pages with identical HTML of at least ``min_revisit_bytes`` are deduplicated: the one with the
    lowest ID is written as a response and the rest as revisits of it. The result is also saved as
    the ``manifest`` table in the folder. It excludes files from failed task attempts.

    Null HTML becomes an empty payload, and a null URL becomes ``urn:page:<page_id>``. Null IDs sort
    last. Duplicate rows produce duplicate records of the same type. Payloads are never truncated.
    Empty input produces no packages. Extra columns are ignored.
    """
    spark = pages.sparkSession
    make_folder(spark, folder)
    root = to_uri(spark, folder)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            uri = f"{root}/{uuid.uuid4().hex}.wacz"
            file_system, path = FileSystem.from_uri(uri)
            with (
                file_system.open_output_stream(path, buffer_size=_READ_BYTES) as file,
                zipfile.ZipFile(file, "w") as package,
            ):
                record_count = _fill_package(
                    package, chain([first_row], rows), package_bytes
                )
            yield uri, record_count

    records = _pages_to_records(pages, captured_at, min_revisit_bytes)
    manifest = map_rows(records, write_partition, "package string, records long")
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{_MANIFEST}")
