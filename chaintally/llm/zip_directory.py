"""List the members of a ZIP file using a few range reads. Supports ZIP64 for large files."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Layout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# Signatures and struct formats of the ZIP records; "x" skips an unused byte.
_END = _Layout(b"PK\x05\x06", "<10xHIIH")
_LOCATOR_64 = _Layout(b"PK\x06\x07", "<8xQ4x")
_END_64 = _Layout(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = _Layout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<26xHH")
_LONGEST_COMMENT = 0xFFFF
_SEE_ZIP64 = 0xFFFFFFFF
_ZIP64_EXTRA = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class ArchiveError(ValueError):
    """Raised when a package, index or record does not conform to its format."""


class Member(NamedTuple):
    """A ZIP member whose data starts at ``data_offset`` and is ``data_bytes`` bytes long."""

    member: str
    method: int
    data_offset: int
    data_bytes: int


def _unpack(layout: _Layout, data: bytes, offset: int = 0) -> tuple[int, ...]:
    if (
        not data.startswith(layout.signature, offset)
        or len(data) < offset + layout.size
    ):
        raise ArchiveError(
            f"Expected a ZIP record that starts with {layout.signature!r}"
        )
    return struct.unpack_from(layout.fields, data, offset)


def _read(file: pa.NativeFile, layout: _Layout, offset: int) -> tuple[int, ...]:
    return _unpack(layout, file.read_at(layout.size, offset))


def _find_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), _LOCATOR_64.size + _END.size + _LONGEST_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    for pos in range(len(tail) - _END.size, -1, -1):
        if not tail.startswith(_END.signature, pos):
            continue
        *directory_info, comment_size = _unpack(_END, tail, pos)
        # The signature may also appear in a comment; only the real record's comment ends at EOF.
        if pos + _END.size + comment_size != len(tail):
            continue
        locator_pos = pos - _LOCATOR_64.size
        if locator_pos >= 0 and tail.startswith(_LOCATOR_64.signature, locator_pos):
            return _read(file, _END_64, *_unpack(_LOCATOR_64, tail, locator_pos))
        return tuple(directory_info)
    raise ArchiveError("The end of the ZIP directory is missing")


def _apply_zip64_extra(values: tuple[int, ...], extra_fields: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    while _SEE_ZIP64 in values and len(extra_fields) >= 4:
        header_id, size = struct.unpack_from("<HH", extra_fields)
        if header_id == _ZIP64_EXTRA:
            values_64 = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra_fields, 4)
            )
            return [
                next(values_64) if value == _SEE_ZIP64 else value for value in values
            ]
        extra_fields = extra_fields[4 + size :]
    return list(values)


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield each member listed in the central directory without reading its data."""
    entry_count, directory_size, directory_offset = _find_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = _unpack(_CENTRAL_HEADER, directory, pos)
        name_pos = pos + _CENTRAL_HEADER.size
        extra_pos = name_pos + name_size
        pos = extra_pos + extra_size + comment_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra_fields = directory[extra_pos : extra_pos + extra_size]
        _, compressed_size, offset = _apply_zip64_extra(
            (file_size, compressed_size, offset), extra_fields
        )
        # The local header's extra fields may differ from those in the central directory entry.
        header_size = _LOCAL_HEADER.size + sum(_read(file, _LOCAL_HEADER, offset))
        yield Member(name, method, offset + header_size, compressed_size)
