"""Split batches of texts into words stored as flat arrays.

Separators are always ASCII, so splitting UTF-8 bytes never breaks a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(count)`` for each count."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Segments:
    """A batch of texts split into words or pre-tokens.

    Segment ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and text ``t`` contains the segments from
    ``bounds[t]`` (inclusive) to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of segments in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each segment belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the segments; return the distinct values and each segment's index."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        encoded = segments.dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Segments:
    """Split texts into words using a table from :func:`build_translation_table`.

    Each word keeps one trailing space, so a space-joined n-gram is a contiguous slice of the data.
    """
    joined = np.frombuffer(
        b" ".join([*texts, b""]).translate(translation_table), np.uint8
    )
    is_word_byte = joined != SPACE
    is_terminator = np.zeros_like(is_word_byte)
    is_terminator[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
    data = joined[is_word_byte | is_terminator]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return Segments(
        data,
        np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
        np.searchsorted(np.flatnonzero(is_terminator), text_starts),
    )
