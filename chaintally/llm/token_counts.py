"""Exact token counts using a two-tier map-side lookup.

The first tier is a compact broadcast hash table with the token counts of frequent pre-tokens. The
second is a per-worker cache that falls back to the tokenizer. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from chaintally.llm.tasks import (
    SLICE_BYTES,
    measure_texts,
    share,
    slice_text_batches,
    to_utf8_bytes,
)
from chaintally.llm.tokenizing import MAX_CACHED_LENGTH, Encoder
from chaintally.llm.words import hash_values, segment_sums

MISSING = -1


class TokenCountTable:
    """Open-addressing table of token counts by 64-bit hash (load factor <= 0.5, 10-byte slots)."""

    def __init__(self, hashes: np.ndarray, token_counts: np.ndarray) -> None:
        self._size = 2 << len(hashes).bit_length()
        self._hashes = np.zeros(self._size, np.uint64)
        self._lengths = np.full(self._size, MISSING, np.int16)
        slots = self._home(hashes)
        while len(hashes):
            is_free = self._lengths[slots] == MISSING
            self._hashes[slots[is_free]] = hashes[is_free]
            is_inserted = is_free & (self._hashes[slots] == hashes)
            self._lengths[slots[is_inserted]] = token_counts[is_inserted]
            hashes = hashes[~is_inserted]
            token_counts = token_counts[~is_inserted]
            slots = (slots[~is_inserted] + 1) % self._size

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or ``MISSING`` if it is not in the table."""
        result = np.full(len(hashes), MISSING, np.int64)
        pending = np.arange(len(hashes))
        slots = self._home(hashes)
        while len(pending):
            token_counts = self._lengths[slots]
            is_match = self._hashes[slots] == hashes[pending]
            result[pending[is_match]] = token_counts[is_match]
            keep_probing = ~is_match & (token_counts != MISSING)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % self._size
        return result

    def _home(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(self._size - 1)).astype(np.int64)


def _build_token_count_table(
    docs: DataFrame, encoder: Broadcast, max_entries: int, sample_size: int
) -> TokenCountTable:
    """Build a lookup table of the most frequent pre-tokens in about ``sample_size`` documents."""

    def encode_frequent_pre_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies: Counter[bytes] = Counter()
        for batch in slice_text_batches(batches):
            unique_pre_tokens, indices = encoder.value.split(
                batch["text"].to_pylist()
            ).distinct()
            counts = zip(unique_pre_tokens, np.bincount(indices).tolist())
            frequencies.update(
                {
                    text: count
                    for text, count in counts
                    if len(text) <= MAX_CACHED_LENGTH
                }
            )
            if len(frequencies) > 4 * max_entries:
                frequencies = Counter(dict(frequencies.most_common(2 * max_entries)))
        top_pre_tokens = [
            pre_token for pre_token, _ in frequencies.most_common(max_entries)
        ]
        token_counts = encoder.value.encode(top_pre_tokens)[1].astype(np.int16)
        yield pa.record_batch(
            {"hash": hash_values(top_pre_tokens).view(np.int64), "length": token_counts}
        )

    sample = (
        docs.select(to_utf8_bytes("text").alias("text"))
        .sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
        .filter(octet_length("text") <= SLICE_BYTES)
    )
    table = (
        sample.repartition(1)
        .mapInArrow(encode_frequent_pre_tokens, "hash long, length short")
        .toArrow()
    )
    return TokenCountTable(
        table["hash"].to_numpy().view(np.uint64), table["length"].to_numpy()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_table_entries: int = 130_000,
    sample_size: int = 5_000,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, without adding special tokens.

    Texts are never truncated. ``max_table_entries`` and ``sample_size`` only control which
    pre-tokens are in the broadcast table and never affect the counts.

    A null or empty text has zero bytes and zero tokens. Each input row produces one output row,
    even if its id is duplicated or null. Empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = share(spark, Encoder(tokenizer_path))
    count_table = share(
        spark, _build_token_count_table(docs, encoder, max_table_entries, sample_size)
    )

    def count_batch(texts: list[bytes]) -> list:
        pre_tokens = encoder.value.split(texts)
        unique_pre_tokens, indices = pre_tokens.distinct()
        token_counts = count_table.value.get(hash_values(unique_pre_tokens))
        misses = np.flatnonzero(token_counts == MISSING).tolist()
        _, token_counts[misses] = encoder.value.encode(
            [unique_pre_tokens[i] for i in misses]
        )
        return [
            list(map(len, texts)),
            segment_sums(token_counts[indices], pre_tokens.bounds),
        ]

    return measure_texts(
        docs.select("doc_id", "text"), count_batch, "n_bytes long, n_tokens long"
    )
