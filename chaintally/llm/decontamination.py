"""Benchmark decontamination using a prefix-filtered set containment join.

Each window of a benchmark item is a set of positional word shingles, all of which must occur in a
matching document. A single-shingle prefix is therefore sufficient, and the rarest shingle is used
as the join key. Candidate pairs that pass the length and position filters are then verified word
for word.

The corpus is scanned once and never shuffled. A fixed-size hash filter reduces it to passages that
are long enough for a window and contain only shingles that may occur in the benchmark. A benchmark
that saturates the filter sends more false positives to the join, but causes no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
    zip_with,
)

from chaintally.llm.joins import MaterializedLookup, null_safe_hash, exclude_documents
from chaintally.llm.tasks import measure_texts, share, slice_text_batches, to_utf8_bytes
from chaintally.llm.words import (
    Segments,
    hash_values,
    segment_positions,
    build_translation_table,
    split_words,
)
from chaintally.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# The shingle filter has at most 2 ** MAX_SCREEN_BITS two-byte slots.
MAX_SCREEN_BITS = 24

_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = build_translation_table(
    bytes(range(128)).translate(None, _WORD_BYTES), fold_case=True
)
# Fibonacci hashing: an odd multiplier (2 ** 64 / golden ratio) mixes a hash into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_shingles(words: Segments, bits: int) -> dict[int, np.ndarray]:
    """Return the filter slot of the shingle starting at each word, keyed by shingle size."""
    unique_words, indices = words.distinct()
    word_hashes = hash_values(unique_words)[indices]
    slots = {}
    shingle_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for size in range(1, SHINGLE_WORDS + 1):
        shingle_hashes = (
            shingle_hashes[:-1] + word_hashes[size - 1 :]
        ) * _HASH_MULTIPLIER
        slots[size] = (shingle_hashes >> np.uint64(64 - bits)).view(np.int64)
    return slots


def _length_bitmask(length: int) -> int:
    return 1 << length % 16


def _join_words(words: Segments, start: int, stop: int) -> str:
    with_trailing_space = words.data[words.offsets[start] : words.offsets[stop]]
    return with_trailing_space[:-1].tobytes().decode(errors="replace")


@dataclass(frozen=True)
class _ShingleFilter:
    """Hash filter where each slot is a bitmask of the window ``lengths`` with a shingle in it."""

    flags: np.ndarray
    bits: int
    lengths: list[int]

    def passages(self, texts: list[bytes]) -> list:
        """Return each text's word count and the maximal passages that may contain a window."""
        words = split_words(texts, _NORMALIZATION_TABLE)
        text_ids = words.owners
        slots = _hash_shingles(words, self.bits)
        # Word i of text t is at i + t + 1, which leaves a gap before and after every text.
        covered = np.zeros(len(text_ids) + len(texts) + 1, bool)
        for length in self.lengths:
            size = min(length, SHINGLE_WORDS)
            is_candidate = (self.flags[slots[size]] & _length_bitmask(length)) != 0
            for _ in range(length - size):
                is_candidate = is_candidate[:-1] & is_candidate[1:]
            starts = np.flatnonzero(is_candidate)
            starts = starts[text_ids[starts] == text_ids[starts + length - 1]]
            for offset in range(1, length + 1):
                covered[starts + text_ids[starts] + offset] = True

        spans = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        span_text_ids = np.searchsorted(padded_bounds, spans[:, 0], side="right") - 1
        candidates: list[list[dict]] = [[] for _ in texts]
        for text_id, (start, stop) in zip(
            span_text_ids.tolist(), (spans - span_text_ids[:, None]).tolist()
        ):
            passage = _join_words(words, start, stop)
            candidates[text_id].append(
                {"first_word": start - words.bounds[text_id], "passage": passage}
            )
        return [words.counts, candidates]


def _build_shingle_filter(items: DataFrame) -> _ShingleFilter:
    total_words, lengths = items.agg(F.sum("n_words"), collect_set("length")).first()
    bits = min((total_words or 0).bit_length() + 6, MAX_SCREEN_BITS)

    def compute_slot_flags(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"].to_pylist(), _NORMALIZATION_TABLE)
            slots = _hash_shingles(words, bits)
            for length in lengths:
                size = min(length, SHINGLE_WORDS)
                counts = np.where(
                    batch["length"].to_numpy() == length, words.counts - size + 1, 0
                )
                starts = np.repeat(words.bounds[:-1], counts) + segment_positions(
                    counts
                )
                used_slots = np.unique(slots[size][starts]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "slot": used_slots,
                        "flag": np.full_like(used_slots, _length_bitmask(length)),
                    }
                )

    slot_flags = (
        items.select("length", to_utf8_bytes("text").alias("text"))
        .mapInArrow(compute_slot_flags, "slot int, flag int")
        .groupBy("slot")
        .agg(bit_or("flag").alias("flags"))
        .toArrow()
    )
    flags = np.zeros(1 << bits, np.uint16)
    flags[slot_flags["slot"].to_numpy()] = slot_flags["flags"].to_numpy()
    return _ShingleFilter(flags, bits, lengths)


def _prepare_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Normalize item text, drop items with no words and add the window ``length``."""

    def normalize_texts(texts: list[bytes]) -> list:
        words = split_words(texts, _NORMALIZATION_TABLE)
        spans = zip(words.bounds, words.bounds[1:])
        return [
            words.counts,
            [_join_words(words, start, stop) for start, stop in spans],
        ]

    raw_items = benchmark.select(col("item_id").cast("string"), "text")
    items = measure_texts(
        raw_items, normalize_texts, "n_words int, text string"
    ).filter("n_words > 0")
    return materialize(
        items.withColumn("length", least("n_words", lit(window_words))), "items"
    )


def _explode_offsets(n_words: Column, size: Column) -> Column:
    """Explode to one row per zero-based offset at which ``size`` words fit in ``n_words``."""
    return explode(sequence(lit(0), n_words - size))


def _slice_words(words_col: str, start: Column, size: Column) -> Column:
    return F.slice(words_col, start + 1, size)


def _extract_window_shingles(items: DataFrame) -> DataFrame:
    """Return one row per ``shingle`` of each item ``window``, with its ``offset`` in the window."""
    length = col("length")
    size = least(length, lit(SHINGLE_WORDS))
    return (
        items.withColumn("words", split("text", " "))
        .withColumn("start", _explode_offsets(col("n_words"), length))
        .select(
            "item_id",
            length,
            _slice_words("words", col("start"), length).alias("window"),
        )
        .withColumn("offset", _explode_offsets(length, size))
        .withColumn("shingle", xxhash64(_slice_words("window", col("offset"), size)))
    )


def _extract_passage_shingles(passages: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per passage ``shingle``, with enough ``context`` for any enclosing window."""
    position, size = col("position"), col("size")
    shingle_sizes = sorted({min(length, SHINGLE_WORDS) for length in lengths})
    context_radius = max(lengths, default=0) - size
    context_start = greatest(position - context_radius, lit(0))
    return (
        passages.select("passage_key", split("passage", " ").alias("words"))
        .withColumn("size", explode(lit(shingle_sizes).cast("array<int>")))
        .filter(F.size("words") >= size)
        .withColumn("position", _explode_offsets(F.size("words"), size))
        .select(
            "passage_key",
            position,
            F.size("words").alias("passage_words"),
            xxhash64(_slice_words("words", position, size)).alias("shingle"),
            context_start.alias("context_start"),
            _slice_words("words", context_start, size + 2 * context_radius).alias(
                "context"
            ),
        )
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, passage_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle, pruning windows with a shingle found in no passage."""
    frequencies = MaterializedLookup(passage_shingles.groupBy("shingle").count())
    sort_key = struct(zeroifnull("count").alias("count"), "shingle", "offset")
    return (
        frequencies.join(window_shingles, ["shingle"], "left")
        .groupBy("item_id", "length", "window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.count") > 0)
        .select("item_id", "length", "window", "rarest.shingle", "rarest.offset")
    )


def _verify_candidates(passage_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``item_ids`` and sorted word positions (``hits``) for passages with an exact match."""
    start = col("position") - col("offset")
    length = col("length")
    matched_positions = flatten(collect_set(sequence(start, start + length - 1)))
    return (
        MaterializedLookup(prefixes)
        .join(passage_shingles, ["shingle"])
        .filter(length <= col("passage_words"))
        .filter(start.between(0, col("passage_words") - length))
        .filter(
            _slice_words(
                "context", greatest(start - col("context_start"), lit(0)), length
            )
            == col("window")
        )
        .groupBy("passage_key")
        .agg(
            collect_set("item_id").alias("item_ids"),
            sort_array(array_distinct(matched_positions)).alias("hits"),
        )
    )


def _spans(positions: Column, offset: Column) -> Column:
    """Merge sorted positions into contiguous ``[start, stop)`` spans, shifted by ``offset``."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, stop: struct(
            (start + offset).alias("start"), (stop + offset).alias("stop")
        ),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find document spans that match ``window_words`` consecutive words of a benchmark item.

    Shorter items must match in full. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Returns ``doc_id``, ``content_hash``, ``n_words``, the matched
    word ``spans``, their total length ``n_hit``, and ``item_ids`` as sorted strings.

    Null and empty texts in either input have no words, and texts are never truncated. Each
    document row yields one output row, even with a duplicate or null id. Benchmark rows that share
    an id count as one item; rows with a null id still match but are omitted from ``item_ids``. An
    empty benchmark matches nothing. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")
    items = _prepare_benchmark_items(benchmark, window_words)
    shingle_filter = _build_shingle_filter(items)
    shared_filter = share(docs.sparkSession, shingle_filter)
    scanned_docs = measure_texts(
        docs.select("doc_id", null_safe_hash("text").alias("content_hash"), "text"),
        lambda texts: shared_filter.value.passages(texts),
        "n_words long, passages array<struct<first_word long, passage string>>",
    )
    scanned_docs = materialize(
        scanned_docs.withColumn("row", monotonically_increasing_id()), "screened"
    )

    doc_columns = ["doc_id", "content_hash", "n_words"]
    candidates = scanned_docs.select(
        "row", *doc_columns, inline("passages")
    ).withColumn("passage_key", unhex(sha2("passage", 256)))
    # Deduplicate passages across documents so each is joined and verified only once.
    passages = materialize(
        candidates.select("passage_key", "passage").distinct(), "passages"
    )
    shingles = _extract_passage_shingles(passages, shingle_filter.lengths)
    matches = MaterializedLookup(
        _verify_candidates(
            shingles, _select_rarest_shingles(_extract_window_shingles(items), shingles)
        )
    )

    spans = _spans(col("hits"), col("first_word"))
    candidate_docs = (
        matches.join(candidates.drop("passage"), ["passage_key"], "left")
        .groupBy("row", *doc_columns)
        .agg(
            sort_array(flatten(collect_list(spans))).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .drop("row")
    )
    clean_docs = scanned_docs.filter(F.size("passages") == 0).select(
        *doc_columns, array().alias("spans"), array().alias("item_ids")
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s["stop"] - s["start"]
    )
    return candidate_docs.unionByName(clean_docs).withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents with a :func:`find_contamination` match, leaving other rows unchanged."""
    contamination = find_contamination(docs, benchmark, window_words)
    return exclude_documents(docs, contamination.filter(col("n_hit") > 0))
