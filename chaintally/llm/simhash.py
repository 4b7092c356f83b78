"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. The index keys fingerprints by position and byte value. Two fingerprints in the same
posting list form a candidate pair, which is verified only if enough of its bytes match.

A byte has only 256 values, so single-byte posting lists would grow linearly with the corpus, and
candidate pairs quadratically. Lists are therefore intersected across more positions until they are
short. A pair is emitted only from the list of its first matching positions, so it is found exactly
once at any index depth.
"""

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from chaintally.graph.components import find_component_roots
from chaintally.llm.joins import (
    MaterializedLookup,
    null_safe_hash,
    match_documents,
    exclude_documents,
)
from chaintally.llm.tasks import measure_texts
from chaintally.llm.words import (
    WHITE_SPACE,
    segment_positions,
    build_translation_table,
    split_words,
)
from chaintally.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BYTES = 8

# The initial index depth keeps posting lists within USUAL_LIST_LENGTH for uniformly distributed
# fingerprints. Skewed lists longer than CROWDED_LIST_LENGTH are split to the maximum depth.
USUAL_LIST_LENGTH = 16
CROWDED_LIST_LENGTH = 256

_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, fold_case=True)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _simhash(texts: list[bytes], shingle_size: int) -> np.ndarray:
    words = split_words(texts, _TRANSLATION_TABLE)
    window_sizes = np.minimum(words.counts, shingle_size)
    shingle_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = words.bounds[text_indices] + segment_positions(shingle_counts)
    starts = words.offsets[first_words]
    stops = words.offsets[first_words + window_sizes[text_indices]] - 1
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:stop], HASH_SEED)
        for start, stop in zip(starts.data, stops.data)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(text_indices))
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BYTES)
    )

    bit_counts = []
    for column in hash_bytes.T:
        histograms = np.bincount(
            text_indices * 256 + column, minlength=len(texts) * 256
        )
        bit_counts.append(histograms.reshape(-1, 256) @ _BITS_OF_BYTE)
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, shingle_size: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id``, ``content_hash`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half the shingles, counting duplicates. A text with fewer than
    ``shingle_size`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle has at least one word")
    return measure_texts(
        docs.select("doc_id", null_safe_hash("text").alias("content_hash"), "text"),
        lambda texts: [_simhash(texts, shingle_size)],
        "fingerprint long",
    )


def _to_bitmask(positions: tuple[int, ...]) -> int:
    return sum(1 << position for position in positions)


def _byte_at(value: Column, position: int) -> Column:
    return value.bitwiseAND(shiftleft(lit(0xFF).cast("long"), 8 * position))


def _build_postings(fingerprints_df: DataFrame, position_masks: Column) -> DataFrame:
    """Emit one posting per fingerprint and ``positions`` mask, keyed by the masked ``bytes``."""
    masked_bytes = [
        _byte_at(col("fingerprint"), i) * getbit("positions", lit(i))
        for i in range(FINGERPRINT_BYTES)
    ]
    exploded = fingerprints_df.select(
        "fingerprint", explode(position_masks).alias("positions")
    )
    return exploded.withColumn(
        "bytes", reduce(lambda left, right: left.bitwiseOR(right), masked_bytes)
    )


def _build_inverted_index(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Build posting lists, splitting skewed ones to at most ``256 ** max_distance`` entries."""
    max_depth = FINGERPRINT_BYTES - max_distance
    num_fingerprints = fingerprints_df.count()
    depth = 1
    while depth < max_depth and num_fingerprints > USUAL_LIST_LENGTH * 256**depth:
        depth += 1
    # Map each possible prefix of a pair's matching positions to its full-depth position masks.
    extensions: dict[int, list[int]] = {}
    for positions in combinations(range(FINGERPRINT_BYTES), max_depth):
        extensions.setdefault(_to_bitmask(positions[:depth]), []).append(
            _to_bitmask(positions)
        )

    postings = _build_postings(fingerprints_df, lit(list(extensions)))
    posting_counts = postings.groupBy("positions", "bytes").count()
    skewed_keys = MaterializedLookup(
        posting_counts.filter(col("count") > CROWDED_LIST_LENGTH)
    )
    extended_masks = map_from_arrays(
        lit(list(extensions)), lit(list(extensions.values()))
    )[col("positions")]
    return _build_postings(
        skewed_keys.join(postings, ["positions", "bytes"], "left"),
        when(col("count").isNull(), array("positions")).otherwise(extended_masks),
    )


def find_similar_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each pair within Hamming distance ``max_distance`` once, with ``source < target``.

    ``fingerprints_df`` must be unique on ``fingerprint`` and is scanned several times.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"The index needs a shared byte, so a distance below {FINGERPRINT_BYTES}"
        )
    index = _build_inverted_index(fingerprints_df, max_distance).hint("merge")
    diff_bits = col("source").bitwiseXOR(col("target"))
    match_mask = sum(
        (_byte_at(diff_bits, i) == 0).cast("int") * (1 << i)
        for i in range(FINGERPRINT_BYTES)
    )
    extra_matches = match_mask - col("positions") + (1 << FINGERPRINT_BYTES)
    is_first_match = extra_matches.bitwiseAND(-extra_matches) > col("positions")
    return (
        index.withColumnRenamed("fingerprint", "source")
        .join(index.withColumnRenamed("fingerprint", "target"), ["positions", "bytes"])
        .filter(col("source") < col("target"))
        .filter(bit_count(match_mask) >= FINGERPRINT_BYTES - max_distance)
        .filter(is_first_match & (bit_count(diff_bits) <= max_distance))
        .select("source", "target")
    )


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by content hash."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "content_hash")


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns the :func:`fingerprints` columns plus ``component_id``, the smallest id in the
    component, and ``is_first``, which flags that document. Fingerprints are deduplicated before the
    similarity search, so any number of exact duplicates costs a single entry.

    Null texts and texts with no words share fingerprint 0 and are grouped together. Texts are never
    truncated. Each input row produces one output row, and duplicate rows get identical results.
    Null ids sort last, and ties on id are broken by content hash. Empty input returns no rows.
    Other columns are ignored.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_size), "fingerprints")
    aggregated = fingerprints_df.groupBy("fingerprint").agg(
        F.min(_document_sort_key()).alias("first"), count("*").alias("copies")
    )
    distinct_fingerprints = materialize(aggregated, "fingerprint-classes")
    edges = materialize(
        find_similar_pairs(distinct_fingerprints, max_distance), "fingerprint-links"
    )

    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        distinct_fingerprints.join(roots, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root")),
        "fingerprint-groups",
    )
    root_lookup = MaterializedLookup(
        members.groupBy("root").agg(F.min("first").alias("first"))
    )
    fingerprint_lookup = MaterializedLookup(
        root_lookup.join(members.drop("first"), ["root"]).drop("root")
    )
    canonical_key = coalesce("first", _document_sort_key())
    return fingerprint_lookup.join(fingerprints_df, ["fingerprint"], "left").select(
        *fingerprints_df.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == _document_sort_key()).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep only the first row of each :func:`group_near_duplicates` group, unchanged."""
    duplicates = materialize(
        group_near_duplicates(docs, shingle_size, max_distance)
        .groupBy("doc_id", "content_hash", "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1)),
        "near-duplicates",
    )
    deduplicated = exclude_documents(docs, duplicates)
    keys_to_restore = MaterializedLookup(duplicates.filter("is_first"))
    if keys_to_restore.is_empty:
        return deduplicated
    # Rows with the same id and text share a join key and were all excluded, so restore one per key.
    restored = (
        match_documents(docs, keys_to_restore, "left_semi")
        .select(struct("*").alias("row"))
        .groupBy("row.doc_id", null_safe_hash("row.text"))
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return deduplicated.union(restored.select("row.*"))
