"""Order-preserving packing of documents into training sequences using dynamic programming.

A sequence can end at a document boundary at no cost, or at a sentence boundary with a penalty.
Split points are chosen to minimise padding plus penalties. The optimal cost of a split is a
sliding-window minimum over the splits at most one sequence earlier, which a monotonic queue
provides in amortised constant time.

The sorted corpus is range-partitioned into runs that are packed independently. Run boundaries are
derived from document hashes, so the result does not depend on file layout, partitioning or retries.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    log2,
    lpad,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chaintally.llm.tasks import iter_tuples, prefer_small_batches, share, to_utf8_bytes
from chaintally.llm.tokenizing import ID_TYPE, Encoder
from chaintally.llm.words import WHITE_SPACE, Segments, segment_positions
from chaintally.operators.frames import cached

# Bytes of text a task packs at a time. Bounds memory usage regardless of run size.
BLOCK_BYTES = 2 << 20
# Maximum number of sampled keys collected to compute run boundaries. Above this, runs get larger.
MAX_MARKS = 2_000_000
_SAMPLES_PER_RUN = 16
# Per-row overhead, so that empty documents also count towards run and block sizes.
_ROW_BYTES = 32

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id and split penalties, measured in padding tokens.

    Sentences longer than ``long_sentence`` tokens can also be split every ``stride`` tokens, at a
    cost of ``truncation_penalty``. Otherwise they could waste most of a sequence or not fit at all.
    """

    sequence_tokens: int
    end_id: int
    sentence_penalty: int = 24
    truncation_penalty: int = 96
    long_sentence: int = 96
    stride: int = 16

    def __post_init__(self) -> None:
        if min(self.sequence_tokens, self.stride) < 1:
            raise ValueError("Sequences and strides have at least one token")


def find_optimal_splits(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including both endpoints.

    Positions must be increasing, with gaps of at most ``capacity``. Padding is total capacity minus
    the token count, which is constant, so the cost of each sequence is simply its capacity.
    """
    predecessors = [0] * len(positions)
    # Monotonic queue of candidate sequence starts as (cost, max end, index), in ascending cost.
    queue = deque([(0, positions[0] + capacity, 0)])
    for index in range(1, len(positions)):
        while queue[0][1] < positions[index]:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += capacity + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, positions[index] + capacity, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _find_sentence_starts(pre_tokens: Segments) -> np.ndarray:
    """Return indices of pre-tokens starting with a line break, or with whitespace after ``.!?``."""
    starts = pre_tokens.offsets[:-1]
    first_byte = pre_tokens.data[starts]
    previous_byte = pre_tokens.data[starts - 1]
    is_terminator, is_space = (
        np.isin(np.arange(256), list(chars)) for chars in (b".!?", WHITE_SPACE)
    )
    is_line_break = (first_byte == ord("\n")) | (first_byte == ord("\r"))
    return np.flatnonzero(
        is_line_break | (is_terminator[previous_byte] & is_space[first_byte])
    )


def _find_candidate_splits(
    documents: np.ndarray, sentence_offsets: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the token positions where a sequence can end and the penalty for each."""
    boundaries = np.union1d(documents, sentence_offsets)
    lengths = np.diff(boundaries)
    stride = min(config.stride, config.sequence_tokens)
    is_long = lengths > min(config.long_sentence, config.sequence_tokens)
    counts = np.append(np.where(is_long, -(-lengths // stride), 1), 1)
    steps = segment_positions(counts)
    positions = np.repeat(boundaries, counts) + steps * stride
    penalties = np.where(steps > 0, config.truncation_penalty, config.sentence_penalty)
    penalties[np.searchsorted(positions, documents)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_block(
    doc_ids: list,
    texts: list[bytes],
    first_sequence_id: int,
    encoder: Encoder,
    config: PackingConfig,
) -> pa.RecordBatch:
    pre_tokens = encoder.split(texts)
    token_ids, token_offsets = encoder.ids(pre_tokens)
    text_offsets = token_offsets[pre_tokens.bounds]
    token_ids = np.insert(token_ids, text_offsets[1:], config.end_id)
    doc_offsets = text_offsets + np.arange(len(text_offsets))
    sentence_starts = _find_sentence_starts(pre_tokens)
    sentence_offsets = (
        token_offsets[sentence_starts]
        + np.searchsorted(pre_tokens.bounds, sentence_starts, side="right")
        - 1
    )

    candidates = _find_candidate_splits(doc_offsets, sentence_offsets, config)
    splits = np.array(find_optimal_splits(*candidates, config.sequence_tokens))
    chunk_bounds = np.union1d(doc_offsets, splits)
    starts = chunk_bounds[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(splits, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(chunk_bounds),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": [chunk.tobytes() for chunk in np.split(token_ids, starts[1:])],
        }
    )


def _assign_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, int | None, bytes]]:
    """Yield (run, block index within the run, doc_id, text) for each row of the sorted input."""
    for run, rows in groupby(iter_tuples(batches), itemgetter(0)):
        byte_offset = 0
        for _, doc_id, text in rows:
            yield run, byte_offset // BLOCK_BYTES, doc_id, text
            byte_offset += len(text) + _ROW_BYTES


def _sample_run_boundaries(keyed_docs: DataFrame) -> np.ndarray:
    """Return the sorted keys at which new runs start.

    Documents are sampled with probability proportional to size. Gaps between individual samples
    vary widely, so each run spans many samples to keep run sizes nearly equal. Samples are counted
    on the executors, and the sampling rate is halved until few enough remain to collect.
    """
    samples = keyed_docs.filter(col("draw") < _SAMPLES_PER_RUN)
    with cached(samples.select("key", floor(log2("draw")).alias("level"))) as samples:
        counts = dict(sorted(samples.groupBy("level").count().collect()))
        cumulative_counts = accumulate(counts.values())
        levels = [
            level
            for level, total in zip(counts, cumulative_counts)
            if total <= MAX_MARKS
        ]
        keys = samples.filter(col("level").isin(levels)).toArrow()["key"].to_pylist()
    return np.unique(np.array(keys, "S32"))[_SAMPLES_PER_RUN::_SAMPLES_PER_RUN]


def _partition_into_runs(docs: DataFrame, run_bytes: int) -> DataFrame:
    """Assign each document a ``run``, repartition by run and sort within partitions."""
    doc_id = col("doc_id").cast("long")
    content_hash = xxhash64("doc_id", "text")
    sort_keys = [coalesce(doc_id.bitwiseXOR(lit(-(2**63))), lit(-1)), content_hash]
    text = to_utf8_bytes("text")
    sample_score = (pmod(content_hash, lit(run_bytes)) + 0.5) / (
        octet_length(text) + _ROW_BYTES
    )
    keyed_docs = docs.select(
        doc_id,
        text.alias("text"),
        concat(*[lpad(F.hex(part), 16, "0") for part in sort_keys]).alias("key"),
        sample_score.alias("draw"),
    )
    boundaries = _sample_run_boundaries(keyed_docs)
    shared_boundaries = share(docs.sparkSession, boundaries)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @arrow_udf("long")
    def assign_run(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                shared_boundaries.value, np.array(keys.to_pylist(), "S32"), "right"
            )
        )

    return (
        keyed_docs.withColumn("run", assign_run("key"))
        .repartitionById(
            min(num_partitions, len(boundaries) + 1), col("run").cast("int")
        )
        .sortWithinPartitions("run", "key")
        .select("run", "doc_id", "text")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig,
    run_bytes: int = 2 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk.

    Each chunk has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, a ``sequence_id``, an ``offset`` in that sequence, and token ``ids`` as little-endian
    32-bit integers. Sequence ids increase with document ids, with gaps between runs of about
    ``run_bytes``. Text is shuffled and tokenized only once.

    Null or empty text produces only the end-of-document token, and long text spans as many
    sequences as needed. Duplicate rows are each packed. Null ids sort last, and rows with the same
    id are ordered by a hash of their text. Cost ties are broken in favour of later splits. Empty
    input returns no rows. Other columns are ignored.
    """
    prefer_small_batches(docs.sparkSession)
    encoder = share(docs.sparkSession, Encoder(tokenizer_path))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, rows in groupby(_assign_blocks(batches), itemgetter(0)):
            next_sequence_id = run << 32
            for _, block in groupby(rows, itemgetter(1)):
                _, _, doc_ids, texts = map(list, zip(*block))
                chunks = _pack_block(
                    doc_ids, texts, next_sequence_id, encoder.value, config
                )
                next_sequence_id = chunks["sequence_id"][-1].as_py() + 1
                yield chunks

    return _partition_into_runs(docs, run_bytes).mapInArrow(
        pack_partition, _CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, config: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into ``sequence_id``, ``n_tokens`` and ``ids`` rows for a data loader.

    A sequence is padded to full length, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))["ids"]
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(
        config.sequence_tokens
    )
    pad_bytes = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            aggregate(
                sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk)
            ).alias("ids"),
        )
        .withColumn(
            "ids",
            rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), pad_bytes),
        )
    )
