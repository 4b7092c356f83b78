"""Tokenization with a pre-token cache, so a worker encodes each distinct word roughly once.

A pre-token is a span of text that a tokenizer encodes independently of its context. Texts are split
before whitespace and before punctuation that follows an ASCII letter. The tokenizer may split a
pre-token further, and it assigns all token ids, including those of special tokens.
"""

import os
import string
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chaintally.llm.words import WHITE_SPACE, Segments, hash_values, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# Each worker has a direct-mapped cache array of about 50 MB. A slot holds one pre-token within the
# byte and id limits below. A collision evicts the entry unless it was hit in the current call.
CACHE_SLOTS = 1 << 20
MAX_CACHED_LENGTH = 24
_MAX_CACHED_IDS = 12
_ENCODE_BATCH_SIZE = 256

# The low nibble holds a byte's character classes. The high nibble holds the classes of preceding
# byte after which it starts a new pre-token.
_SOLID, _LETTER = 1, 2
_BYTE_FLAGS = bytes(
    _SOLID * (byte > 0x20)
    | _LETTER * (chr(byte) in string.ascii_letters)
    | (_SOLID * (byte in WHITE_SPACE) | _LETTER * (byte in b".,!?;:")) << 4
    for byte in range(256)
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Synthetic text covering every kind of split point, to check whether splitting changes token ids.
_PROBE_TEXT = "It's 12 o'clock,  isn't it?\n\nYes.\r\n\tÜber  café: a.b; x!! (1)\n  end of the day "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def _safe_split_mask(buffer: bytes) -> np.ndarray:
    """Return a mask over byte offsets, including the end, marking where a pre-token may start."""
    data = np.frombuffer(buffer, np.uint8)
    flags = np.frombuffer(buffer.translate(_BYTE_FLAGS), np.uint8)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = flags[:-1] & (flags[1:] >> 4)
    after_multibyte = np.flatnonzero(split_mask[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    split_mask[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return split_mask


def _bytes_per_id(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length for a byte-level tokenizer with no normalizer, else None."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


class Encoder:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) tokenizer with a bounded cache.

    The file is read once, on the driver. If splitting would change the token ids, for example
    because the tokenizer adds a prefix to every input, each text is encoded as a single pre-token.
    """

    def __init__(self, path: str) -> None:
        if path.endswith(".model"):
            self._model = SentencePieceProcessor(model_file=path)
            self._highest_id = self._model.vocab_size() - 1
            self._id_bytes = None
        else:
            self._model = Tokenizer.from_file(path)
            self._model.no_truncation()
            self._model.no_padding()
            self._highest_id = max(self._model.get_vocab().values())
            self._id_bytes = _bytes_per_id(self._model)
        probe = _PROBE_TEXT.encode()
        offsets = [0, *np.flatnonzero(_safe_split_mask(probe)), len(probe)]
        split_ids, _ = self._encode_apart(
            [probe[start:stop] for start, stop in pairwise(offsets)]
        )
        self._separable = np.array_equal(split_ids, self._encode_apart([probe])[0])

    def split(self, texts: Sequence[bytes]) -> Segments:
        """Split texts into pre-tokens."""
        buffer = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_mask = (
            _safe_split_mask(buffer)
            if self._separable
            else np.zeros(len(buffer) + 1, bool)
        )
        split_mask[text_offsets] = True
        offsets = np.flatnonzero(split_mask)
        data = np.frombuffer(buffer, np.uint8)
        return Segments(data, offsets, np.searchsorted(offsets, text_offsets))

    def encode(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids in order and the count per pre-token, using the cache if possible."""
        slots = (hash_values(pre_tokens) % np.uint64(len(self._cache))).view(np.int64)
        keys = np.array(pre_tokens, self._cache.dtype["key"])
        key_sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        entries = self._cache.take(slots)
        is_hit = (entries["key"] == keys) & (entries["size"] == key_sizes)

        token_counts = entries["length"].astype(np.int64)
        new_ids, token_counts[~is_hit] = self._encode(
            list(compress(pre_tokens, (~is_hit).tolist()))
        )
        id_mask = np.arange(_MAX_CACHED_IDS) < token_counts[:, None]
        ids = np.empty(token_counts.sum(), ID_TYPE)
        is_cached = np.repeat(is_hit, token_counts)
        ids[is_cached], ids[~is_cached] = (
            entries["ids"][id_mask & is_hit[:, None]],
            new_ids,
        )

        is_hit_slot = np.zeros(len(self._cache), bool)
        is_hit_slot[slots[is_hit]] = True
        cacheable = (
            ~is_hit_slot[slots]
            & (key_sizes <= MAX_CACHED_LENGTH)
            & (token_counts <= _MAX_CACHED_IDS)
        )
        inserts = np.zeros(cacheable.sum(), self._cache.dtype)
        inserts["key"], inserts["size"], inserts["length"] = (
            keys[cacheable],
            key_sizes[cacheable],
            token_counts[cacheable],
        )
        inserts["ids"][id_mask[cacheable]] = ids[np.repeat(cacheable, token_counts)]
        self._cache[slots[cacheable]] = inserts
        return ids, token_counts

    def ids(self, pre_tokens: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in order and each pre-token's offset into them."""
        unique_pre_tokens, indices = pre_tokens.distinct()
        ids, token_counts = self.encode(unique_pre_tokens)
        id_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(token_counts), ids
        ).take(indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    @cached_property
    def _cache(self) -> np.ndarray:
        """Allocate the cache lazily so that it is never included in a broadcast."""
        ids_spec = np.min_scalar_type(self._highest_id), _MAX_CACHED_IDS
        entry_dtype = [
            ("key", f"S{MAX_CACHED_LENGTH}"),
            ("size", "u1"),
            ("length", "u1"),
            ("ids", *ids_spec),
        ]
        return np.zeros(CACHE_SLOTS, entry_dtype)

    def _encode(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, Sequence[int]]:
        """Encode pre-tokens, concatenating them where possible to reduce per-input overhead.

        They are joined only at safe split points. Token byte lengths recover their boundaries.
        """
        if self._id_bytes is None or not self._separable:
            return self._encode_apart(pre_tokens)
        buffer = b"".join(pre_tokens)
        offsets = lengths_to_offsets(list(map(len, pre_tokens)))
        is_chunk_boundary = ~_safe_split_mask(buffer)[offsets]
        is_chunk_boundary[::_ENCODE_BATCH_SIZE] = True
        # A task has one core, and this variable is the only way to disable the library's threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        id_buffer = array("I")
        for start, stop in pairwise(offsets[is_chunk_boundary].tolist()):
            text = buffer[start:stop].decode(errors="replace")
            id_buffer.fromlist(
                self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )
        ids = np.array(id_buffer, ID_TYPE)
        token_offsets = lengths_to_offsets(self._id_bytes[ids])
        if token_offsets[-1] != len(buffer):
            # Invalid UTF-8 was replaced, or a special token consumed adjacent whitespace.
            return self._encode_apart(pre_tokens)
        return ids, np.diff(np.searchsorted(token_offsets, offsets))

    def _encode_apart(
        self, pre_tokens: Sequence[bytes]
    ) -> tuple[np.ndarray, list[int]]:
        ids, token_counts = array("I"), []
        for batch in batched(pre_tokens, _ENCODE_BATCH_SIZE):
            texts = [pre_token.decode(errors="replace") for pre_token in batch]
            if isinstance(self._model, SentencePieceProcessor):
                encoded = self._model.encode(texts, num_threads=1)
                ids.extend(chain.from_iterable(encoded))
                token_counts += map(len, encoded)
            else:
                encoded = self._model.encode(
                    texts, is_pretokenized=True, add_special_tokens=False
                )
                ids.fromlist(encoded.ids)
                word_ids = np.array(encoded.word_ids, np.int64)
                token_counts += np.bincount(word_ids, minlength=len(texts)).tolist()
        return np.array(ids, ID_TYPE), token_counts
