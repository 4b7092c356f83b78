"""Tests that sequence packing splits optimally and preserves all token ids in order."""

from itertools import accumulate, combinations, groupby, pairwise
from operator import itemgetter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chaintally.llm import packing
from chaintally.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from chaintally.llm.queries import PACKING_TOKENIZER, packed_pieces
from chaintally.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, write_corpus
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack(docs_df, config: PackingConfig, **options):
    return pack_documents(docs_df, tokenizer_file(PACKING_TOKENIZER), config, **options)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_minimum(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    interior = positions[1:-1]
    candidates = [
        [0, *c, positions[-1]]
        for n in range(len(steps))
        for c in combinations(interior, n)
    ]
    actual = find_optimal_splits(positions, list(penalties.values()), 10)
    assert actual in candidates and cost(actual) == min(map(cost, candidates))


@pytest.mark.parametrize("size", [7, 256])
def test_sequences_contain_every_token_once_in_order(
    spark, tokenizer, monkeypatch, size
):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        prose(1, 10_000),
        "endless " * 900,
    ]
    rows = [
        *enumerate(texts, -5),
        (2**62, "again"),
        (2**62, "again"),
        (None, prose(99)),
    ]
    docs_df = table(spark, "documents", reversed(rows))
    config = PackingConfig(size, end_id=1)
    pieces = collect_dicts(
        pack(docs_df, config, run_bytes=8000).orderBy("sequence_id", "offset")
    )

    encoded_docs = [encode_text(tokenizer, text) for _, text in rows]
    assert unpack_token_ids(b"".join(piece["ids"] for piece in pieces)) == sum(
        encoded_docs, []
    )
    doc_token_counts = [
        (piece["doc_id"], piece["doc_tokens"])
        for piece in pieces
        if piece["start"] == 0
    ]
    assert doc_token_counts == [
        (doc_id, len(ids)) for (doc_id, _), ids in zip(rows, encoded_docs)
    ]
    for _, sequence in groupby(pieces, itemgetter("sequence_id")):
        offsets, lengths = zip(*map(itemgetter("offset", "length"), sequence))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= size
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 1

    repacked_df = pack(docs_df.repartition(3), config, run_bytes=8000)
    assert collect_dicts(repacked_df.orderBy("sequence_id", "offset")) == pieces


@pytest.mark.parametrize(("max_marks", "fewest_runs"), [(0, 1), (200, 5)])
def test_large_corpus_caps_run_count_without_losing_tokens(
    spark, tokenizer, monkeypatch, max_marks, fewest_runs
):
    monkeypatch.setattr(packing, "MAX_MARKS", max_marks)
    texts = [prose(seed, 5) for seed in range(2000)]
    docs_df = table(spark, "documents", enumerate(texts))
    pieces = collect_dicts(
        pack(docs_df, PackingConfig(64, 1), run_bytes=500).orderBy(
            "sequence_id", "offset"
        )
    )
    run_ids = {piece["sequence_id"] >> 32 for piece in pieces}
    assert fewest_runs <= len(run_ids) <= max_marks / 16 + 1
    expected = [token for text in texts for token in encode_text(tokenizer, text)]
    assert unpack_token_ids(b"".join(piece["ids"] for piece in pieces)) == expected


def test_splits_at_sentence_boundaries_with_low_padding(spark, tokenizer, tmp_path):
    texts = [prose(seed, 30 + 37 * seed) for seed in range(40)]
    pieces = collect_dicts(
        packed_pieces(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    for piece in pieces:
        ids = encode_text(tokenizer, texts[piece["doc_id"]])[piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == crc32(np.array(ids, "<u4").tobytes())
        assert ids[-1] == 1 or tokenizer.decode(ids[-1:]) in ".?"
    capacity = 2048 * len({piece["sequence_id"] for piece in pieces})
    assert sum(piece["length"] for piece in pieces) > 0.95 * capacity


def test_pads_sequences_unless_length_is_power_of_two(spark, tokenizer):
    config = PackingConfig(6, end_id=1)
    pieces_df = pack(
        table(spark, "documents", [(1, "a"), (2, "b"), (3, "a b c d")]), config
    )
    sequences = collect_sorted_tuples(assemble_sequences(pieces_df, config, pad_id=7))
    assert [unpack_token_ids(ids) for *_, ids in sequences] == [
        encode_text(tokenizer, "a") + encode_text(tokenizer, "b"),
        [*encode_text(tokenizer, "a b c d"), 7],
    ]
