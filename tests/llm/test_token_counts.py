"""Tests that token ids and counts match the tokenizer libraries' output on unsplit text."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chaintally.llm import queries, tokenizing
from chaintally.llm.token_counts import MISSING, TokenCountTable, count_tokens
from chaintally.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_edge_case_ids,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000.,!;:'aZé\u0301Σ1<",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder_for(name: str) -> Encoder:
    return Encoder(tokenizer_file(name))


def encode_by_pre_token(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    pre_tokens = encoder.split([text.encode() for text in texts])
    ids, offsets = encoder.ids(pre_tokens)
    return [part.tolist() for part in np.split(ids, offsets[pre_tokens.bounds[1:-1]])]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_pre_tokenization_preserves_token_ids(name, texts):
    assert encode_by_pre_token(encoder_for(name), texts) == list(
        map(whole_text_encoder(name), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("last", [b"plain end", b"cut \xc3 short \xff\xfe."])
def test_batch_encoding_cache_misses_preserves_token_ids(name, last):
    # The second value of `last` is synthetic and deliberately invalid UTF-8.
    texts = [*(text.encode() for text in filter(None, EDGE_CASE_TEXTS)), last]
    texts.append(prose(1, 3000, "fr").encode())
    cold_encoder = Encoder(tokenizer_file(name))
    reference_encode = whole_text_encoder(name)
    expected = [
        token
        for text in texts
        for token in reference_encode(text.decode(errors="replace"))
    ]
    assert cold_encoder.ids(cold_encoder.split(texts))[0].tolist() == expected


def test_full_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 20)
    encoder = Encoder(tokenizer_file(TOKENIZER_FILES[1]))
    reference_encode = whole_text_encoder(TOKENIZER_FILES[1])
    for text in map(prose, range(5)):
        assert encode_by_pre_token(encoder, [text]) == [reference_encode(text)]


@given(st.dictionaries(st.integers(0, 60).map(lambda n: n << 3), st.integers(0, 99)))
def test_token_count_table_handles_hash_collisions(entries):
    count_table = TokenCountTable(
        np.array(list(entries), np.uint64), np.array(list(entries.values()))
    )
    actual = count_table.get(np.arange(500, dtype=np.uint64))
    assert actual.tolist() == [entries.get(key, MISSING) for key in range(500)]


@pytest.mark.parametrize(
    ("name", "entries"),
    [(TOKENIZER_FILES[0], 50), (TOKENIZER_FILES[1], 0), (TOKENIZER_FILES[2], 50)],
)
def test_counts_match_reference_tokenizer(spark, name, entries):
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, prose(1, 30_000), prose(2)])
    counts_df = count_tokens(
        table(spark, "documents", rows), tokenizer_file(name), entries
    )
    reference_encode = whole_text_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(collect_sorted_tuples(counts_df)) == Counter(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_over_limit_flags_only_texts_exceeding_context_length(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(n, "a " * n) for n in (2048, 2049, 10**6)]
    )
    actual = collect_sorted_tuples(
        queries.token_counts(spark, data_dir), "n_tokens", "over_limit"
    )
    assert actual == [(2048, False), (2049, True), (10**6, True)]
