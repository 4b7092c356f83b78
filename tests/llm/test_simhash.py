"""Tests that SimHash fingerprints, similar pairs and groups match a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from chaintally.llm import simhash
from chaintally.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_edge_case_ids,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_near_duplicate_chain(count: int) -> list[str]:
    """Return texts that each differ from the previous text by one word."""
    words = prose(1, 1500).split()
    return [
        " ".join(["x"] * n_replaced + words[n_replaced:]) for n_replaced in range(count)
    ]


@pytest.mark.parametrize(
    ("max_distance", "usual", "crowded"),
    [(2, 16, 256), (2, 0.001, 8), (3, 16, 2), (0, 16, 256)],
)
def test_index_finds_each_similar_pair_once(
    spark, monkeypatch, max_distance, usual, crowded
):
    monkeypatch.setattr(simhash, "USUAL_LIST_LENGTH", usual)
    monkeypatch.setattr(simhash, "CROWDED_LIST_LENGTH", crowded)
    rng, samples = random.Random(3), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        for _ in range(80):
            samples.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints = sorted(value - 2**63 for value in samples)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert (
        collect_sorted_tuples(simhash.find_similar_pairs(fingerprints_df, max_distance))
        == expected
    )


def test_groups_match_connected_components(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(2, 20_000),
        *reversed(make_near_duplicate_chain(120)),
        "TWO\twords",
    ]
    rows = with_edge_case_ids(texts)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if distance(fingerprints[left], fingerprints[right]) <= 2:
            merged = groups[left] | groups[right]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    assert any(
        distance(fingerprints[a], fingerprints[b]) > 2
        for a, group in enumerate(groups)
        for b in group
    )

    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min({rows[member][0] for member in group} - {None}, default=None),
        )
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]
    result_df = near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows))
    assert Counter(collect_sorted_tuples(result_df)) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, any_lookup_size):
    expected = [
        (1, prose(1)),
        (1, prose(2)),
        (2, None),
        (None, prose(3)),
        (4, prose(4)),
    ]
    duplicates = [
        (9, prose(1).upper()),
        (3, ""),
        (None, prose(3)),
        (None, prose(4)),
        (4, prose(4)),
    ]
    docs_df = table(spark, "documents", [*duplicates * 4, *expected])
    assert collect_sorted_tuples(
        simhash.drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(table(spark, "documents", expected))
