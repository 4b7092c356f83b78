"""Test that the prefix-filtered join exactly matches a brute-force n-gram comparison."""

import random
import re
from collections import Counter

from chaintally.llm.decontamination import drop_contaminated, find_contamination
from chaintally.llm.queries import benchmark_overlap
from chaintally.llm.statements import BENCHMARK_OVERLAP_SQL
from chaintally.llm.tables import CORPUS_TABLES
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_edge_case_ids
from tests.support import (
    assert_same_rows,
    data_folder,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(doc_id, text, items, window_words) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
            if size
        }
        for pos in range(len(words) - size + 1):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def assert_matches_brute_force(spark, docs, items, window_words=10):
    input_dfs = table(spark, "documents", docs), table(spark, "benchmark", items)
    actual = Counter()
    for row in collect_dicts(find_contamination(*input_dfs, window_words)):
        hit_positions = tuple(
            pos for span in row["spans"] for pos in range(span["start"], span["stop"])
        )
        assert row["n_hit"] == len(hit_positions)
        actual[
            row["doc_id"], row["n_words"], hit_positions, tuple(row["item_ids"])
        ] += 1
    assert actual == Counter(
        brute_force_matches(*doc, items, window_words) for doc in docs
    )


def test_matches_brute_force_on_injected_overlaps_and_edge_cases(
    spark, any_lookup_size
):
    item_words = prose(1, 40).split()
    items = [
        (10, prose(1, 40)),
        (9, " ".join(item_words[5:17])),
        (9, "two WORDS"),
        (None, "ÉCOLE"),
    ]
    items += [(3, None), (4, "?!"), (5, "line line line line"), (10, prose(1, 40))]
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[9:12]),
        "-".join(item_words[30:]).upper(),
        " ".join(reversed(item_words)),
        f"{prose(2, 20_000)} {' '.join(item_words[:20])} gap {' '.join(item_words[21:])}",
        *[f"{prose(seed)} {prose(1, 40)}" for seed in range(3, 12)],
    ]
    assert_matches_brute_force(
        spark, with_edge_case_ids([*EDGE_CASE_TEXTS, *texts]), items
    )


def test_matches_brute_force_with_saturated_prefilter_and_small_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr("chaintally.llm.decontamination.MAX_SCREEN_BITS", 3)
    rng = random.Random(5)

    def generate_texts(sizes):
        return list(enumerate(" ".join(rng.choices("abcd", k=size)) for size in sizes))

    assert_matches_brute_force(
        spark,
        generate_texts(range(60)),
        generate_texts([2, 3, 4, 5, 6, 12, 30]),
        window_words=5,
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, list(enumerate(EDGE_CASE_TEXTS)), [])


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, prose(1)), (None, prose(2)), (2, None), (2, None)]
    docs_df = table(spark, "documents", [*clean_rows, (1, prose(9)), (None, prose(9))])
    result_df = drop_contaminated(docs_df, table(spark, "benchmark", [(1, prose(9))]))
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        table(spark, "documents", clean_rows)
    )


def test_benchmark_overlap_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(folder, BENCHMARK_OVERLAP_SQL, CORPUS_TABLES)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, folder).toArrow(), expected)
