"""End-to-end test of the corpus pipeline and empty-input tests for every corpus query."""

import pytest

import corpus_pipeline
from chaintally.catalog import get_package_queries
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import collect_sorted_tuples


def test_pipeline_filters_and_packs_only_valid_documents(spark, tmp_path):
    valid_rows = [
        (n, prose(n, lang=lang), lang, "a") for n, lang in enumerate(["en", "fr"] * 35)
    ]
    valid_rows += [(70, prose(70, 30_000), None, None), (None, prose(71), "en", "a")]
    cyrillic_text = prose(72).translate(
        {code: code + 975 for code in range(ord("a"), ord("z"))}
    )
    rejected_texts = [
        prose(73).replace(" ", "### "),
        cyrillic_text,
        prose(0).replace(" ", "  "),
        f"{prose(74)} {prose(500, 12)}",
        *EDGE_CASE_TEXTS,
    ]
    documents = [*valid_rows, valid_rows[2], *enumerate(rejected_texts, 100)]
    data_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(1, prose(500, 12))]
    )
    first_pieces_df = corpus_pipeline.run(spark, data_dir).filter("start = 0")
    assert collect_sorted_tuples(first_pieces_df, "doc_id") == [
        (None,),
        *((seed,) for seed in range(71)),
    ]


@pytest.mark.parametrize(
    "query", [*get_package_queries("llm").values(), corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
