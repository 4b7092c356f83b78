"""Test the language identification signals and their relative weighting."""

import pytest

from chaintally.llm import web
from chaintally.llm.language import (
    UNKNOWN_LANGUAGE,
    detect_document_languages,
    filter_by_language,
    detect_page_languages,
    train_text_model,
)
from chaintally.llm.tables import read_corpus_table
from tests.llm.corpus import SYLLABLES, prose, table
from tests.support import data_folder, collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, 400, lang), lang) for lang in SYLLABLES for seed in range(10)
    ]
    return train_text_model(
        table(spark, "documents", [*rows, (None, None, "EN-gb"), (1, "x")])
    )


def test_detects_language_of_held_out_documents_from_text(spark):
    docs_df = read_corpus_table(spark, data_folder("sf0.01"), "documents").filter(
        "n_chars > 200"
    )
    trained_model = train_text_model(
        docs_df.filter("doc_id % 2 = 0"), examples_per_language=30
    )
    predictions_df = detect_document_languages(
        docs_df.filter("doc_id % 2 = 1"), trained_model
    )
    pairs = collect_sorted_tuples(predictions_df, "declared", "text_language")
    assert sum(label == prediction for label, prediction in pairs) > 0.95 * len(pairs)


def test_counts_labels_without_reading_text_column(spark, tmp_path):
    # Deliberate schema mismatch: text is stored as numbers, so any scan of that column fails.
    folder = str(tmp_path / "documents")
    spark.range(9).selectExpr(
        "id AS doc_id", "id AS text", "'?' AS lang"
    ).write.parquet(folder)
    docs_df = spark.read.schema("doc_id long, text string, lang string").parquet(folder)
    assert train_text_model(docs_df).languages == [UNKNOWN_LANGUAGE]


def test_falls_back_to_other_signals_only_when_text_is_inconclusive(
    spark, model, any_lookup_size
):
    french_pages = [
        (f"http://www.bistro.com/{n}", f"<p>{prose(n, lang='fr')}</p>")
        for n in range(20)
    ]
    english_pages = [
        (f"http://site{n}.com/", f"<html lang=en>{prose(n)}") for n in range(40)
    ]
    hidden_html = f"<script>{prose(7, 500)}</script><!-- {prose(8, 500)} -->"
    expected = {
        ("http://new.net/", "42"): ("en", False),
        ("http://new.net/", "<html LANG='de-AT'>42"): ("de", False),
        ("http://new.net/", '<meta content="fr" http-equiv="Content-Language">'): (
            "fr",
            False,
        ),
        ("http://new.de:80/", "42"): ("de", False),
        ("http://www.bistro.com/x", "42"): ("fr", False),
        ("http://shop.bistro.com/", None): ("fr", False),
        (
            "http://www.bistro.com/y",
            f"<html lang=fr>{hidden_html}{prose(1, 40, 'de')}",
        ): ("de", True),
        (None, prose(2, 50_000, "de")): ("de", True),
        ("", "Съешь же ещё этих мягких французских булок"): (UNKNOWN_LANGUAGE, False),
    }
    rows = [
        (page_id, *page)
        for page_id, page in enumerate([*expected, *french_pages, *english_pages])
    ]
    predictions_df = detect_page_languages(
        table(spark, "pages", [*rows, rows[-1]]), model
    )
    predictions = collect_sorted_tuples(
        predictions_df, "page_id", "language", "accepted"
    )
    assert [prediction[1:] for prediction in predictions[: len(expected)]] == list(
        expected.values()
    )
    assert len(predictions) == len(rows) + 1


def test_retained_rows_are_unchanged_regardless_of_label(spark, model):
    retained_rows = [
        (1, prose(1), "en", "a"),
        (None, prose(2), None, None),
        (2, prose(3), "de", "a"),
    ] * 2
    dropped_rows = [
        (1, None, "en", "a"),
        (3, "", "en", "a"),
        (None, "1 2 3"),
        (4, prose(4, lang="fr")),
    ]
    result_df = filter_by_language(
        table(spark, "documents", retained_rows + dropped_rows),
        model,
        wanted=["en", "de"],
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        table(spark, "documents", retained_rows)
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = table(spark, "documents", [(1, prose(1)), (2, "12"), (3, None)])
    assert collect_sorted_tuples(
        filter_by_language(docs_df, train_text_model(docs_df)), "doc_id"
    ) == [(1,)]


def test_host_domain_extracts_registrable_domain(spark):
    expected = {
        "a.b.example.com": "example.com",
        "me@x.bbc.co.uk.:80": "bbc.co.uk",
        "src1": "src1",
    }
    pages_df = table(spark, "pages", enumerate(expected))
    domains_df = pages_df.select(
        "url", web.host_domain(web.host_name("url")).alias("domain")
    )
    assert {row["url"]: row["domain"] for row in collect_dicts(domains_df)} == expected
