"""Tests for URL parsing, longest-match rule precedence and model-based classification."""

import pytest

from chaintally.llm.queries import URL_RULES
from chaintally.llm.url_examples import generate_seed_examples
from chaintally.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from tests.llm.corpus import table
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

HOLDOUT_PREDICATE = "pmod(xxhash64(url), 5) = 0"


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(
        generate_seed_examples(spark).filter(f"not {HOLDOUT_PREDICATE}")
    )


def run_url_filter(spark, model, urls, rules=URL_RULES) -> list[dict]:
    pages_df = table(spark, "pages", enumerate(urls))
    return collect_dicts(classify_urls(pages_df, model, rules).orderBy("page_id"))


def test_splits_host_and_path_at_first_delimiters(spark, model):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.org/en/": ("", ""),
        "HTTP://WWW.Éxample.ORG/En/A?x=/y#z": ("www.Éxample.org", "/En/A"),
        "a://b?c=d://e/f": ("b", ""),
        "://#/": ("", ""),
        "ftp://Me@host:21/a\nb": ("me@host:21", "/a\nb"),
        "http://h/" + "é9/" * 50_000: ("h", "/" + "é9/" * 50_000),
    }
    rows = run_url_filter(spark, model, expected)
    assert [(row["host"], row["path"]) for row in rows] == list(expected.values())
    assert all(row["verdict"] in (ALLOW, BLOCK) for row in rows)


def test_longest_matching_rule_overrides_model(spark, model):
    # The URLs are synthetic.
    expected = {
        "http://casino-poker.org/": ("org/", ALLOW),
        "http://a.b.example.org/es/1": ("example.org/es/", BLOCK),
        "http://example.org/en/17": ("example.org/en/1", BLOCK),
        "http://example.org/en/27": ("org/", ALLOW),
        "http://myexample.org/es/": ("org/", ALLOW),
        "http://news.com/de/": ("com/de/", BLOCK),
        "http://casino-poker.com/fr/": ("com/fr/", ALLOW),
        "http://casino-poker.org": (None, BLOCK),
        "http://news.com/DE/": (None, ALLOW),
    }
    rows = run_url_filter(spark, model, expected)
    assert [(row["rule"], row["verdict"]) for row in rows] == list(expected.values())


def test_block_takes_precedence_when_rules_tie(spark, model):
    rules = [Rule(ALLOW, "a.org"), Rule(BLOCK, "a.org")]
    assert run_url_filter(spark, model, ["http://a.org/"], rules)[0]["verdict"] == BLOCK


def test_model_accuracy_on_held_out_urls(spark, model):
    holdout_df = (
        generate_seed_examples(spark)
        .filter(HOLDOUT_PREDICATE)
        .selectExpr("blocked as page_id", "url")
    )
    verdicts = collect_sorted_tuples(
        classify_urls(holdout_df, model), "page_id", "verdict"
    )
    n_correct = sum(blocked == (verdict == BLOCK) for blocked, verdict in verdicts)
    assert n_correct > 0.95 * len(verdicts)


def test_classifies_every_row_without_shuffle_or_python_udf(spark, model):
    pages_df = table(
        spark, "pages", [(1, "http://a.net/"), (1, "http://a.net/"), (None, None)]
    )
    verdicts_df = classify_urls(pages_df, model, URL_RULES)
    assert collect_sorted_tuples(verdicts_df, "page_id") == [(None,), (1,), (1,)]
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    assert run_url_filter(spark, model, []) == []


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        UrlModel.fit(generate_seed_examples(spark).filter("blocked"))
