"""Tests for text statistics, robust covariance estimation (MCD) and quality filtering."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chaintally.llm.quality import drop_low_quality, evaluate_quality
from chaintally.llm.queries import quality_verdicts
from chaintally.llm.robust import UNIT, chi_square_quantile, fit_mcd
from chaintally.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_edge_case_ids
from tests.support import data_folder, collect_dicts, collect_sorted_tuples

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(words) < max(
        50, 2 * n_repeat_words
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def as_table_cells(text: str) -> str:
    return text.replace(" ", "|| ")


def test_base_statistics_and_thresholds_match_reference(spark):
    numbers = [str(number) for number in range(50)]
    boundary_cases = [
        numbers[:49],
        numbers,
        numbers[:30] + ["a"] * 30,
        numbers[:30] + ["a"] * 31,
    ]
    short_cases = [random.Random(size).choices("abc", k=size) for size in range(20)]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *map(" ".join, boundary_cases + short_cases),
            prose(1, 400_000),
        ]
    )
    docs_df = table(spark, "documents", rows)
    actual = collect_sorted_tuples(
        evaluate_quality(docs_df), "doc_id", *BASE_COLUMNS, "kept", "cohort"
    )
    expected = [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows]
    assert Counter(actual) == Counter((*row, not row[-1], None) for row in expected)


def test_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[90_000, 48_000], [48_000, 40_000]])
    inliers = rng.multivariate_normal([500, -200], covariance, 8000)
    x, y = (
        np.vstack([inliers, rng.normal([-1500, 1500], 50, (4000, 2))])
        .round()
        .astype(int)
        .T
    )
    cohorts = np.where(np.arange(len(x)) < 5, 2, 1)
    points_df = spark.createDataFrame(pa.table({"cohort": cohorts, "x": x, "y": y}))
    (model,) = collect_dicts(fit_mcd(points_df, ["x", "y"], min_rows=6))
    xx, xy, yy = model["precision"]
    assert model["centre"] == pytest.approx([500, -200], abs=25)
    fitted_cov = np.linalg.inv([[xx, xy], [xy, yy]]) - UNIT**2 * np.eye(2)
    assert fitted_cov / fitted_cov[0, 0] == pytest.approx(
        covariance / covariance[0, 0], rel=0.1
    )


def test_chi_square_quantiles_approximate_reference_values():
    quantiles = [
        chi_square_quantile(probability, 6) for probability in (0.5, 0.975, 0.999)
    ]
    assert quantiles == pytest.approx([5.348, 14.449, 22.458], rel=0.01)


def test_drops_outliers_per_cohort(spark, any_lookup_size):
    inliers = [(seed, prose(seed), "en", "books") for seed in range(80)]
    inliers += [
        (seed, as_table_cells(prose(seed)), "en", None) for seed in range(100, 135)
    ]
    inliers += [
        (None, prose(200), "en", "small"),
        *[(201, prose(201, 3000), None, None)] * 2,
    ]
    outliers = [
        (0, as_table_cells(prose(300)), "en", "books"),
        (301, prose(301), "en", None),
        (None, prose(302).upper(), "en", "small"),
        (303, as_table_cells(prose(303)), "xx", "other"),
        (304, None, "en", "books"),
    ]
    result_df = drop_low_quality(table(spark, "documents", inliers + outliers))
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        table(spark, "documents", inliers)
    )


def test_verdicts_match_held_out_labels(spark):
    data_dir = data_folder("sf0.01")
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    verdicts_df = (
        quality_verdicts(spark, data_dir)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_tuples(verdicts_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
        and confusion_matrix[0, False]
    )
