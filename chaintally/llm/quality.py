"""Quality filtering: fixed thresholds, then multivariate outlier detection by language and source.

Each document is represented by a few proportions and ratios, transformed to be approximately
normally distributed for typical documents. A document is an outlier if its feature vector is too
far, by Mahalanobis distance, from its cohort's robust minimum covariance determinant (MCD)
estimate. A sign of low quality in one source, such as a high symbol ratio, can therefore be normal
in another.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
    rint,
    sqrt,
    struct,
)

from chaintally.llm.joins import MaterializedLookup, null_safe_hash, exclude_documents
from chaintally.llm.robust import UNIT, chi_square_quantile, fit_mcd, squared_distance
from chaintally.llm.tasks import measure_texts
from chaintally.llm.words import (
    WHITE_SPACE,
    Segments,
    build_translation_table,
    split_words,
    segment_sums,
)
from chaintally.scratch import materialize

REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Grouping columns for each cohort level, from most to least specific.
COHORTS = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}

_CONTENT_COLUMNS = ("text", "lang", "source")
_NORMALIZATION_TABLE = build_translation_table(WHITE_SPACE, fold_case=False)
_WHITESPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_COUNTED_CHAR_CLASSES = (
    SYMBOLS,
    string.ascii_uppercase.encode(),
    (string.digits + string.punctuation).encode(),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Base thresholds and outlier detection settings.

    ``false_alarm_rate`` is the fraction of a normal population that would be flagged as outliers.
    A cohort needs ``min_cohort`` documents passing the base thresholds to get its own model.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarm_rate: float = 1e-6
    min_cohort: int = 30


def _count_repeated_words(words: Segments) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    vocabulary, word_ids = words.distinct()
    text_indices = words.owners
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(vocabulary) + word_ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _count_chars_and_lines(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        *(
            len(text) - len(text.translate(None, char_class))
            for char_class in _COUNTED_CHAR_CLASSES
        ),
        len(lines),
        len(lines) - len(set(lines)),
    )


def _compute_text_statistics(texts: list[bytes]) -> list:
    words = split_words(texts, _NORMALIZATION_TABLE)
    return [
        words.counts,
        *zip(*map(_count_chars_and_lines, texts)),
        _count_repeated_words(words),
    ]


def _build_outlier_features() -> dict[str, Column]:
    """Build feature columns from the statistics, each scaled by its minimum meaningful deviation.

    Proportions use the arcsine square root transform to make variance independent of the mean.
    """

    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    def arcsine_sqrt(numerator: str, denominator: str) -> Column:
        return asin(sqrt(safe_divide(numerator, denominator)))

    scaled_features = {
        "word_length": log1p(safe_divide("word_chars", "n_words")) / 0.05,
        "symbols": arcsine_sqrt("n_symbols", "word_chars") / 0.04,
        "capitals": arcsine_sqrt("n_capitals", "word_chars") / 0.05,
        "non_letters": arcsine_sqrt("n_non_letters", "word_chars") / 0.05,
        "dup_lines": arcsine_sqrt("n_dup_lines", "n_lines") / 0.15,
        "repeat_words": arcsine_sqrt("n_repeat_words", "n_words") / 0.15,
    }
    return {
        name: rint(value * UNIT).cast("long") for name, value in scaled_features.items()
    }


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``content_hash``, ``STATISTICS``, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. Models are fitted on all documents that pass the base
    thresholds. ``cohort`` is the level a document was scored against: the most specific of source,
    language and corpus with enough documents. ``distance`` is its Mahalanobis distance from that
    cohort. If even the corpus is too small, both are null and only the base thresholds apply.

    Null or empty text has no words and therefore fails. Long text is never truncated or penalised
    for its length. A null language or source forms its own cohort. Every input row is counted and
    produces one output row, even with a duplicate or null id. Empty input returns no rows. Other
    columns are ignored.
    """
    cohort_keys = {
        level: null_safe_hash(lit(level), *columns)
        for level, columns in COHORTS.items()
    }
    keyed_docs = docs.select(
        "doc_id",
        null_safe_hash(*_CONTENT_COLUMNS).alias("content_hash"),
        array(*cohort_keys.values()).alias("cohorts"),
        "text",
    )
    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    features = _build_outlier_features()
    text_stats = measure_texts(
        keyed_docs,
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    doc_features = materialize(
        text_stats.withColumns({"base_failed": base_failed, **features}),
        "text-statistics",
    )

    points = doc_features.where(~col("base_failed")).select(
        explode("cohorts").alias("cohort"), *features
    )
    models = MaterializedLookup(fit_mcd(points, list(features), thresholds.min_cohort))
    candidate_cohorts = doc_features.select("cohorts").distinct()
    candidate_cohorts = candidate_cohorts.select(
        "cohorts", posexplode("cohorts").alias("level", "cohort")
    )
    source_cohort = col("cohorts")[0].alias("own_cohort")
    selected_models = MaterializedLookup(
        models.join(candidate_cohorts, ["cohort"])
        .groupBy(source_cohort)
        .agg(F.min(struct("level", "centre", "precision")).alias("model"))
        .select("own_cohort", "model.*")
    )

    max_distance = (
        chi_square_quantile(1 - thresholds.false_alarm_rate, len(features)) ** 0.5
    )
    is_outlier = coalesce(col("distance") > max_distance, lit(False))
    return (
        selected_models.join(
            doc_features.select("*", source_cohort), ["own_cohort"], "left"
        )
        .select(
            "doc_id",
            "content_hash",
            *STATISTICS,
            "base_failed",
            get(lit(list(COHORTS)), "level").alias("cohort"),
            sqrt(squared_distance(list(features))).alias("distance"),
        )
        .withColumn("kept", ~col("base_failed") & ~is_outlier)
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unchanged."""
    return exclude_documents(
        docs, evaluate_quality(docs, thresholds).where(~col("kept")), _CONTENT_COLUMNS
    )
