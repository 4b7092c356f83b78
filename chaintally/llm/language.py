"""Language identification by Bayesian fusion of text, declared language, TLD and host.

The posterior of a language is proportional to the product of:

- the likelihood of the text under a byte-trigram model;
- the likelihood of the declared language, based on corpus-wide agreement between tags and text;
- a hierarchical prior over corpus, TLD, domain and host. Each level uses the language distribution
  of its other texts, smoothed towards the parent level.

The text likelihood dominates for long texts; the other signals resolve short or ambiguous ones.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    desc,
    element_at,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chaintally.llm import web
from chaintally.llm.joins import MaterializedLookup, null_safe_hash, exclude_documents
from chaintally.llm.tasks import measure_texts, share, slice_text_batches, to_utf8_bytes
from chaintally.llm.words import (
    SPACE,
    build_translation_table,
    split_words,
    segment_sums,
)
from chaintally.operators.frames import with_costly_columns
from chaintally.scratch import materialize

UNKNOWN_LANGUAGE = "und"
MIN_CONFIDENCE = 0.65
# Weight of the parent level, as a pseudo-count of texts, when smoothing a TLD, domain or host.
PRIOR_STRENGTH = 5.0
# Floor on the prior, so strong text evidence can always override the host.
MIN_PRIOR = 1e-4
# Initial prior odds multiplier for a country-code TLD's main language, and the TLDs it applies to.
TLD_ODDS = 20.0
TLDS_BY_LANGUAGE = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
# Expected fraction of a language's trigrams that were unseen in training.
_SMOOTHING_WEIGHT = 0.1
_CONTENT_COLUMNS = ("text", "lang", "source")
_NON_LETTER_BYTES = bytes(range(128)).translate(None, string.ascii_letters.encode())
_NORMALIZATION_TABLE = build_translation_table(_NON_LETTER_BYTES, fold_case=True)
# Fibonacci hashing: an odd multiplier (2 ** 32 / golden ratio) mixes a trigram into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each letter byte, and per-text offsets."""
    words = split_words(texts, _NORMALIZATION_TABLE)
    data = np.pad(words.data, 1, constant_values=SPACE).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[words.data != SPACE]
    buckets = (trigrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)).astype(np.int64)
    return buckets, words.offsets[words.bounds] - words.bounds


def _extract_primary_subtag(tag: Column | str) -> Column:
    """Extract the primary subtag from a tag such as ``en-GB``; null if invalid or undetermined."""
    primary = lower(regexp_extract(tag, r"^\s*+([A-Za-z]{2,8})(?![A-Za-z])", 1))
    return when(~primary.isin("", UNKNOWN_LANGUAGE), primary)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes over hashed trigrams. The last class, ``UNKNOWN_LANGUAGE``, is uniform."""

    languages: list[str]
    log_ratios: np.ndarray

    def evidence(self, texts: list[bytes]) -> list:
        """Return whether each text has letters, and its likelihoods normalized to sum to one."""
        buckets, offsets = _hash_trigrams(texts)
        scores = [
            segment_sums(ratios[buckets], offsets, np.float64)
            for ratios in self.log_ratios
        ]
        # Each byte appears in three trigrams, so divide to avoid triple counting.
        log_likelihoods = np.column_stack([*scores, np.zeros(len(texts))]) / 3
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        return [np.diff(offsets) > 0, list(odds / odds.sum(axis=1, keepdims=True))]


def train_text_model(
    docs: DataFrame, examples_per_language: int = 2_000, max_languages: int = 200
) -> TextModel:
    """Train a trigram model on the ``max_languages`` most frequent values of ``lang``.

    Uses a hash-based sample of about ``examples_per_language`` documents per language. Unlabelled
    rows are skipped; if no rows remain, the model classifies every text as ``UNKNOWN_LANGUAGE``.
    """
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 40)) / (1 << 40)
    labelled = docs.select(
        _extract_primary_subtag("lang").alias("lang"),
        to_utf8_bytes("text").alias("text"),
        sample_key.alias("draw"),
    ).dropna(subset="lang")
    ranked_languages = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(sorted(ranked_languages.limit(max_languages).collect()))
    counts = np.zeros((len(doc_counts), 1 << _BUCKET_BITS))

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"].to_pylist())
            labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            cells, cell_counts = np.unique(
                labels << _BUCKET_BITS | buckets, return_counts=True
            )
            yield pa.record_batch({"cell": cells, "times": cell_counts})

    if doc_counts:
        doc_count = get(lit(list(doc_counts.values())), col("label").cast("int"))
        trigram_counts = (
            labelled.withColumn(
                "label", array_position(lit(list(doc_counts)), col("lang")) - 1
            )
            .filter(col("draw") * doc_count < examples_per_language)
            .select("label", "text")
            .mapInArrow(count_trigrams, "cell long, times long")
            .groupBy("cell")
            .agg(F.sum("times").alias("times"))
            .toArrow()
        )
        counts.flat[trigram_counts["cell"].to_numpy()] = trigram_counts[
            "times"
        ].to_numpy()
    ratios = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1e-9)
    log_ratios = np.log((1 - _SMOOTHING_WEIGHT) * ratios + _SMOOTHING_WEIGHT).astype(
        np.float32
    )
    return TextModel([*doc_counts, UNKNOWN_LANGUAGE], log_ratios)


def _vector_sum(column: str, size: int) -> Column:
    return array(*[F.sum(col(column)[index]) for index in range(size)])


def _normalize_vector(vector: Column) -> Column:
    total = aggregate(vector, lit(0.0), lambda acc, value: acc + value)
    return zip_with(vector, array_repeat(total, F.size(vector)), lambda a, b: a / b)


def _update_prior(rows: DataFrame, votes: str, own_votes: str) -> DataFrame:
    """Update ``prior`` with this level's ``votes``, excluding the child level's ``own_votes``."""
    other_votes = zip_with(
        votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    weights = zip_with(
        other_votes, "prior", lambda count, prior: count + PRIOR_STRENGTH * prior
    )
    return rows.withColumn("prior", weights).withColumn(
        "prior", _normalize_vector(col("prior"))
    )


def _compute_host_priors(
    evidence: DataFrame, languages: list[str], corpus_prior: list[float]
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and the ``prior`` from its parent levels."""
    n_languages = len(languages)
    hosts = materialize(
        evidence.filter(col("host") != "")
        .groupBy("host")
        .agg(_vector_sum("vote", n_languages).alias("host_votes"))
        .withColumns(
            {"domain": web.host_domain("host"), "suffix": web.host_suffix("host")}
        ),
        "host-languages",
    )
    joined = hosts
    for level in ("domain", "suffix"):
        votes = hosts.groupBy(level).agg(
            _vector_sum("host_votes", n_languages).alias(f"{level}_votes")
        )
        joined = MaterializedLookup(votes).join(joined, [level])

    initial_weights = [
        (
            when(
                col("suffix").isin(*TLDS_BY_LANGUAGE[language]), TLD_ODDS * prior
            ).otherwise(prior)
            if language in TLDS_BY_LANGUAGE
            else lit(prior)
        )
        for language, prior in zip(languages, corpus_prior)
    ]
    return (
        joined.withColumn("prior", _normalize_vector(array(*initial_weights)))
        .transform(_update_prior, "suffix_votes", "domain_votes")
        .transform(_update_prior, "domain_votes", "host_votes")
        .select("host", "host_votes", "prior")
    )


def fuse_evidence(
    rows: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace ``text`` with ``language``, ``confidence``, ``text_language`` and ``accepted``.

    ``rows`` must also have a ``declared`` language tag and a ``host``. ``confidence`` is the
    posterior of the predicted language, and ``text_language`` is the text-only prediction. A row is
    accepted if it has letters and a known language is predicted with at least ``min_confidence``.

    Null hosts and null or unsupported declared languages contribute no evidence. Neither do null
    texts or texts without letters, whose ``text_language`` is ``UNKNOWN_LANGUAGE``. Texts are never
    truncated. Ties are broken alphabetically. Every input row, including duplicates, counts towards
    the priors and yields one output row.
    """
    languages = model.languages
    shared_model = share(rows.sparkSession, model)
    n_languages = len(languages)
    labels = lit(languages)
    scored = measure_texts(
        rows.withColumns(
            {
                "declared": _extract_primary_subtag("declared"),
                "host": web.host_name("host"),
            }
        ),
        lambda texts: shared_model.value.evidence(texts),
        "has_letters boolean, likelihood array<double>",
    )
    zero_votes = lit([0.0] * n_languages)
    evidence = materialize(scored, "language-evidence").withColumns(
        {
            "vote": when(col("has_letters"), col("likelihood")).otherwise(zero_votes),
            "claim": array_position(labels, col("declared")).cast("int") - 1,
        }
    )

    agreement = when(col("has_letters"), get("vote", "claim"))
    votes, agreement_sum, n_declared = evidence.agg(
        _vector_sum("vote", n_languages), F.sum(agreement), F.count(agreement)
    ).first()
    smoothed_votes = [(count or 0) + 1 for count in votes]
    corpus_prior = [count / sum(smoothed_votes) for count in smoothed_votes]
    # Smooth towards a prior of 90% accuracy for declared language tags.
    tag_accuracy = min(((agreement_sum or 0) + 9) / (n_declared + 10), 1 - MIN_PRIOR)

    def apply_tag_likelihood(joint: Column, index: Column) -> Column:
        error_prob = (1 - tag_accuracy) / max(n_languages - 1, 1)
        return joint * when(index == col("claim"), tag_accuracy).otherwise(error_prob)

    joint = zip_with(
        "likelihood",
        "prior",
        lambda likelihood, prior: likelihood * (prior + MIN_PRIOR),
    )
    priors = MaterializedLookup(_compute_host_priors(evidence, languages, corpus_prior))
    posteriors = (
        priors.join(evidence, ["host"], "left")
        .withColumn("prior", coalesce("prior", lit(corpus_prior)))
        .withColumn("host_votes", coalesce("host_votes", zero_votes))
        .transform(_update_prior, "host_votes", "vote")
        .withColumn("weights", transform(joint, apply_tag_likelihood))
        .transform(with_costly_columns, posterior=_normalize_vector(col("weights")))
    )

    def argmax_language(vector: str) -> Column:
        return element_at(labels, array_position(vector, array_max(vector)).cast("int"))

    language = argmax_language("posterior")
    confidence = array_max("posterior")
    has_letters = col("has_letters")
    return posteriors.select(
        *rows.drop("text").columns,
        language.alias("language"),
        F.round(confidence, 6).alias("confidence"),
        when(has_letters, argmax_language("likelihood"))
        .otherwise(UNKNOWN_LANGUAGE)
        .alias("text_language"),
        (
            has_letters
            & (language != UNKNOWN_LANGUAGE)
            & (confidence >= min_confidence)
        ).alias("accepted"),
    )


def detect_page_languages(
    pages: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Run :func:`fuse_evidence` on each page's visible text, declared language and URL host.

    Null and duplicate ``page_id`` values are preserved, empty input yields no rows, and other
    columns are ignored.
    """
    rows = pages.select(
        "page_id",
        web.url_host("url").alias("host"),
        web.declared_language("html").alias("declared"),
        web.visible_text("html").alias("text"),
    )
    return fuse_evidence(rows, model, min_confidence)


def detect_document_languages(
    docs: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Run :func:`fuse_evidence` with ``lang`` as the declared language and ``source`` as the host.

    Null and duplicate ``doc_id`` values are preserved, empty input yields no rows, and other
    columns are ignored.
    """
    rows = docs.select(
        "doc_id",
        null_safe_hash(*_CONTENT_COLUMNS).alias("content_hash"),
        lower("source").alias("host"),
        col("lang").alias("declared"),
        "text",
    )
    return fuse_evidence(rows, model, min_confidence)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the documents accepted in a ``wanted`` language (any by default), unchanged.

    If the model has no trained languages it cannot classify, so every text with letters is kept.
    """
    if model.languages == [UNKNOWN_LANGUAGE]:
        return docs.filter(col("text").rlike(r"[A-Za-z[^\x00-\x7F]]"))
    is_wanted = col("language").isin(*(model.languages if wanted is None else wanted))
    predictions = detect_document_languages(docs, model, min_confidence)
    return exclude_documents(
        docs, predictions.filter(~(col("accepted") & is_wanted)), _CONTENT_COLUMNS
    )
