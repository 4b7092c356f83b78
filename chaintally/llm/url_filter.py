"""URL classification by explicit rules, falling back to logistic regression when none matches.

The features are hashed character n-grams of the host and path. Classification is a single
projection of built-in functions, with no joins, shuffles or Python on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from chaintally.llm.web import url_host, url_path
from chaintally.operators.frames import cached, distinct_values, with_costly_columns

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
NUM_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def hash_ngram_features(host: Column, path: Column) -> Column:
    """Return a URL's distinct feature indices. Host and path n-grams use separate namespaces."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        padded = concat(lit("."), regexp_replace(lower(text), r"\d+", "0"), lit("."))
        ngrams = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_SIZES
        ]
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(namespace), ngram), lit(NUM_BUCKETS)),
        )

    return array_distinct(concat(hash_ngrams("host", host), hash_ngrams("path", path)))


@dataclass(frozen=True)
class UrlModel:
    """A fixed-size logistic regression model: one weight per hash bucket, plus an intercept."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 100_000,
        regularization: float = 1e-3,
    ) -> UrlModel:
        """Train on up to ``max_examples`` rows of ``url`` and boolean ``blocked``, sampled by hash.

        Rows with nulls and duplicate rows are dropped. Both classes must be present.
        """
        buckets = hash_ngram_features(url_host("url"), url_path("url")).cast(
            "array<string>"
        )
        training_df = (
            examples.select("url", "blocked")
            .dropna()
            .distinct()
            .orderBy(xxhash64("url"), "url", "blocked")
            .limit(max_examples)
            .select(
                col("blocked").cast("double").alias("label"), buckets.alias("buckets")
            )
        )
        with cached(training_df):
            if len(distinct_values(training_df, "label")) < 2:
                raise ValueError("Training needs both blocked and allowed addresses")
            # Fit only the buckets present in the training data; all others get zero weight.
            vectorizer = CountVectorizer(inputCol="buckets", outputCol="features").fit(
                training_df
            )
            estimator = LogisticRegression(
                regParam=regularization, standardization=False
            )
            model = estimator.setTol(1e-3).fit(vectorizer.transform(training_df))
        weights = dict(
            zip(map(int, vectorizer.vocabulary), model.coefficients.toArray().tolist())
        )
        return cls(
            tuple(weights.get(bucket, 0) for bucket in range(NUM_BUCKETS)),
            model.intercept,
        )

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        # Use one JSON literal that Spark constant-folds into an array, not an expression per weight.
        weights = from_json(lit(json.dumps(self.weights)), "array<float>")
        log_odds = aggregate(
            hash_ngram_features(host, path),
            lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``. The
    longest matching rule applies, and block takes precedence on ties. If no rule matches, ``rule``
    is null and the URL is blocked if its probability exceeds ``threshold``.

    A null URL, or one without ``://``, is classified with an empty host and path. URLs are never
    truncated. Each input row produces one output row, even if its id is duplicated or null. Empty
    input returns no rows. Other columns are ignored.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    scored = with_costly_columns(
        pages.select(
            "page_id", url_host("url").alias("host"), url_path("url").alias("path")
        ),
        winner=coalesce(*rule_matches, lit(None).cast("array<string>")),
        block_probability=model.block_probability(host, path),
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        host,
        path,
        col("winner")[0].alias("rule"),
        coalesce(col("winner")[1], model_verdict).alias("verdict"),
        "block_probability",
    )
