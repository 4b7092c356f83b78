"""Licence detection by matching SHA-256 digests of normalised text.

Normalisation removes differences that do not affect a licence's meaning: case, punctuation, layout,
list markers, copyright lines and spelling variants. Texts are then hash-joined to the known
licences on their digests. Only exact matches of a whole document, paragraph or line count (notices
appear as paragraphs or lines), so modified or negated wording never matches a known licence. The
task that reads a document emits only digests, not the text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from chaintally.llm.joins import MaterializedLookup, null_safe_hash
from chaintally.llm.license_texts import CATEGORIES, LICENSES, iter_license_texts
from chaintally.operators.frames import with_costly_columns

# Spelling variants conventionally treated as equal in licence matching, mapped to a canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
}

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}(?:copyright:?[ \t]*+(?:\(c\)|©|[\d<\[])|©|\(c\)[ \t]*+\d{{4}}).*+"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved{_LINE_PREFIX_PATTERN}$)?"
)
_LIST_MARKER_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}\(?(?:\d{{1,2}}|[a-h])[.)](?=[ \t]++\p{{L}})"
)


def _with_canonical_lines(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a normalised ``lines`` column containing only words and line breaks."""
    lowercased = lower(coalesce("text", lit("")))
    stripped = regexp_replace(
        lowercased, f"(?md)^(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})", ""
    )
    expanded = replace(stripped, lit("&"), lit(" and "))
    cleaned = regexp_replace(expanded, r"[^\p{L}\p{N}\n]++", " ")

    patterns = {
        variant.replace(" ", r"\s++"): canonical
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
    }
    normalized = lines = col("lines")
    for pattern, canonical in patterns.items():
        normalized = regexp_replace(normalized, rf"(?<!\S){pattern}(?!\S)", canonical)
    has_variant = lines.rlike(rf"(?<!\S)(?:{'|'.join(patterns)})")
    return (
        with_costly_columns(df, lines=cleaned)
        .drop("text")
        .withColumn("lines", when(has_variant, normalized).otherwise(lines))
    )


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest of the words joined by single spaces."""
    non_empty_lines = array_remove(
        transform(split(lines, "\n"), lambda line: trim(line)), ""
    )
    return sha2(array_join(non_empty_lines, " "), 256)


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue with ``license``, ``category`` and ``text`` columns."""
    columns = list(zip(*iter_license_texts()))
    return spark.createDataFrame(
        pa.table(columns, names=["license", "category", "text"])
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read full licence texts from files named by SPDX id, such as ``GPL-3.0.txt``.

    Combine the result with :func:`default_catalogue` using ``union``. Licences missing from the
    default catalogue get a null category.
    """
    spdx_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    categories = [category for category, *_ in LICENSES.values()]
    category_by_license = map_from_arrays(lit(list(LICENSES)), lit(categories))
    category = try_element_at(
        category_by_license, regexp_replace(spdx_id, "-(only|or-later)$", "")
    )
    return spark.read.text(directory, wholetext=True).select(
        spdx_id.alias("license"), category.alias("category"), col("value").alias("text")
    )


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (``digest``, ``license``, ``category``) rows, skipping texts with no words."""
    return (
        _with_canonical_lines(catalogue.select("license", "category", "text"))
        .filter(col("license").isNotNull() & col("lines").rlike(r"\S"))
        .select(_digest(col("lines")).alias("digest"), "license", "category")
        .distinct()
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``content_hash``, ``canonical_digest`` and licence matches.

    ``whole_text_license`` is the licence matching the entire document, if any. ``licenses`` is a
    sorted list that also includes paragraph and line matches, and ``category`` is their most
    restrictive category. If two licences have the same text, both are listed and
    ``whole_text_license`` takes the first by name.

    Text that is null or has no words gets the digest of the empty string and matches nothing. Text
    is never truncated. Rows with the same id (including null) and text are deduplicated. Empty
    input returns no rows, and an empty catalogue yields no matches. Other columns are ignored.
    """
    lines = col("lines")
    segments = concat(split(lines, "\n"), split(lines, r"\n ?\n"))
    digests = array_prepend(
        transform(array_remove(segments, lines), _digest), col("whole")
    )
    candidates = (
        _with_canonical_lines(
            docs.select("doc_id", null_safe_hash("text").alias("content_hash"), "text")
        )
        .transform(with_costly_columns, whole=_digest(lines))
        .withColumn("digest", explode(array_distinct(digests)))
        .drop("lines")
    )
    is_whole_text = col("digest") == col("whole")
    restrictiveness = array_position(lit(list(CATEGORIES)), col("category"))
    return (
        MaterializedLookup(compute_license_digests(catalogue))
        .join(candidates, ["digest"], "left")
        .filter(is_whole_text | col("license").isNotNull())
        .groupBy("doc_id", "content_hash", col("whole").alias("canonical_digest"))
        .agg(
            F.min(when(is_whole_text, col("license"))).alias("whole_text_license"),
            sort_array(collect_set("license")).alias("licenses"),
            F.max(struct(restrictiveness, "category"))["category"].alias("category"),
        )
    )
