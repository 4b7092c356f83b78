"""Named queries that run the corpus operators on a data directory with production parameters."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from chaintally.llm import language, licenses, quality, sharding, simhash, web_archives
from chaintally.llm.decontamination import find_contamination
from chaintally.llm.packing import PackingConfig, pack_documents
from chaintally.llm.tables import read_corpus_table
from chaintally.llm.tasks import to_utf8_bytes
from chaintally.llm.token_counts import count_tokens
from chaintally.llm.tokenizing import tokenizer_file
from chaintally.llm.url_examples import generate_seed_examples
from chaintally.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from chaintally.operators.frames import union_all
from chaintally.scratch import materialize, scratch_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
PACKING_CONFIG = PackingConfig(CONTEXT_TOKENS, end_id=1)
SHARD_WEIGHTS = (1.0,) * 24
# Size of the id stored alongside each record's text.
ID_BYTES = 8
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the longest matching rule, falling back to the model."""
    model = UrlModel.fit(generate_seed_examples(spark))
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), model, URL_RULES)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each document and page. Each row has either a document or a page id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.train_text_model(docs)
    page_languages = language.detect_page_languages(
        read_corpus_table(spark, data_dir, "pages"), model
    )
    combined = union_all(
        [language.detect_document_languages(docs, model), page_languages]
    )
    return combined.select("doc_id", *page_languages.columns)


def document_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write documents to 24 shards; return each one's shard, slot and shard after scaling to 25."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_docs = sharding.assign_shards(docs, SHARD_WEIGHTS, mix_by=["doc_id"])
    return sharding.write_shards(
        sharded_docs, output_path or scratch_path(spark, "shards")
    ).select(
        "doc_id",
        (octet_length(to_utf8_bytes("text")).cast("long") + ID_BYTES).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(col("doc_id"), [*SHARD_WEIGHTS, 1.0]).alias(
            "grown_shard"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark text and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_CONFIG
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distance from its cohort and ``kept`` flag."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    results = quality.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return results.select("doc_id", *base_columns, "kept", "cohort", "distance")


def archived_pages(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write pages to web archive packages, read them back and return each record's metadata."""
    packages = web_archives.write_packages(
        read_corpus_table(spark, data_dir, "pages"),
        output_path or scratch_path(spark, "web-archives"),
        captured_at=datetime.now(UTC),
    )
    records = web_archives.read_records(web_archives.read_index(packages)).select(
        "record_id",
        "record_type",
        "refers_to",
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    resolved = web_archives.resolve_revisits(
        materialize(records, "archive-records"),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("refers_to").isNotNull(), col("original.page_id")).alias("refers_to"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and licence notices, and their most restrictive category."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = licenses.scan_licenses(docs, licenses.default_catalogue(spark))
    return matches.drop("content_hash").withColumn(
        "licenses", array_join("licenses", ",")
    )
