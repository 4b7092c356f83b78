"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The first
four only filter rows, leaving retained rows unchanged, including any extra columns. Every stage
returns empty output for empty input, and texts of any length are evaluated without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from chaintally.llm.decontamination import drop_contaminated
from chaintally.llm.language import filter_by_language, train_text_model
from chaintally.llm.packing import pack_documents
from chaintally.llm.quality import drop_low_quality
from chaintally.llm.queries import PACKING_CONFIG, PACKING_TOKENIZER
from chaintally.llm.simhash import drop_near_duplicates
from chaintally.llm.tables import read_corpus_table
from chaintally.llm.tokenizing import tokenizer_file
from chaintally.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, as well as outliers within each cohort."""
    return drop_low_quality(docs)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no letters or no confident match to one of the labelled languages.

    A null or incorrect label does not cause a document to be dropped.
    """
    return filter_by_language(docs, train_text_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that share a word n-gram with a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence segments with their token ids. Null text becomes the EOS token."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_CONFIG)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
