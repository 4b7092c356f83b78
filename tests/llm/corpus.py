"""Synthetic documents and pages for the corpus tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.llm.tables import CORPUS_TABLES

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh".split(),
    "de": "sch ein ung ber ge ver zu keit lich pf tz ä ö ü".split(),
    "fr": "ou eau que ai oi ment elle aux tre le é è ê ç".split(),
}
# Edge cases for text splitting, case folding, normalization and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "  Lead, trail.  \n",
    "It's THEY'RE 12,345.6!!! a.b;c",
    "no\u00a0 break \u2003 em\u3000  wide\x85  next\x1c  file \x00 nul",
    "ÉCOLE e\u0301cole ΟΔΟΣ İi ß 漢字かな 🙂🙂 \u0308x",
    "a <|endoftext|> b<|startoftext|>c  <|endoftext|>. <|ENDOFTEXT|>",
    "line\r\nline\r\nline\n\n \nline\n \n# * $ % & | < >",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count cohort content_hash fingerprint n_words n_tokens kept shard slot stripe place rank "
    "run key host path rule verdict declared language lines digest payload original doc listed "
    "first is_first _shard shards odd.name"
).split()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate deterministic text of synthetic words, split into sentences and lines."""
    rng = random.Random(f"{lang}{seed}")
    sentences = []
    while words > 0:
        sentence_length = min(words, rng.randint(4, 14))
        sentence_words = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        ]
        sentences.append(
            " ".join(sentence_words).capitalize()
            + rng.choice([". ", ". ", "? ", ".\n"])
        )
        words -= sentence_length
    return "".join(sentences).rstrip()


def _make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_TABLES[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build a corpus DataFrame, padding rows with nulls and adding ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(_make_arrow_table(name, list(rows)))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def with_edge_case_ids(texts) -> list[tuple]:
    """Assign sequential ids to texts, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (0, prose(901)), (None, prose(902))]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in CORPUS_TABLES:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
