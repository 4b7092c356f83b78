"""Tests for weighted sharding, minimal reassignment and contiguous slot numbering."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from chaintally.llm.queries import document_shards
from chaintally.llm.sharding import assign_shards, shard_for_key, write_shards
from chaintally.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_edge_case_ids, write_corpus
from tests.support import (
    list_data_files,
    largest_partition_share,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)


def shards(spark, *weight_lists) -> list[tuple]:
    columns = [
        shard_for_key(col("id"), weights).alias(f"w{n}")
        for n, weights in enumerate(weight_lists)
    ]
    return collect_sorted_tuples(spark.range(20_000).select(*columns))


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shard for (shard,) in shards(spark, [1, 3, 0, 4]))
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [2500, 7500, 0, 10_000], rel=0.05
    )


def test_resharding_moves_rows_only_to_added_or_upweighted_shard(spark):
    rows = shards(spark, [1] * 9, [1] * 10, [1, 1, 2, *[1] * 6])
    reassigned = [
        scaled_out for original, scaled_out, _ in rows if scaled_out != original
    ]
    assert set(reassigned) == {9} and len(reassigned) == pytest.approx(2000, rel=0.1)
    assert {
        reweighted for original, _, reweighted in rows if reweighted != original
    } == {2}


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        shard_for_key(lit(1), weights)


def test_preserves_edge_case_rows_and_assigns_contiguous_slots(spark, tmp_path):
    docs_df = table(
        spark,
        "documents",
        with_edge_case_ids([*EDGE_CASE_TEXTS * 5, "long " * 500_000]),
    )
    written_df = write_shards(assign_shards(docs_df, [1, 2]), str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df.drop("shard", "slot"))
    slots_by_shard = defaultdict(list)
    for file in sorted(list_data_files(tmp_path)):
        slots_by_shard[file.parent] += (
            pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        )
    assert len(slots_by_shard) == 2 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    reassigned_df = assign_shards(docs_df.repartition(3), [1, 2])
    assert collect_sorted_tuples(
        reassigned_df, "doc_id", "shard", "slot"
    ) == collect_sorted_tuples(written_df, "doc_id", "shard", "slot")


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(2000).withColumn("site", lit("hot"))
    assert largest_partition_share(assign_shards(skewed_df, [1], key="site")) < 0.3


def test_mix_by_id_scans_text_once_and_orders_duplicate_ids_deterministically(
    spark, tmp_path
):
    rows = [(doc_id, text) for doc_id in (None, *range(5)) for text in EDGE_CASE_TEXTS]
    docs_df = read_corpus_table(
        spark, write_corpus(tmp_path, documents=rows), "documents"
    )
    assigned_df = assign_shards(docs_df, [1], mix_by=["doc_id"])
    assert get_physical_plan(assigned_df).count("text:string") == 1
    assert collect_sorted_tuples(assigned_df, "slot") == [
        (slot,) for slot in range(len(rows))
    ]
    assert collect_sorted_tuples(
        assign_shards(docs_df.repartition(3), [1], mix_by=["doc_id"])
    ) == collect_sorted_tuples(assigned_df)


def test_sizes_and_checksums_match_stored_texts(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS)))
    rows = collect_dicts(document_shards(spark, data_dir).orderBy("doc_id"))
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        text_bytes = (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 24)
