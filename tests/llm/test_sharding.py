import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, sequence, transform, when, xxhash64

from cardsift.llm import sharding
from cardsift.llm.queries import shard_documents
from cardsift.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.comparison import executed_plan, read_input
from tests.llm.corpus import to_sorted_tuples


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    arrays_df = spark.range(1, 120).withColumn(
        "items", sequence(lit(0), (col("id") ** 1.6).cast("int") - 1)
    )
    targets_col = transform("items", lambda step: pmod(xxhash64("id", step), step + 1))
    for items, targets, shuffled in arrays_df.select(
        "items", targets_col, fisher_yates(col("items"), col("id"))
    ).collect():
        for step, target in reversed(list(enumerate(targets))):
            items[step], items[target] = items[target], items[step]
        assert shuffled == items


def test_fisher_yates_permutations_are_uniformly_distributed(spark):
    permutations = (
        spark.range(12_000).select(fisher_yates(lit([1, 2, 3, 4]), col("id"))).collect()
    )
    assert list(
        Counter(tuple(perm) for (perm,) in permutations).values()
    ) == pytest.approx([500] * 24, abs=90)


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1_003)
    shuffled_df = shuffle_into_shards(df, 8, bucket_bytes=200)
    assert not re.search("Python|Arrow|rangepartitioning", executed_plan(shuffled_df))
    result = sorted(shuffled_df.collect())
    assert_balanced_and_contiguous(result, 8)
    assert len({row.shard for row in result[:60]}) == 8
    assert (
        sorted(shuffle_into_shards(df.repartition(5), 8, bucket_bytes=200).collect())
        == result
    )
    assert (
        len(
            set(shuffle_into_shards(df, 8, seed=1, bucket_bytes=200).collect())
            & set(result)
        )
        < 10
    )


def test_sharding_preserves_edge_case_rows(odd_docs):
    shuffled_df = shuffle_into_shards(odd_docs, 32)
    result = shuffled_df.collect()
    assert_balanced_and_contiguous(result, 32)
    assert to_sorted_tuples(row[:-2] for row in result) == to_sorted_tuples(
        odd_docs.drop("shard", "slot").collect()
    )


def test_heavily_duplicated_row_is_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_COPIES_PER_TASK", 300)
    df = spark.range(3_000).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    result = shuffle_into_shards(df, 10).collect()
    assert_balanced_and_contiguous(result, 10)
    assert list(
        Counter(row.shard for row in result if row.id is None).values()
    ) == pytest.approx([100] * 10, abs=35)


def test_write_shards_handles_empty_input(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path / "shards"), 8).collect() == []


def test_shard_files_are_written_in_slot_order(spark, medium_dir, tmp_path):
    result = shard_documents(spark, medium_dir, str(tmp_path / "out")).collect()
    assert_balanced_and_contiguous(result, 8)
    contents = (
        read_input(medium_dir, "documents").set_index("doc_id").text.str.encode("utf-8")
    )
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert to_sorted_tuples(row[:4] for row in result) == to_sorted_tuples(expected)
    for shard in range(8):
        parts = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ] == list(range(125))
