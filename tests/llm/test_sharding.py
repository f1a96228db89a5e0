from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarsweep.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.brute_force import group_by
from tests.support import simulate_cluster, to_multiset


def reference_jump_hash(key: int, num_shards: int) -> int:
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    for shard_rows in group_by(rows, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(6).integers(-(2**63), 2**63, 500)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    moved_rows = find_rows_to_move(spark.range(20_000), 8, 10, key="id").collect()
    assert len(moved_rows) == pytest.approx(4_000, rel=0.05)
    assert {row.new_shard for row in moved_rows} == {8, 9}


def test_shards_are_balanced_and_independent_of_partitioning_and_key_width(spark):
    keys_df = spark.range(8_000)
    with simulate_cluster(spark):
        rows = assign_shards(keys_df, 8, key="id").collect()
    assert_contiguous_slots(rows)
    assert all(
        900 < count < 1100 for count in Counter(row.shard for row in rows).values()
    )
    int_keys_df = keys_df.select(F.col("id").cast("int")).repartition(5)
    assert to_multiset(assign_shards(int_keys_df, 8, key="id")) == to_multiset(rows)


def test_hot_key_gets_contiguous_slots_across_tasks(spark):
    keys_df = spark.range(3_000).select(
        F.when(F.col("id") < 500, F.col("id")).alias("doc_id")
    )
    with simulate_cluster(spark):
        rows = assign_shards(keys_df, 4).collect()
    assert_contiguous_slots(rows)
    assert (
        len(rows) == 3_000
        and len({row.shard for row in rows if row.doc_id is None}) == 1
    )


@pytest.mark.parametrize("shards, repeats", [(3, 0), (500, 0), (3, 9_000)])
def test_slots_follow_hash_order_within_each_shard(spark, shards, repeats):
    keys_df = spark.range(2_000 + repeats).select(
        F.least("id", F.lit(1_999)).alias("doc_id")
    )
    hashed_df = keys_df.withColumn("hash", F.xxhash64(F.col("doc_id").cast("string")))
    rows_by_shard = group_by(
        hashed_df.collect(), lambda row: reference_jump_hash(row.hash, shards)
    )
    expected = [
        (*row, shard, slot)
        for shard, rows in rows_by_shard.items()
        for slot, row in enumerate(sorted(rows, key=lambda row: row.hash))
    ]
    with simulate_cluster(spark):
        assert to_multiset(assign_shards(hashed_df, shards)) == to_multiset(expected)


def test_texts_are_not_materialized_when_keys_are_unique(spark):
    docs_df = spark.range(5_000).select(
        F.col("id").alias("doc_id"), F.lit("words").alias("text")
    )
    materialized_df = spark.read.option("mergeSchema", True).parquet(
        *assign_shards(docs_df, 4).inputFiles()
    )
    assert {dtype for _, dtype in materialized_df.dtypes} <= {
        "int",
        "bigint",
    } and materialized_df.count() < 100


def test_output_is_partitioned_by_shard(spark, folder):
    write_shards(spark.range(100), folder / "shards", 2, key="id")
    expected_df = (
        assign_shards(spark.range(100), 2, key="id").filter("shard = 1").drop("shard")
    )
    assert to_multiset(
        spark.read.parquet((folder / "shards/shard=1").uri)
    ) == to_multiset(expected_df)


def test_assign_shards_preserves_edge_case_rows_and_columns(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs.withColumn("Shard", F.lit("stale")), 3)
    assert sharded_df.columns == [*odd_docs.columns, "shard", "slot"]
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(odd_docs)
    assert_contiguous_slots(sharded_df.collect())
    assert assign_shards(no_docs, 3).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(no_docs, 0)


def test_edge_case_rows_move_by_key_and_empty_write_preserves_schema(
    spark, odd_docs, no_docs, folder
):
    moved_rows = find_rows_to_move(odd_docs, 2, 5).drop("shard", "new_shard").collect()
    moved_keys = {row.doc_id for row in moved_rows}
    assert moved_keys and to_multiset(moved_rows) == to_multiset(
        row for row in odd_docs.collect() if row.doc_id in moved_keys
    )
    assert (
        find_rows_to_move(odd_docs, 5, 5).collect()
        == find_rows_to_move(no_docs, 2, 5).collect()
        == []
    )
    write_shards(no_docs, folder / "none", 4)
    assert spark.read.parquet((folder / "none").uri).columns == [
        *no_docs.columns,
        "slot",
        "shard",
    ]
