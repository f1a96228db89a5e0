"""Sharding by jump consistent hashing.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's
shard depends only on its key and the number of shards, so no lookup table is needed. Growing from
n shards to m moves a fraction 1 - n / m of the rows, all of them into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarsweep.filesystem import Location
from cellarsweep.llm.columns import restore_input_columns, nest_input_columns
from cellarsweep.llm.tasks import prepare_workers
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.ordered import split_into_chunks, with_preceding_totals
from cellarsweep.workspace import (
    materialize_with_metric,
    short_lived_shuffles,
    temporary_tables,
)

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)

# A hash range is skewed if its row count exceeds twice the mean rows per task plus this margin.
SKEW_MARGIN = 1_000

_RANGE_COLUMNS = ["shard", "task"]


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_ids = (
            (shard_ids[active] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        ).astype(np.int64)
        in_range = next_ids < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_ids[in_range]
    return shard_ids


def _key_hash(key: str) -> Column:
    """Hash the key as a string, so that widening its column type does not move rows."""
    return F.xxhash64(F.col(key).cast("string"))


def compute_shard_id(spark: SparkSession, key: str, num_shards: int) -> Column:
    """Return the shard ID, from 0 to ``num_shards - 1``, for column ``key``. Null is a valid key."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")
    prepare_workers(spark)

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return F.arrow_udf(jump_hash_batch, "int")(_key_hash(key))


def _number_rows_in_one_task(df: DataFrame, num_tasks: int) -> DataFrame:
    """Add ``earlier``, each row's zero-based index in its hash range, in one shuffle and one sort."""
    row_index = (
        F.row_number().over(Window.partitionBy(*_RANGE_COLUMNS).orderBy("key_hash")) - 1
    )
    return df.repartitionById(num_tasks, "task").withColumn("earlier", row_index)


def _number_rows_across_tasks(df: DataFrame) -> DataFrame:
    """Add ``earlier`` for skewed hash ranges, splitting each range across tasks.

    Duplicate rows can be distinguished only by position, so the rows are materialized.
    """
    order_cols = ["key_hash", "serial"]
    row_id = F.monotonically_increasing_id()
    chunks = split_into_chunks(
        df.withColumn("serial", row_id), _RANGE_COLUMNS, order_cols
    )
    return with_preceding_totals(
        chunks, _RANGE_COLUMNS, order_cols, earlier=(F.sum, F.lit(1))
    ).fillna(0, "earlier")


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots are ordered by key hash, so each shard has a pseudorandom but deterministic order. Shards
    are split into fixed hash ranges, and a key-only pass computes each range's first slot. Full
    rows are then shuffled once, and materialized only for ranges skewed by duplicate keys. ``df``
    must produce the same keys in both passes.

    Rows with equal keys, including null, get the same shard and adjacent slots. All rows and
    columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced. Empty
    input produces empty output.
    """

    def with_slots(numbered_df: DataFrame) -> DataFrame:
        slot = F.col("first") + F.col("earlier")
        return restore_input_columns(
            numbered_df.withColumn("slot", slot), "shard", "slot"
        )

    spark = df.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    position = (F.col("shard") + 0.5 + F.col("key_hash") / 2.0**64) / num_shards
    keyed_df = nest_input_columns(
        df, shard=compute_shard_id(spark, key, num_shards), key_hash=_key_hash(key)
    )
    keyed_df = keyed_df.withColumn("task", (position * num_tasks).cast("int"))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("task"))
    ranges, (total_rows, max_range_rows) = materialize_with_metric(
        keyed_df.groupBy(*_RANGE_COLUMNS)
        .count()
        .withColumn("first", running_count - F.col("count")),
        F.struct(F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))),
    )
    joined_df = salted_join(
        keyed_df.withColumn("origin", F.spark_partition_id()),
        ranges,
        _RANGE_COLUMNS,
        "left",
        spread_by="origin",
        counted_in="count",
    )
    skew_limit = 2 * total_rows // num_tasks + SKEW_MARGIN
    if max_range_rows <= skew_limit:
        return with_slots(_number_rows_in_one_task(joined_df, num_tasks))
    balanced_df = joined_df.filter(F.col("count") <= skew_limit)
    skewed_df = joined_df.filter(F.col("count") > skew_limit)
    return with_slots(_number_rows_in_one_task(balanced_df, num_tasks)).union(
        with_slots(_number_rows_across_tasks(skewed_df))
    )


def write_shards(
    df: DataFrame, output_dir: Location, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard.

    Empty input writes an empty ``shard=0`` partition so that readers can still infer the schema.
    """
    with temporary_tables(), short_lived_shuffles(df.sparkSession):
        sharded_df = assign_shards(df, num_shards, key)
        sharded_df.write.partitionBy("shard").parquet(output_dir.uri)
        if not any(name.startswith("shard=") for name in output_dir.names()):
            sharded_df.drop("shard").limit(0).write.parquet(
                (output_dir / "shard=0").uri
            )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that change shard when resharding, with their ``shard`` and ``new_shard``.

    Rows with equal keys, including null, move together. Existing columns with those two names are
    replaced, and all others are preserved. The result is empty if the input is empty or the shard
    count is unchanged.
    """
    old_shard, new_shard = (
        compute_shard_id(df.sparkSession, key, count)
        for count in (num_shards, new_num_shards)
    )
    assignments = nest_input_columns(df, shard=old_shard, new_shard=new_shard)
    return restore_input_columns(
        assignments.filter(F.col("shard") != F.col("new_shard")), "shard", "new_shard"
    )
