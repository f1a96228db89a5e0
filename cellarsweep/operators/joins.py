"""Skew-tolerant equi-joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
most common join here, a table with its own aggregate, does not qualify, so hot keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SLICE = 1_000
MAX_SLICES = 8_192
# A key outside the top n by frequency has less than 1/n of the rows and needs no salting.
MAX_HOT_KEYS = 20_000
# Maximum number of 64-bit words in the :func:`bloom_prefilter` bitset, regardless of key count.
FILTER_WORDS = 1 << 20

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` is within the broadcast threshold. Does not trigger a Spark job.

    Spark uses the file size for a stored table, and overestimates after aggregations and joins.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def has_single_source(rows: DataFrame) -> bool:
    """Check whether the plan has a single source, and so no join. Does not trigger a Spark job."""
    return rows._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def _hot_keys(counts: DataFrame) -> DataFrame:
    """Return the hash and salt bucket count of at most ``MAX_HOT_KEYS`` most frequent keys."""
    num_buckets = F.least(F.ceil(F.col("count") / ROWS_PER_SLICE), F.lit(MAX_SLICES))
    return (
        counts.filter(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"), "_hash")
        .limit(MAX_HOT_KEYS)
        .select("_hash", num_buckets.alias("_slices"))
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    like: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Compute ``rows.join(table, on, how)``, salting hot keys of ``rows`` to spread them over tasks.

    The rows of a hot key are hashed into salt buckets by the column ``spread_by``, which should
    vary within a key, and the matching rows in ``table`` are replicated for each bucket. Other keys
    are not replicated. Detecting hot keys costs an extra pass over the join keys of ``rows``, or of
    ``like``, a table that is cheaper to read and has the same hot keys. That pass is skipped if
    ``counted_in`` names a column of ``table`` that already holds the row count per key. Falls back
    to a plain join if ``table`` is small enough to broadcast.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a {how} join would return the repeated rows of the table")
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        raise ValueError(
            f"both sides need the same types in {', '.join(on)} to hash alike"
        )
    if fits_broadcast(table):
        return rows.join(table, list(on), how)

    key_hash = F.xxhash64(*on).alias("_hash")
    if counted_in:
        counts = table.filter(F.col(counted_in) > ROWS_PER_SLICE).groupBy(key_hash)
        counts = counts.agg(F.max(counted_in).alias("count"))
    else:
        counts = (rows if like is None else like).groupBy(key_hash).count()
    hot_keys = F.broadcast(_hot_keys(counts))
    is_hot = F.xxhash64(*on) == F.col("_hash")
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted = rows.join(hot_keys, is_hot, "left").select(
        *rows.columns, F.pmod(F.xxhash64(spread_by), num_buckets).alias("_slice")
    )
    replicated = table.join(hot_keys, is_hot, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_slice")
    )
    return salted.join(replicated, [*on, "_slice"], how).drop("_slice")


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most ``rows`` whose key is not in ``filter_keys``, without shuffling them.

    Uses a broadcast, single-hash Bloom filter of bounded size. A false-positive key keeps all its
    rows, and the false-positive rate rises as ``filter_keys`` grows into the tens of millions.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitset = filter_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitset), is_set, "left_semi")


def join_pair_values(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` in ``table`` for ``left_id`` and ``right_id``, as ``left`` and ``right``.

    ``table`` must have one row per ``id``. Pairs with an unmatched id are dropped.
    """
    joined = pairs.withColumn("_pair", F.xxhash64(*pairs.columns))
    for side in ("left", "right"):
        lookup = table.select(
            F.col("id").alias(f"{side}_id"), F.col(column).alias(side)
        )
        joined = salted_join(
            joined, lookup, [f"{side}_id"], spread_by="_pair", like=pairs
        )
    return joined.drop("_pair")
