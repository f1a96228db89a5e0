"""Exact duplicate detection. Comparison is binary: case-, accent- and whitespace-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarsweep.operators import joins
from cellarsweep.operators.joins import bloom_prefilter, salted_join
from cellarsweep.operators.key_ranges import KeyRanges, join_by_key
from cellarsweep.operators.selection import filter_complete_keys, has_complete_key
from cellarsweep.workspace import materialize, stored_step


def find_duplicate_groups(
    rows: DataFrame, keys: Sequence[str], allow_empty: bool = True
) -> DataFrame:
    """Return the complete ``keys`` that occur more than once, with their row count ``cnt``."""
    return (
        filter_complete_keys(rows, keys, allow_empty)
        .groupBy(*keys)
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null, non-empty values of a string column that occur more than once."""
    return find_duplicate_groups(rows, [column], allow_empty=False)


def in_size_range(
    size_col: str, min_count: int | None, max_count: int | None
) -> Column:
    """Check that a group's size is non-null and within the optional, inclusive bounds."""
    meets_min = F.isnotnull(size_col) & (F.col(size_col) >= (min_count or 0))
    return (
        meets_min if max_count is None else meets_min & (F.col(size_col) <= max_count)
    )


def filter_group_size(
    groups: DataFrame, min_count: int | None = None, max_count: int | None = None
) -> DataFrame:
    """Keep the groups whose ``cnt`` is within the optional, inclusive bounds."""
    return groups.filter(in_size_range("cnt", min_count, max_count))


def duplicate_members(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return the rows that belong to one of ``groups``, joined with that group's other columns."""
    return salted_join(filter_complete_keys(rows, keys), groups, keys, spread_by=key)


def with_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    key: str = "id",
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Add ``group_size`` and ``first_member`` (the lowest key); both are null for non-duplicates.

    Full rows are shuffled only once, for the join on ``key``. If ``ranges`` is given, that shuffle
    also range-partitions the result.
    """
    # If ``key`` is not unique, the hash identifies which of its groups a row belongs to.
    hashed = rows.withColumn("_digest", F.xxhash64(*keys))
    joined = join_by_key(
        hashed, _group_memberships(rows, keys, key), key, "left", ranges
    )
    row_group = F.get(
        F.filter("_groups", lambda group: group["digest"] == F.col("_digest")), 0
    )
    group_stats = {name: row_group[name] for name in ("group_size", "first_member")}
    return joined.withColumns(group_stats).drop("_groups")


@stored_step
def _group_memberships(rows: DataFrame, keys: Sequence[str], key: str) -> DataFrame:
    """Return the ``key`` of each duplicate row, with the ``_groups`` it belongs to.

    Hashes are counted first, so most non-duplicate ``keys`` are never shuffled or compared.
    Hot keys get their aggregates from a broadcast join instead of a window, which avoids skew.
    """
    key_hash = F.xxhash64(*keys)
    hashed = filter_complete_keys(rows, keys).select(
        key, *keys, key_hash.alias("_digest")
    )
    duplicate_hashes = materialize(find_duplicate_groups(hashed, ["_digest"]))
    skewed = duplicate_hashes.filter(F.col("cnt") > joins.ROWS_PER_SLICE)
    hot_keys = F.broadcast(
        skewed.orderBy(F.desc("cnt"), "_digest").limit(joins.MAX_HOT_KEYS)
    )
    hot_rows, other_rows = (
        hashed.join(hot_keys, "_digest", how) for how in ("left_semi", "left_anti")
    )

    aggs = {"group_size": F.count("*"), "first_member": F.min(key)}
    hot_stats = hot_rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    window_aggs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggs.items()
    }
    return (
        bloom_prefilter(other_rows, duplicate_hashes, ["_digest"])
        .withColumns(window_aggs)
        .unionByName(hot_rows.join(F.broadcast(hot_stats), list(keys)))
        .filter(F.col("group_size") > 1)
        .groupBy(key)
        .agg(F.collect_set(F.struct(key_hash.alias("digest"), *aggs)).alias("_groups"))
    )


def flag_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    key: str = "id",
    output: str = "is_dup",
    allow_empty: bool = True,
    among: DataFrame | None = None,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Add ``output``, true where another row has the same complete ``keys``, else false.

    ``<output>_first`` is true for one row per duplicate group, so that groups can be counted.
    ``among`` can supply the same rows from a cheaper plan, such as the table before an earlier join.
    If ``ranges`` is given, the result is range-partitioned by ``key``.

    Each group is joined back to its first row only, on the unique ``key``. An unmatched row with
    complete ``keys`` is not the first, so it must be a duplicate. This keeps the join free of skew
    for any group size, and keeps the text columns out of its right side.
    """
    first_col = f"{output}_first"
    is_complete = has_complete_key(keys, allow_empty)
    source_rows = rows if among is None else among
    first_rows = (
        source_rows.filter(is_complete)
        .groupBy(*keys)
        .agg(F.min(key).alias(key), (F.count("*") > 1).alias(first_col))
        .select(key, first_col)
    )
    # Check completeness before the join, so ``keys`` unused downstream are pruned from the shuffle.
    flagged = rows.withColumn("_complete", is_complete)
    return join_by_key(flagged, first_rows, key, "left", ranges).select(
        *rows.columns,
        (F.col("_complete") & F.coalesce(first_col, F.lit(True))).alias(output),
        F.coalesce(first_col, F.lit(False)).alias(first_col),
    )


def flag_duplicate_values(
    rows: DataFrame, column: str, key: str = "id", output: str = "is_dup"
) -> DataFrame:
    """Apply :func:`flag_duplicates` to one string column, treating empty strings as missing."""
    return flag_duplicates(rows, [column], key, output, allow_empty=False)
