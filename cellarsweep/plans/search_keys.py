"""Jobs that write the search key column ``text_search``.

Each job processes ``start_id < id <= end_id``, including soft-deleted rows. Duplicates are always
counted across the whole catalog, so runs over adjacent ranges are equivalent to a single run. A
null name is treated as blank unless ``null_as`` provides a replacement. Jobs that shuffle the
catalog accept id ``ranges`` to range-partition it by, which is the preferred storage layout.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.names import (
    KEY_SOURCE_FORCED,
    key_source,
    unique_name_or_fallback,
)
from cellarsweep.operators.duplicates import (
    flag_duplicates,
    in_size_range,
    with_group_size,
)
from cellarsweep.operators.joins import bloom_prefilter
from cellarsweep.operators.key_ranges import KeyRanges
from cellarsweep.operators.ranges import with_covering_ranges
from cellarsweep.operators.revision import RevisedTable, Revision
from cellarsweep.operators.selection import filter_id_range
from cellarsweep.plans import wine


def rebuild_search_keys(
    catalog: DataFrame,
    start_id: int | None = 0,
    end_id: int | None = None,
    null_as: str = "",
    compare_as: Callable[[str], Column] = F.col,
    small_range: bool = False,
    among: DataFrame | None = None,
    ranges: KeyRanges | None = None,
) -> Revision:
    """Set each row's key to its preferred name if unique, otherwise to its composed name.

    Names are compared exactly unless ``compare_as`` is a normalizer such as ``fold`` or ``loose``.
    With ``small_range``, only names that occur in the id range are counted. The keys are the same,
    but the duplicate key metric no longer covers the whole catalog. ``among`` can supply the same
    catalog through a query plan that is cheaper to aggregate.
    """
    comparison_key = compare_as("ws_name")
    keyed_df = catalog.withColumn("_compared", comparison_key)
    reference_df = (
        keyed_df if among is None else among.withColumn("_compared", comparison_key)
    )
    if small_range:
        in_range_df = filter_id_range(keyed_df, "id", start_id, end_id)
        reference_df = bloom_prefilter(reference_df, in_range_df, ["_compared"])
    flagged_df = flag_duplicates(
        keyed_df,
        ["_compared"],
        "id",
        "_shared",
        allow_empty=False,
        among=reference_df,
        ranges=ranges,
    )
    return Revision.of(
        "rebuild_search_keys",
        flagged_df,
        "text_search",
        unique_name_or_fallback("ws_name", "_shared", wine.composed_name(null_as)),
        columns=catalog.columns,
        start_id=start_id,
        end_id=end_id,
        source=key_source("ws_name", "_shared"),
        first_duplicate=F.col("_shared_first"),
        in_ranges=ranges is not None,
    )


def repair_duplicate_keys(
    catalog: DataFrame,
    min_count: int | None = None,
    max_count: int | None = None,
    start_id: int | None = 0,
    end_id: int | None = None,
    null_as: str = "",
    among: DataFrame | None = None,
    ranges: KeyRanges | None = None,
) -> Revision:
    """Set the key of each row in a duplicate group to its composed name, which may disambiguate it.

    With ``min_count`` or ``max_count``, only groups within those size bounds are repaired, and the
    revision includes ``group_size``. Otherwise, group sizes need not be joined back to the rows,
    and ``among`` can supply the same catalog through a query plan that is cheaper to aggregate.
    """
    no_size_filter = min_count is None and max_count is None
    if no_size_filter:
        df = flag_duplicates(
            catalog, wine.GROUP_KEY, "id", "_member", among=among, ranges=ranges
        )
        is_member = F.col("_member")
        is_first = F.col("_member_first")
    else:
        df = with_group_size(catalog, wine.GROUP_KEY, ranges=ranges)
        is_member = in_size_range("group_size", min_count, max_count)
        is_first = F.col("id") == F.col("first_member")
    return Revision.of(
        "repair_duplicate_keys",
        df,
        "text_search",
        wine.composed_name(null_as),
        columns=catalog.columns,
        carried=[] if no_size_filter else ["group_size"],
        start_id=start_id,
        end_id=end_id,
        select_if=is_member,
        source=KEY_SOURCE_FORCED,
        first_duplicate=is_first,
        in_ranges=ranges is not None,
    )


def backfill_search_keys(
    catalog: DataFrame,
    start_id: int | None = 0,
    end_id: int | None = None,
    null_as: str = "",
) -> Revision:
    """Fill null keys with the preferred name, unique or not, falling back to the composed name."""
    return Revision.of(
        "backfill_search_keys",
        catalog,
        "text_search",
        wine.preferred_or_composed_key(null_as),
        start_id=start_id,
        end_id=end_id,
        scan_if=F.isnull("text_search"),
    )


def backfill_search_keys_by_range(
    catalog: DataFrame, worker_ranges: DataFrame, null_as: str = ""
) -> Revision:
    """Backfill keys for all named id ranges in one pass. The revision includes ``worker_name``.

    If ranges overlap, a row is assigned to the one with the lowest start id.
    """
    with_ranges_df = with_covering_ranges(
        catalog, worker_ranges, "worker_name", output="_covering"
    )
    return Revision.of(
        "backfill_search_keys_by_range",
        with_ranges_df.select("*", F.get("_covering", 0).alias("worker_name")),
        "text_search",
        wine.preferred_or_composed_key(null_as),
        columns=catalog.columns,
        carried=["worker_name"],
        start_id=None,
        scan_if=F.isnull("text_search") & F.isnotnull("worker_name"),
    )


def worker_totals(revised_table: RevisedTable, worker_ranges: DataFrame) -> DataFrame:
    """Return per-worker metrics for a backfill by range, including idle workers."""
    counts = (
        F.zeroifnull(name).alias(name) for name in ("scanned", "updated", "failed")
    )
    return worker_ranges.join(
        revised_table.totals_by("worker_name"), "worker_name", "left"
    ).select("worker_name", *counts, F.coalesce("last_id", "start_id").alias("last_id"))
