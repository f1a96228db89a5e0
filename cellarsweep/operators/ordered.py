"""Running totals over ordered groups of any size.

A plain window sorts each group in a single task. Here the rows are first range-partitioned into
chunks. Windows run within a chunk, and only one summary row per group and chunk is carried over.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarsweep.workspace import materialize

CHUNK_COL = "_chunk"

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningTotal = tuple[Callable[[str], Column], Column]


def split_into_chunks(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into numbered, evenly sized chunks, so that a large group spans many.

    Spark samples the boundaries, so the result is materialized to keep them stable across reads.
    """
    partitioned = rows.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn(CHUNK_COL, F.spark_partition_id()))


def with_preceding_totals(
    chunks: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **totals: RunningTotal
) -> DataFrame:
    """Add each named total over the preceding rows of the same group; null if there are none.

    ``chunks`` must come from :func:`split_into_chunks`, and ``order_by`` must be unique per group.
    """
    return _with_running_totals(chunks, group_by, order_by, F.asc, totals)


def with_following_totals(
    chunks: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **totals: RunningTotal
) -> DataFrame:
    """Like :func:`with_preceding_totals`, but over the following rows of the same group."""
    return _with_running_totals(chunks, group_by, order_by, F.desc, totals)


def _with_running_totals(
    chunks: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
    totals: dict[str, RunningTotal],
) -> DataFrame:
    def build_window_aggs(
        partition_by: Sequence[str], *ordering: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*ordering)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding) for name, (agg_fn, _) in totals.items()
        }

    values = chunks.withColumns({name: value for name, (_, value) in totals.items()})
    chunk_offsets = (
        values.groupBy(*group_by, CHUNK_COL)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
        .withColumns(build_window_aggs(group_by, direction(CHUNK_COL)))
        .dropna(how="all", subset=list(totals))
        .withColumn("_carried", F.lit(True))
    )
    offsets_first = F.desc_nulls_last("_carried")
    return (
        values.unionByName(chunk_offsets, allowMissingColumns=True)
        .withColumns(
            build_window_aggs(
                [*group_by, CHUNK_COL], offsets_first, *map(direction, order_by)
            )
        )
        .filter(F.isnull("_carried"))
        .drop("_carried")
    )
