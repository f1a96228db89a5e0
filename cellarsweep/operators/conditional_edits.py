"""Compare-and-set: an edit is applied only if its expected value matches the current value.

Edits to the same cell are order-dependent. Most cells have only a few, which are folded in a single
expression. Hot cells with many edits are resolved in parallel, with the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.chains import find_reachable_nodes
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.ordered import (
    split_into_chunks,
    with_following_totals,
    with_preceding_totals,
)
from cellarsweep.workspace import materialize_with_metric

# Maximum number of edits collected into a single array.
EDITS_PER_FOLD = 500


def compare_and_set(
    edits: DataFrame, cell_cols: Sequence[str], order_by: Sequence[str], key: str
) -> DataFrame:
    """Evaluate edits in order and return ``key``, ``applied`` and ``value_after`` for each.

    ``edits`` has the string columns ``old_value``, ``new_value`` and ``stored`` (the cell's initial
    value). ``order_by`` must end with the unique ``key``. The input is read multiple times.
    """
    hot_cells, hot_cell_count = materialize_with_metric(
        edits.groupBy(*cell_cols).count().filter(F.col("count") > EDITS_PER_FOLD),
        F.count("*"),
    )
    if not hot_cell_count:
        return _compare_and_set_by_fold(edits, cell_cols, order_by, key)
    cold_edits = salted_join(edits, hot_cells, cell_cols, "left_anti", spread_by=key)
    hot_edits = salted_join(edits, hot_cells, cell_cols, "left_semi", spread_by=key)
    return _compare_and_set_by_fold(cold_edits, cell_cols, order_by, key).union(
        _compare_and_set_by_chain(hot_edits, cell_cols, order_by, key)
    )


def _compare_and_set_by_fold(
    edits: DataFrame, cell_cols: Sequence[str], order_by: Sequence[str], key: str
) -> DataFrame:
    def apply_edit(history: Column, edit: Column) -> Column:
        current = F.element_at(history, -1)
        result = F.when(
            edit["old_value"].eqNullSafe(current), edit["new_value"]
        ).otherwise(current)
        return F.concat(history, F.array(result))

    def build_result(edit: Column, index: Column) -> Column:
        return F.struct(
            edit[key].alias(key),
            edit["old_value"].eqNullSafe(F.get("values", index)).alias("applied"),
            F.get("values", index + 1).alias("value_after"),
        )

    sorted_edits = F.sort_array(
        F.collect_list(F.struct(*order_by, "old_value", "new_value"))
    )
    initial_history = F.array("stored").cast("array<string>")
    return (
        edits.groupBy(*cell_cols, "stored")
        .agg(sorted_edits.alias("turns"))
        .withColumn("values", F.aggregate("turns", initial_history, apply_edit))
        .select(F.inline(F.transform("turns", build_result)))
    )


def _compare_and_set_by_chain(
    edits: DataFrame, cell_cols: Sequence[str], order_by: Sequence[str], key: str
) -> DataFrame:
    """Find applied edits by traversal, linking each edit to the next that expects its new value."""
    edits = split_into_chunks(edits, cell_cols, order_by)
    sort_key = F.struct(*order_by)

    events = edits.select(
        *cell_cols,
        *order_by,
        F.posexplode(F.array("old_value", "new_value")).alias("writes", "value")
    )
    group_cols = [*cell_cols, "value"]
    event_order = [*order_by, "writes"]
    next_read_agg = (F.min, F.when(F.col("writes") == 0, sort_key))
    edges = (
        with_following_totals(
            split_into_chunks(events, group_cols, event_order),
            group_cols,
            event_order,
            next=next_read_agg,
        )
        .filter((F.col("writes") == 1) & F.isnotnull("next"))
        .select(F.col(key).alias("node"), F.col("next")[key].alias("next"))
    )
    start_nodes = (
        edits.filter(F.equal_null("old_value", "stored"))
        .groupBy(*cell_cols)
        .agg(F.min(sort_key)[key].alias("node"))
    )
    chain = find_reachable_nodes(start_nodes, edges).withColumnRenamed("node", key)

    is_applied = F.isnotnull("distance")
    last_write_agg = (F.max, F.when(is_applied, F.struct("distance", "new_value")))
    value_after = (
        F.when(is_applied, F.col("new_value"))
        .when(F.isnotnull("latest"), F.col("latest.new_value"))
        .otherwise(F.col("stored"))
    )
    resolved_df = with_preceding_totals(
        edits.join(chain, key, "left"), cell_cols, order_by, latest=last_write_agg
    )
    return resolved_df.select(
        key, is_applied.alias("applied"), value_after.alias("value_after")
    )
