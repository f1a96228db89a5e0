"""Apply manual corrections to the two derived columns."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.conditional_edits import compare_and_set
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.key_ranges import KeyRanges, join_by_key
from cellarsweep.workspace import materialize

EDITABLE_COLUMNS = ("text_search", "pairing")
# Edits with a null timestamp sort first.
EDIT_ORDER = ("edited_at", "edit_id")


class EditResult(NamedTuple):
    """The catalog with its ``edited_columns``, and each edit with its ``status`` and ``reason``."""

    catalog: DataFrame
    edits: DataFrame

    def set_aside(self) -> DataFrame:
        """Return the edits that were not applied, for their authors to review."""
        return self.edits.filter(F.col("status") != "applied")


def apply_latest_edits(
    catalog: DataFrame, edits: DataFrame, ranges: KeyRanges | None = None
) -> EditResult:
    """Apply all valid edits with last-write-wins semantics. A null clears the value."""
    status = F.when(F.isnull("reason"), "applied").otherwise("invalid")
    status_df = (
        _validate_edits(catalog, edits).drop("stored").withColumn("status", status)
    )
    return EditResult(_with_latest_values(catalog, edits, ranges), status_df)


def apply_edits_if_current(catalog: DataFrame, edits: DataFrame) -> EditResult:
    """Apply edits in order with compare-and-set semantics, marking stale edits as conflicts.

    The edits also get ``value_after``, the value immediately after each one is processed.
    """
    validated_df = materialize(_validate_edits(catalog, edits))
    cas_results_df = compare_and_set(
        validated_df.filter(F.isnull("reason")),
        ["id", "target_column"],
        EDIT_ORDER,
        "edit_id",
    )
    status = F.when(F.col("applied"), "applied").when(~F.col("applied"), "conflict")
    status_df = materialize(
        validated_df.join(cas_results_df, "edit_id", "left")
        .withColumn("status", status.otherwise("invalid"))
        .withColumn(
            "reason",
            F.when(~F.col("applied"), "stale_value").otherwise(F.col("reason")),
        )
        .drop("stored", "applied")
    )
    return EditResult(
        _with_latest_values(catalog, status_df.filter(F.col("status") == "applied")),
        status_df,
    )


def _validate_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the ``stored`` value that each edit targets, and a ``reason`` if the edit is invalid."""
    stored_values = F.create_map(
        *(item for name in EDITABLE_COLUMNS for item in (F.lit(name), name))
    )
    target_df = catalog.join(edits.select("id").distinct(), "id", "left_semi")
    joined_df = salted_join(
        edits,
        target_df.select("id", stored_values.alias("cells")),
        ["id"],
        "left",
        spread_by="edit_id",
    )
    reason = (
        F.when(F.isnull("id"), "missing_id")
        .when(F.isnull("cells"), "unknown_id")
        .when(F.col("target_column").isin(*EDITABLE_COLUMNS), None)
        .otherwise("unknown_column")
    )
    stored_value = F.try_element_at("cells", "target_column")
    return joined_df.select(
        *edits.columns, stored_value.alias("stored"), reason.alias("reason")
    )


def build_latest_edits_patch(edits: DataFrame) -> DataFrame:
    """Build a patch with one row per edited id, holding the latest edit to each column."""

    def get_latest_edit(column: str) -> Column:
        edit = F.struct(*EDIT_ORDER, F.col("new_value").alias("after"))
        return F.max(F.when(F.col("target_column") == column, edit)).alias(column)

    eligible_df = edits.filter(
        F.isnotnull("id") & F.col("target_column").isin(*EDITABLE_COLUMNS)
    )
    return eligible_df.groupBy("id").agg(*map(get_latest_edit, EDITABLE_COLUMNS))


def _with_latest_values(
    catalog: DataFrame, edits: DataFrame, ranges: KeyRanges | None = None
) -> DataFrame:
    patch_df = build_latest_edits_patch(edits).select(
        "id", F.struct(*EDITABLE_COLUMNS).alias("_last")
    )
    latest_edits = {name: F.col("_last")[name] for name in EDITABLE_COLUMNS}
    updates = {
        name: F.when(edit.isNotNull(), edit["after"]).otherwise(F.col(name))
        for name, edit in latest_edits.items()
    }
    updates["edited_columns"] = sum(
        edit.isNotNull().cast("int") for edit in latest_edits.values()
    )
    return (
        join_by_key(catalog, patch_df, "id", "left", ranges)
        .withColumns(updates)
        .drop("_last")
    )
