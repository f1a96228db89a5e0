"""Validate and apply change sets: tables of a key and the new value (``after``) for one column."""

from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.key_ranges import KeyRanges, join_by_key
from cellarsweep.operators.selection import first_matches
from cellarsweep.workspace import (
    ScratchFolder,
    materialize,
    temporary_tables,
    write_and_read,
)

# Maps each rule name to a predicate that is true when the new value violates the rule.
Rules = Mapping[str, Callable[[Column], Column]]


class UpdatableTable(Protocol):
    """A stored table that applies a change set atomically."""

    def rules(self, target_col: str) -> Rules:
        """Return the table's own constraints on the values of ``target_col``."""

    def update(self, changes: DataFrame, key: str, target_col: str) -> None:
        """Set ``target_col`` to ``after`` in the rows that match on ``key``."""


def exceeds_max_length(
    max_length: int, length_fn: Callable[[Column], Column] = F.length
) -> Callable[[Column], Column]:
    """Build a rule that rejects values longer than ``max_length`` (in code points by default)."""
    return lambda value: length_fn(value) > max_length


def first_failed_rule(value: Column, rules: Rules) -> Column:
    """Return the name of the first rule that ``value`` violates, or null."""
    violations = [F.when(violates(value), name) for name, violates in rules.items()]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def split_rejects(changes: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split changes into valid rows and rejects, with the failed rule's name in ``error``."""
    checked_df = changes.withColumn("error", first_failed_rule(F.col("after"), rules))
    return checked_df.filter(F.isnull("error")).drop("error"), checked_df.filter(
        F.isnotnull("error")
    )


def preview_changes(
    changes: DataFrame, limit: int | None = 1, key: str = "id"
) -> DataFrame:
    """Return ``source``, ``before`` and ``after`` for the lowest keys, including unchanged rows."""
    return first_matches(changes.select(key, "source", "before", "after"), key, limit)


def require_unique_keys(changes: DataFrame, key: str) -> None:
    """Raise ``ValueError`` on duplicate keys, since it is ambiguous which change should apply."""
    duplicate = changes.groupBy(key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"the change set names {key} {duplicate[key]} more than once")


def changes_to_patch(changes: DataFrame, key: str, target_col: str) -> DataFrame:
    """Convert a change set to the format expected by :func:`apply_patch`."""
    return changes.select(key, F.struct("after").alias(target_col))


def apply_patch(
    df: DataFrame, patch: DataFrame, key: str, ranges: KeyRanges | None = None
) -> DataFrame:
    """Update multiple columns by the unique ``key``, range-partitioning by ``ranges`` if given.

    Each non-key column of ``patch`` is a struct holding the new value in ``after``, or null to keep
    the existing value.
    """
    patch_fields = {
        name: F.col("_patch")[name] for name in patch.columns if name != key
    }
    new_values = {
        name: F.when(field.isNotNull(), field["after"]).otherwise(F.col(name))
        for name, field in patch_fields.items()
    }
    packed_df = patch.select(key, F.struct(*patch_fields).alias("_patch"))
    return (
        join_by_key(df, packed_df, key, "left", ranges)
        .withColumns(new_values)
        .select(*df.columns)
    )


def apply_updates(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    target_col: str,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Set ``target_col`` to ``after``, even if null, in the matching rows. Keys must be unique.

    If ``ranges`` is given, the join's own shuffle also range-partitions the result by ``key``.
    """
    return apply_patch(df, changes_to_patch(changes, key, target_col), key, ranges)


def write_updates(
    changes: DataFrame,
    sink: UpdatableTable,
    key: str,
    target_col: str,
    dry_run: bool = False,
) -> DataFrame:
    """Write a change set to ``sink`` atomically. A dry run only validates it.

    Changes that violate the sink's column constraints are filtered out first and returned with
    their ``error``.
    """
    rejects_dir = ScratchFolder(changes.sparkSession, "rejects")
    with temporary_tables():
        changes = materialize(changes.select(key, "after"))
        require_unique_keys(changes, key)
        valid_df, rejected_df = split_rejects(changes, sink.rules(target_col))
        rejected_df = write_and_read(rejected_df, rejects_dir)
        if not dry_run:
            sink.update(valid_df, key, target_col)
    return rejected_df
