"""A job's planned updates to one column of a table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cellarsweep.functions.columns import ColumnOrName
from cellarsweep.operators.changes import Rules, first_failed_rule
from cellarsweep.operators.joins import has_single_source
from cellarsweep.operators.key_ranges import RowLayout
from cellarsweep.operators.selection import in_id_range, within_limit

# Audit struct column that records what the latest run did to each row of a stored table.
NOTES_COL = "_notes"


class Totals(NamedTuple):
    """Metrics for one run. ``updated`` includes rows whose new value equals the old one."""

    scanned: int
    updated: int
    failed: int
    last_id: int | None
    duplicate_keys: int | None


@dataclass(frozen=True)
class RevisedTable:
    """A table with a job's updates applied, and audit data for each scanned row in ``NOTES_COL``.

    Once the table is written, all results of the run can be read from a few of its columns.
    """

    rows: DataFrame
    key: str
    target: str

    def changes(self) -> DataFrame:
        """Return the key, ``source``, ``before``, ``after`` and carried columns of accepted rows."""
        accepted = self.rows.filter(f"{NOTES_COL}.accepted").withColumnRenamed(
            self.target, "after"
        )
        carried = [
            f"{NOTES_COL}.{name}"
            for name in accepted.schema[NOTES_COL].dataType.names[4:]
        ]
        return accepted.select(
            self.key, f"{NOTES_COL}.source", f"{NOTES_COL}.before", "after", *carried
        )

    def rejects(self) -> DataFrame:
        """Return the rejected rows unchanged, with the name of the failed rule in ``error``."""
        error = F.col(f"{NOTES_COL}.error")
        return (
            self.rows.filter(error.isNotNull())
            .withColumn("error", error)
            .drop(NOTES_COL)
        )

    def totals_by(self, carried: str) -> DataFrame:
        """Return the :class:`Totals` row counts and ``last_id``, grouped by a carried column."""
        notes = self.rows.filter(F.isnotnull(NOTES_COL)).select(
            self.key, f"{NOTES_COL}.*"
        )
        return notes.groupBy(carried).agg(
            F.count("*").alias("scanned"),
            F.count_if("accepted").alias("updated"),
            F.count("error").alias("failed"),
            F.max(self.key).alias("last_id"),
        )


@dataclass(frozen=True)
class Revision:
    """A full table with each row annotated with a job's planned update.

    The change set, rejected rows, metrics and updated table are all lazy views of these rows, so
    writing the updated table needs no join with the change set.
    """

    job: str
    rows: DataFrame
    columns: Sequence[str]
    carried: Sequence[str]
    key: str
    target: str
    start_id: int | None
    placement: RowLayout
    has_rules: bool = False

    @classmethod
    def of(
        cls,
        job: str,
        rows: DataFrame,
        target: str,
        new_value: Column,
        *,
        columns: Sequence[str] | None = None,
        carried: Sequence[str] = (),
        key: str = "id",
        start_id: int | None = 0,
        end_id: int | None = None,
        scan_if: Column | bool = True,
        select_if: Column | bool = True,
        source: Column | str | None = None,
        first_duplicate: Column | None = None,
        in_ranges: bool = False,
    ) -> "Revision":
        """Build a revision that sets ``target`` to ``new_value`` in the selected rows.

        A row is scanned if it is in the id range and matches ``scan_if``, and selected if it also
        matches ``select_if``. ``columns`` lists the output columns when ``rows`` also has helper
        columns, and ``carried`` lists the helper columns to store in the audit struct. ``source``
        labels the rule applied, and ``first_duplicate`` flags one row per duplicate key.
        ``in_ranges`` tells the sink that the rows are already range-partitioned and sorted by key.
        """
        is_scanned = in_id_range(key, start_id, end_id) & scan_if
        is_selected = is_scanned & select_if
        tracking_cols = {
            "_scanned": is_scanned,
            "_selected": is_selected,
            "_source": F.lit(source).cast("string"),
            "_after": F.when(is_selected, new_value),
            "_error": F.lit(None).cast("string"),
        }
        if first_duplicate is not None:
            tracking_cols["_first_duplicate"] = first_duplicate
        layout = RowLayout.AS_READ if has_single_source(rows) else RowLayout.SCATTERED
        output_cols = columns or rows.columns
        layout = RowLayout.IN_RANGES if in_ranges else layout
        return cls(
            job,
            rows.withColumns(tracking_cols),
            output_cols,
            carried,
            key,
            target,
            start_id,
            layout,
        )

    def rejecting(self, rules: Rules) -> "Revision":
        """Reject selected rows whose new value fails a validation rule, without failing the job."""
        if not rules:
            return self
        error = F.coalesce("_error", first_failed_rule(F.col("_after"), rules))
        return replace(self, rows=self.rows.withColumn("_error", error), has_rules=True)

    def limited(self, limit: int | None) -> "Revision":
        """Stop after the first ``limit`` accepted rows by key, so a later run can resume from there.

        Triggers one Spark job to find the cutoff id.
        """
        if limit is None:
            return self
        is_within_limit = within_limit(self.changes(), self.key, limit)
        limited_flags = {
            name: F.col(name) & is_within_limit for name in ("_scanned", "_selected")
        }
        return replace(self, rows=self.rows.withColumns(limited_flags))

    def changes(self, *extra_cols: ColumnOrName) -> DataFrame:
        """Return the change set: key, ``source``, ``before`` and ``after`` of each accepted row."""
        return self.rows.filter(_is_accepted()).select(
            self.key,
            F.col("_source").alias("source"),
            F.col(self.target).alias("before"),
            F.col("_after").alias("after"),
            *extra_cols,
        )

    def rejects(self) -> DataFrame:
        """Return the rejected rows unchanged, with the name of the failed rule in ``error``."""
        return self.applied().rejects()

    def table(self) -> DataFrame:
        """Return the full table with accepted updates applied, including updates to null."""
        return self.applied().rows.drop(NOTES_COL)

    def applied(self) -> RevisedTable:
        """Return :meth:`table` plus the audit column, in the form that is written to storage."""
        old_value = F.col(self.target)
        notes = F.struct(
            _is_accepted().alias("accepted"),
            F.col("_error").alias("error"),
            F.when(F.col("_selected"), F.col("_source")).alias("source"),
            F.when(F.col("_selected"), old_value).alias("before"),
            *self.carried,
        )
        updates = {
            self.target: F.when(_is_accepted(), F.col("_after")).otherwise(old_value),
            NOTES_COL: F.when(F.col("_scanned"), notes),
        }
        rows = self.rows.withColumns(updates).select(*self.columns, NOTES_COL)
        return RevisedTable(rows, self.key, self.target)

    def totals(self) -> DataFrame:
        """Return the :class:`Totals` fields as a single-row DataFrame."""
        return self.rows.agg(*self._named_measures())

    def observed(self, observation: Observation) -> "Revision":
        """Collect the run metrics in ``observation`` while the table is being written."""
        return replace(
            self, rows=self.rows.observe(observation, *self._named_measures())
        )

    def tally(self) -> Column:
        """Return a struct of per-row flags from which the run metrics are aggregated."""
        tracks_duplicates = "_first_duplicate" in self.rows.columns
        return F.struct(
            F.col("_scanned").alias("scanned"),
            _is_accepted().alias("updated"),
            _is_rejected().alias("failed"),
            (F.col("_first_duplicate") if tracks_duplicates else F.lit(False)).alias(
                "duplicate"
            ),
        )

    def measures(self, flags: Column) -> dict[str, Column]:
        """Return the :class:`Totals` fields as aggregates of the ``flags`` from :meth:`tally`."""
        last_id = F.max(F.when(flags["scanned"], F.col(self.key)))
        tracks_duplicates = "_first_duplicate" in self.rows.columns
        duplicate_keys = (
            F.count_if(flags["duplicate"]) if tracks_duplicates else F.lit(None)
        )
        return {
            **{
                name: F.count_if(flags[name])
                for name in ("scanned", "updated", "failed")
            },
            "last_id": F.coalesce(last_id, F.lit(self.start_id)).cast("long"),
            "duplicate_keys": duplicate_keys.cast("long"),
        }

    def _named_measures(self) -> list[Column]:
        return [agg.alias(name) for name, agg in self.measures(self.tally()).items()]


def _is_accepted() -> Column:
    return F.col("_selected") & F.isnull("_error")


def _is_rejected() -> Column:
    return F.col("_selected") & F.isnotnull("_error")
