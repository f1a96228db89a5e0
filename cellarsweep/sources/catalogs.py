"""Read and write access to the catalog, backed by files or a database.

A job works on a checkout, which tracks the version it was read from. Saves use optimistic
concurrency control: they fail if another run has published since, which prevents lost updates.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarsweep.functions.columns import differs
from cellarsweep.operators.changes import (
    Rules,
    apply_patch,
    apply_updates,
    changes_to_patch,
)
from cellarsweep.operators.key_ranges import KeyRanges, RowLayout
from cellarsweep.operators.revision import NOTES_COL, RevisedTable, Revision, Totals
from cellarsweep.operators.selection import (
    filter_id_range,
    filter_pending,
    nth_smallest_key,
)
from cellarsweep.sources.batch_log import BatchLog
from cellarsweep.sources.catalog_files import (
    KEY,
    FileSet,
    read_manifest,
    collect_file_stats,
    write_manifest,
)
from cellarsweep.sources.jdbc import JdbcTable
from cellarsweep.sources.store import StaleVersionError, TableStore, Version
from cellarsweep.workspace import materialize

# A patch rewrites whole files, so cap the file size regardless of how large an id range is.
ROWS_PER_FILE = 1_000_000

_RUN_FILE = "totals.json"
_APPLIED_MARK = "_APPLIED"


class Scan(NamedTuple):
    """The catalog rows and columns that a job needs in order to update ``target``.

    The job reads ``inputs`` from the rows in its id range, restricted to rows with a null target if
    ``only_pending`` is set. From all other rows it needs only the ``compared`` columns, if any.
    """

    target: str
    inputs: Sequence[str] = ()
    compared: Sequence[str] = ()
    only_pending: bool = False
    start_id: int | None = None
    end_id: int | None = None

    @property
    def pending(self) -> str | None:
        return self.target if self.only_pending else None


class Run(NamedTuple):
    """A saved run. Its ``changes`` are read from the store and include the overwritten values."""

    version: Version
    target: str
    totals: Totals
    changes: DataFrame

    @property
    def is_applied(self) -> bool:
        """False if the run failed while updating a database, before or after the commit."""
        return self.version.has("catalog") or self.version.has(_APPLIED_MARK)


@dataclass(frozen=True)
class FileCheckout:
    """A snapshot of the full catalog, from which the next version can be published.

    The catalog is published clustered by id, so the id ranges of its files do not overlap. An
    unclustered catalog stays unclustered only if the job never shuffles.
    """

    rows: DataFrame
    store: TableStore
    next_number: int
    listed: FileSet | None = None

    @cached_property
    def ranges(self) -> KeyRanges:
        """Balanced id ranges. A job that partitions by these avoids another shuffle on write."""
        return KeyRanges.of(self.rows, KEY)

    def save(
        self, revision: Revision, **builders: Callable[[RevisedTable], DataFrame]
    ) -> Run:
        """Publish the revised catalog with its decisions and metrics, all computed in one pass.

        Rejects (if the revision has rules) and the extra tables from ``builders`` are derived from
        the written data.
        """
        # Observe after any shuffle so that the metrics come from the write tasks.
        observation = Observation()
        clustered_df = self._placed(revision.rows, revision.placement)
        revised = replace(revision, rows=clustered_df).observed(observation).applied()
        with self.store.draft(self.next_number) as version:
            stored = replace(
                revised, rows=self._write(version, revised.rows, revision.placement)
            )
            metrics = _record_run(version, revision, stored, observation)
            for name, build_table in builders.items():
                version.write(name, build_table(stored))
        return Run(version, revision.target, metrics, stored.changes())

    def replace(
        self,
        rows: DataFrame,
        note_cols: Sequence[str] = (),
        placement: RowLayout = RowLayout.SCATTERED,
        **extra_tables: DataFrame,
    ) -> None:
        """Publish ``rows`` as the full catalog, dropping extra columns other than ``note_cols``."""
        notes_struct = [F.struct(*note_cols).alias(NOTES_COL)] if note_cols else []
        clustered_df = self._placed(
            rows.select(*self.rows.columns, *notes_struct), placement
        )
        with self.store.draft(self.next_number) as version:
            self._write(version, clustered_df, placement)
            for name, df in extra_tables.items():
                version.write(name, df)

    def _placed(self, rows: DataFrame, placement: RowLayout) -> DataFrame:
        return self.ranges.arrange(rows) if placement is RowLayout.SCATTERED else rows

    def _write(
        self, version: Version, rows: DataFrame, placement: RowLayout
    ) -> DataFrame:
        """Write the full catalog, with a manifest if it is clustered, and read it back."""
        if placement is not RowLayout.AS_READ:
            version.write("catalog", rows, ROWS_PER_FILE)
        elif self.listed and self.listed.files and self.listed.is_clustered:
            # A task may read several files with non-adjacent id ranges, and must not merge them.
            with_range_df = rows.withColumn("id_range", self.listed.ranges().number())
            sorted_df = with_range_df.sortWithinPartitions("id_range", KEY)
            version.write("catalog", sorted_df, ROWS_PER_FILE, "id_range")
        else:
            version.write("catalog", rows)
            return version.read("catalog", rows.schema)
        stored_df = version.read("catalog", rows.schema)
        write_manifest(version, collect_file_stats(stored_df))
        return stored_df


@dataclass(frozen=True)
class FileCatalog:
    """A catalog in a versioned table store. Reads fall back to ``initial`` until the first save."""

    initial: DataFrame
    store: TableStore

    @cached_property
    def schema(self) -> StructType:
        return self.initial.drop(NOTES_COL).schema

    def read(self, scan: Scan | None = None) -> DataFrame:
        """Read the full catalog, or only the id range of a ``scan`` without compared columns."""
        if scan is None or scan.compared:
            return self.checkout().rows
        return self.read_range(scan.start_id, scan.end_id)

    def read_range(self, start_id: int | None, end_id: int | None) -> DataFrame:
        """Read rows with ``start_id < id <= end_id``, using the manifest, if any, to skip files."""
        file_set = self._listed(self.store.current())
        df = file_set.meeting(start_id, end_id).read() if file_set else self.read()
        return filter_id_range(df, KEY, start_id, end_id)

    def read_with_notes(self) -> DataFrame:
        """Read the catalog a job has just published, with its row notes as trailing columns."""
        return self.store.read("catalog").select("*", f"{NOTES_COL}.*").drop(NOTES_COL)

    def files(self, number: int | None = None) -> FileSet:
        """Return the files of a version (default: current), scanning them if it has no manifest."""
        version = (
            self.store.require_current()
            if number is None
            else self.store.version(number)
        )
        if (files := read_manifest(version)) is None:
            files = collect_file_stats(version.read("catalog", self.schema))
        return FileSet(self.store, self.schema, files)

    def checkout(self, scan: Scan | None = None) -> FileCheckout:
        """Check out all rows regardless of ``scan``, since a job publishes the full catalog."""
        version = self.store.current()
        if version is None:
            return FileCheckout(self.initial.drop(NOTES_COL), self.store, 0)
        file_set = self._listed(version)
        df = file_set.read() if file_set else version.read("catalog", self.schema)
        return FileCheckout(df, self.store, version.number + 1, file_set)

    def nth_id(self, n: int, scan: Scan) -> int | None:
        """Return the ``n``-th smallest id that ``scan`` selects, or None if there are too few."""
        id_range = (scan.start_id, scan.end_id)
        file_set = self._listed(self.store.current())
        if file_set and not scan.pending:
            df = filter_id_range(
                file_set.with_lowest(n, scan.start_id).read(), KEY, *id_range
            )
        else:
            df = self.read_range(*id_range)
        return nth_smallest_key(
            filter_pending(df, scan.pending) if scan.pending else df, KEY, n
        )

    def rules(self, target: str) -> Rules:
        """Return no validation rules, since files have no column constraints."""
        return {}

    def update(self, changes: DataFrame, key: str, target: str) -> None:
        """Publish the catalog with a validated change set applied; see ``write_updates``.

        Updates by id use :meth:`patch`. Any other unique ``key`` could match rows in any file, so
        it requires a full rewrite.
        """
        if key == KEY:
            self.patch(changes_to_patch(changes, key, target))
        else:
            checkout = self.checkout()
            checkout.replace(apply_updates(checkout.rows, changes, key, target))

    def patch(self, patch_df: DataFrame) -> None:
        """Publish a version that rewrites only the files containing the ids in ``patch_df``.

        See ``apply_patch``. ``patch_df`` is read three times, so it should be materialized. Unknown
        ids are ignored. If the store is still empty, the full catalog is written.
        """
        version = self.store.current()
        if version is None:
            checkout = FileCheckout(self.initial.drop(NOTES_COL), self.store, 0)
            patched_df = apply_patch(checkout.rows, patch_df, KEY, checkout.ranges)
            checkout.replace(patched_df, placement=RowLayout.IN_RANGES)
            return
        current = self.files(version.number)
        affected = current.holding(patch_df)
        rewritten = []
        with self.store.draft(version.number + 1) as draft:
            if affected.files:
                draft.write(
                    "patch",
                    apply_patch(affected.read(), patch_df, KEY, affected.ranges()),
                )
                rewritten = collect_file_stats(draft.read("patch", self.schema))
            write_manifest(draft, [*current.without(affected).files, *rewritten])

    def _listed(self, version: Version | None) -> FileSet | None:
        files = version and read_manifest(version)
        return None if files is None else FileSet(self.store, self.schema, files)


@dataclass(frozen=True)
class DatabaseCheckout:
    """A snapshot of the data a job needs from a database table, used to save its next update."""

    rows: DataFrame
    catalog: "DatabaseCatalog"
    next_number: int
    # The database manages its own row order, so no range partitioning is needed.
    ranges: KeyRanges | None = None

    def save(self, revision: Revision) -> Run:
        """Publish the change set and the rejects, apply the changes, and mark them as applied.

        This order persists the old values before they are overwritten, even if a later step fails.
        """
        observation = Observation()
        revision = revision.rejecting(self.catalog.rules(revision.target))
        revised = revision.observed(observation).applied()
        is_selected = F.col(f"{NOTES_COL}.accepted") | F.isnotnull(f"{NOTES_COL}.error")
        stored = replace(revised, rows=materialize(revised.rows.filter(is_selected)))
        with self.catalog.store.draft(self.next_number) as version:
            version.write("changes", stored.changes())
            metrics = _record_run(version, revision, stored, observation)
        changes = version.read("changes", stored.changes().schema)
        run = Run(version, revision.target, metrics, changes)
        self.catalog.apply(run)
        return run


@dataclass(frozen=True)
class DatabaseCatalog:
    """A catalog updated in place in a database. Each run is recorded in ``store``.

    A run is a single transaction unless ``commit_each_batch`` is set. Committing per batch holds
    locks only briefly and preserves progress if the run fails.
    """

    table: JdbcTable
    store: TableStore
    commit_each_batch: bool = False

    def read(self, scan: Scan | None = None) -> DataFrame:
        """Read the full table, or only the rows and columns of ``scan``, padded with nulls."""
        if scan is None:
            return self.table.read()
        key = self.table.key
        id_range = (scan.start_id, scan.end_id)
        inputs = dict.fromkeys([*scan.inputs, *scan.compared])
        target = F.lit(None).cast("string") if scan.only_pending else F.col(scan.target)
        df = self.table.read(id_range, scan.pending).select(
            key, *inputs, target.alias(scan.target)
        )
        for outside_range in [(None, scan.start_id), (scan.end_id, None)]:
            if scan.compared and outside_range != (None, None):
                outside_df = self.table.read(outside_range).select(key, *scan.compared)
                df = df.unionByName(outside_df, allowMissingColumns=True)
        return df

    def checkout(self, scan: Scan | None = None) -> DatabaseCheckout:
        """Materialize a snapshot in the shared folder, so that repeated scans see the same rows."""
        next_number = self.store.next_number()
        return DatabaseCheckout(materialize(self.read(scan)), self, next_number)

    def nth_id(self, n: int, scan: Scan) -> int | None:
        return self.table.nth_id(n, (scan.start_id, scan.end_id), scan.pending)

    def update(self, changes: DataFrame, key: str, target: str) -> None:
        self.table.update(changes, key, target)

    def rules(self, target: str) -> Rules:
        return self.table.rules(target)

    def batch_log(self, run: Run) -> BatchLog:
        return BatchLog(self.table, run.version.name)

    def apply(self, run: Run) -> None:
        """Apply the latest published run to the database, skipping already committed batches."""
        if self.store.current() != run.version:
            raise StaleVersionError(
                "a later run has been published, and would be overwritten"
            )
        if self.commit_each_batch:
            rejects = (
                run.version.read("rejects") if run.version.has("rejects") else None
            )
            self.batch_log(run).commit(run.changes, rejects, run.target)
        else:
            self.update(
                run.changes.filter(differs("before", "after")),
                self.table.key,
                run.target,
            )
        (run.version.folder / _APPLIED_MARK).create()


Catalog = FileCatalog | DatabaseCatalog


def iter_saved_runs(catalog: Catalog, job: str) -> Iterator[Run]:
    """Yield the saved runs of a job, newest first."""
    for version in catalog.store.history():
        if not version.has(_RUN_FILE):
            continue
        metadata = json.loads((version.folder / _RUN_FILE).read_text())
        if metadata.pop("job") != job:
            continue
        key = metadata.pop("key")
        target = metadata.pop("target")
        if version.has("changes"):
            changes = version.read("changes")
        else:
            changes = RevisedTable(version.read("catalog"), key, target).changes()
        yield Run(version, target, Totals(**metadata), changes)


def get_last_totals(catalog: Catalog, job: str) -> Totals:
    """Return the metrics of a job's last completed run. A stopped job resumes after ``last_id``."""
    for run in iter_saved_runs(catalog, job):
        if run.is_applied:
            return run.totals
    raise LookupError(f"no run of {job} has finished in {catalog.store.root.uri}")


def _record_run(
    version: Version, revision: Revision, stored: RevisedTable, observation: Observation
) -> Totals:
    metrics = Totals(**observation.get)
    metadata = {"job": revision.job, "key": revision.key, "target": revision.target}
    (version.folder / _RUN_FILE).create(json.dumps(metadata | metrics._asdict()))
    if revision.has_rules:
        version.write("rejects", stored.rejects())
    return metrics
