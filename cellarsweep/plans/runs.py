"""Run the search key and tag jobs against a stored catalog, with optional dry runs."""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import differs
from cellarsweep.operators.changes import Rules, preview_changes, split_rejects
from cellarsweep.operators.key_ranges import KeyRanges, join_by_key
from cellarsweep.operators.reshape import repartition_for_fan_out, aggregate_by_label
from cellarsweep.operators.revision import Revision, Totals
from cellarsweep.plans import wine
from cellarsweep.plans.food_tags import backfill_tags
from cellarsweep.plans.search_keys import (
    backfill_search_keys,
    rebuild_search_keys,
    repair_duplicate_keys,
)
from cellarsweep.sources.catalogs import (
    Catalog,
    DatabaseCatalog,
    Run,
    Scan,
    iter_saved_runs,
)
from cellarsweep.workspace import temporary_tables

log = logging.getLogger(__name__)

MODES = ("test", "run")


class Job(NamedTuple):
    """A job's ``revise`` function, its ``scan`` spec, and whether it selects every scanned row."""

    revise: Callable[..., Revision]
    scan: Scan
    selects_all: bool = True

    @property
    def name(self) -> str:
        return self.revise.__name__


KEY_REBUILD = Job(
    rebuild_search_keys, Scan("text_search", wine.NAME_COLUMNS, ["ws_name"])
)
KEY_REPAIR = Job(
    repair_duplicate_keys,
    Scan("text_search", wine.NAME_COLUMNS, wine.GROUP_KEY),
    selects_all=False,
)
KEY_BACKFILL = Job(
    backfill_search_keys, Scan("text_search", wine.NAME_COLUMNS, only_pending=True)
)
TAG_BACKFILL = Job(backfill_tags, Scan("pairing", wine.TAG_COLUMNS, only_pending=True))
JOBS = (KEY_REBUILD, KEY_REPAIR, KEY_BACKFILL, TAG_BACKFILL)


class Outcome(NamedTuple):
    """A run's change set and metrics. ``totals`` is None for a dry run."""

    changes: DataFrame
    totals: Totals | None


def run_job(
    catalog: Catalog,
    job: Job,
    mode: str | None,
    limit: int | None = None,
    rules: Rules | None = None,
    start_id: int | None = 0,
    end_id: int | None = None,
    **options: Any,
) -> Outcome:
    """Run ``job`` with ``options``. Mode ``run`` saves the changes; mode ``test`` is a dry run.

    ``limit`` keeps the accepted rows with the lowest ids. It defaults to 1 in ``test`` mode and to
    no limit in ``run`` mode. Rows whose new value violates the target column's constraints are
    rejected after the limit is applied.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, but is {mode!r}")
    if mode == "test" and limit is None:
        limit = 1
    if start_id is not None and end_id is not None:
        end_id = max(start_id, end_id)
    scan = job.scan._replace(start_id=start_id, end_id=end_id)
    if limit and limit > 0 and job.selects_all and not rules:
        # Every scanned row counts towards the limit, so push it down as a narrower id range.
        last_id, limit = catalog.nth_id(limit, scan), None
        scan = scan if last_id is None else scan._replace(end_id=last_id)

    def build_revision(df: DataFrame) -> Revision:
        revision = job.revise(df, start_id=start_id, end_id=scan.end_id, **options)
        return revision.rejecting(rules or {})

    if mode == "test":
        # Jobs that compare rows scan the catalog twice, so they need a consistent snapshot.
        source_df = catalog.checkout(scan).rows if scan.compared else catalog.read(scan)
        preview_df = preview_changes(build_revision(source_df).changes(), limit)
        return Outcome(split_rejects(preview_df, catalog.rules(scan.target))[0], None)
    start_time = time.monotonic()
    with temporary_tables():
        checkout = catalog.checkout(scan)
        if scan.compared:
            options["ranges"] = checkout.ranges
        run = checkout.save(build_revision(checkout.rows).limited(limit))
    log.info(
        "saved %s in %.1f s: %s", job.name, time.monotonic() - start_time, run.totals
    )
    return Outcome(run.changes, run.totals)


def run_key_job(
    catalog: Catalog,
    mode: str | None = None,
    *,
    all_rows: bool = False,
    min_count: int | None = None,
    max_count: int | None = None,
    **options: Any,
) -> Outcome:
    """Run the key rebuild if ``all_rows`` is set, otherwise the duplicate repair.

    ``min_count`` and ``max_count`` apply only to the repair. Other ``options`` are passed to
    :func:`run_job`.
    """
    if all_rows:
        return run_job(
            catalog, KEY_REBUILD, mode, small_range=mode == "test", **options
        )
    return run_job(
        catalog, KEY_REPAIR, mode, min_count=min_count, max_count=max_count, **options
    )


def _get_latest_run(catalog: Catalog, job: str) -> Run:
    run = next(iter_saved_runs(catalog, job), None)
    if run is None:
        raise LookupError(f"no run of {job} is saved in {catalog.store.root.uri}")
    return run


def resume_last_run(catalog: DatabaseCatalog, job: str) -> Outcome:
    """Resume a failed run of ``job`` from its saved change set, committing batch by batch.

    Nothing is recomputed, and batches that were already committed are skipped. This is a no-op if
    the run completed.
    """
    run = _get_latest_run(catalog, job)
    if not run.is_applied:
        replace(catalog, commit_each_batch=True).apply(run)
    return Outcome(run.changes, run.totals)


def roll_back_last_run(catalog: Catalog, job: str) -> Outcome:
    """Restore the values overwritten by the latest run of ``job``, unless modified since.

    The ``_status`` column is ``restored`` or ``kept`` for each row the run changed. Rollback is
    idempotent, and is a no-op for a run that was never applied to its database.
    """
    run = _get_latest_run(catalog, job)
    changes_df = run.changes.filter(differs("before", "after"))
    changes_df = changes_df.select("id", F.struct("before", "after").alias("_made"))
    is_unchanged_since_run = ~differs(run.target, "_made.after")
    with temporary_tables():
        checkout = catalog.checkout(Scan(run.target))
        joined_df = join_by_key(
            checkout.rows, changes_df, "id", "left", checkout.ranges
        )
        revision = Revision.of(
            f"undo_{job}",
            joined_df.withColumn(
                "_status", F.when(is_unchanged_since_run, "restored").otherwise("kept")
            ),
            run.target,
            F.col("_made.before"),
            columns=checkout.rows.columns,
            carried=["_status"],
            start_id=None,
            scan_if=F.isnotnull("_made"),
            select_if=is_unchanged_since_run,
            in_ranges=checkout.ranges is not None,
        )
        rollback_run = checkout.save(revision)
    return Outcome(rollback_run.changes, rollback_run.totals)


def backfill_catalog(catalog: DataFrame) -> DataFrame:
    """Backfill missing search keys and tag lists. Also supports streaming DataFrames."""
    return backfill_tags(backfill_search_keys(catalog).table()).table()


def cleaned(catalog: DataFrame, ranges: KeyRanges | None = None) -> DataFrame:
    """Apply the key backfill, duplicate repair and tag backfill in a single query plan."""
    keyed_df = backfill_search_keys(catalog).table()
    return backfill_tags(repair_duplicate_keys(keyed_df, ranges=ranges).table()).table()


def run_summary(catalog: DataFrame, rules: Rules) -> DataFrame:
    """Return the metrics each of the four jobs would produce on this catalog, one row per ``job``.

    Two column-pruned scans count the duplicates, and a third aggregates the metrics for all jobs.
    """
    # Both joins need this shuffle. Doing it up front also parallelizes the jobs' text processing.
    df = repartition_for_fan_out(catalog, "id")
    metrics_by_job = {}
    for job in JOBS:
        options = {"among": catalog} if job.scan.compared else {}
        revision = job.revise(df, **options).rejecting(rules)
        metrics_col = f"_{job.name}"
        df = revision.rows.select(*df.columns, revision.tally().alias(metrics_col))
        metrics_by_job[job.name] = revision.measures(F.col(metrics_col))
    return aggregate_by_label(df, "job", metrics_by_job)
