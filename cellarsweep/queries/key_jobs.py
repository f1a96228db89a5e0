"""Jobs that compute search keys and write them to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.functions.columns import differs
from cellarsweep.functions.text import fold
from cellarsweep.operators.changes import exceeds_max_length
from cellarsweep.operators.key_ranges import RowLayout
from cellarsweep.operators.reshape import union_all
from cellarsweep.plans import edits, runs, search_keys, wine
from cellarsweep.plans.workload import get_midpoint_id
from cellarsweep.queries.outputs import create_store, open_catalog
from cellarsweep.sources.catalogs import (
    DatabaseCatalog,
    get_last_totals,
    iter_saved_runs,
)
from cellarsweep.sources.csv_export import export_csv, read_csv_export
from cellarsweep.sources.embedded_database import embedded_database, load_table
from cellarsweep.sources.tables import Tables
from cellarsweep.workspace import materialize, new_folder

FITS_COLUMN = {"too_long": exceeds_max_length(255)}
USABLE_KEY = {"no_key": F.isnull, **FITS_COLUMN}

# Staged rollout: two dry runs, then groups of two, then a subset of larger groups, then all rows.
ROLLOUT = (
    {"mode": "test"},
    {"mode": "test", "all_rows": True, "limit": 10},
    {"mode": "run", "max_count": 2},
    {"mode": "run", "min_count": 3, "limit": 1000},
    {"mode": "run", "all_rows": True, "min_count": 3},
)


def rebuild_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every product's key, avoiding duplicate preferred names, and return the changes."""
    catalog = open_catalog(spark, data_dir, "rebuilt-keys")
    return runs.run_key_job(catalog, "run", all_rows=True).changes


def rebuild_search_keys_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild keys, treating names that differ only in case or whitespace as duplicates."""
    catalog = open_catalog(spark, data_dir, "rebuilt-keys")
    return runs.run_job(catalog, runs.KEY_REBUILD, "run", compare_as=fold).changes


def preview_key_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the rebuild on the first ten products and return each change with its source."""
    catalog = open_catalog(spark, data_dir, "rebuilt-keys")
    return runs.run_key_job(catalog, "test", all_rows=True, limit=10).changes


def repair_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write composed names as the keys of all rows in duplicate groups and return the changes."""
    return runs.run_key_job(
        open_catalog(spark, data_dir, "repaired-keys"), "run"
    ).changes


def repair_duplicate_keys_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair only duplicate groups of 3 to 100 rows, skipping pairs and catch-all listings."""
    catalog = open_catalog(spark, data_dir, "repaired-keys")
    changes = runs.run_key_job(catalog, "run", min_count=3, max_count=100).changes
    return changes.select("id", "group_size", "before", "after")


def backfill_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing search keys and return the new values."""
    catalog = open_catalog(spark, data_dir, "backfilled-keys")
    changes = runs.run_job(catalog, runs.KEY_BACKFILL, "run").changes
    return changes.select("id", "after")


def backfill_search_keys_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keys within the workers' id ranges, and record each worker's totals."""
    checkout = open_catalog(spark, data_dir, "backfilled-keys").checkout()
    worker_ranges = Tables(spark, data_dir).worker_ranges()
    run = checkout.save(
        search_keys.backfill_search_keys_by_range(checkout.rows, worker_ranges),
        worker_totals=lambda saved_df: search_keys.worker_totals(
            saved_df, worker_ranges
        ),
    )
    return run.changes.select("id", "worker_name", "after")


def rebuild_keys_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild keys, rejecting rows whose new key would be null or too long."""
    catalog = open_catalog(spark, data_dir, "rebuilt-keys")
    runs.run_key_job(catalog, "run", all_rows=True, rules=USABLE_KEY)
    return wine.products(catalog.read_with_notes()).select("id", "error", "text_search")


def resume_key_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild keys in two runs, resuming the second from the last id saved by the first."""
    catalog = open_catalog(spark, data_dir, "rebuilt-keys")
    runs.run_key_job(
        catalog, "run", all_rows=True, end_id=get_midpoint_id(catalog.read())
    )
    last_processed_id = get_last_totals(catalog, "rebuild_search_keys").last_id
    runs.run_key_job(catalog, "run", all_rows=True, start_id=last_processed_id)
    written_ids_df = union_all(
        run.changes.select("id", F.lit(run.version.number + 1).alias("run_no"))
        for run in iter_saved_runs(catalog, "rebuild_search_keys")
    )
    return written_ids_df.join(catalog.read().select("id", "text_search"), "id")


def undo_key_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild keys, apply manual edits, then roll back the rebuild while preserving the edits."""
    catalog = open_catalog(spark, data_dir, "undone-keys")
    runs.run_key_job(catalog, "run", all_rows=True)
    rebuilt = catalog.checkout()
    edited = edits.apply_latest_edits(
        rebuilt.rows, Tables(spark, data_dir).edits(), rebuilt.ranges
    )
    rebuilt.replace(edited.catalog, placement=RowLayout.IN_RANGES)
    runs.roll_back_last_run(catalog, "rebuild_search_keys")
    status = F.coalesce("_status", F.lit("untouched")).alias("status")
    return catalog.read_with_notes().select("id", status, "text_search", "pairing")


def key_job_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each rollout step on the original catalog and count the selected and changed rows."""

    def run_rollout_step(call_no: int, options: dict) -> DataFrame:
        changes, totals = runs.run_key_job(
            open_catalog(spark, data_dir, "rollout"), **options
        )
        was_written = F.lit(totals is not None)
        return changes.agg(
            F.lit(call_no).alias("call_no"),
            F.count("*").alias("selected"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_if(was_written & differs("before", "after")).alias("changed"),
        )

    return union_all(run_rollout_step(*step) for step in enumerate(ROLLOUT, start=1))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keys, repair duplicates and backfill tags in one commit, then return the catalog."""
    catalog = open_catalog(spark, data_dir, "clean-catalog")
    checkout = catalog.checkout()
    checkout.replace(
        runs.cleaned(checkout.rows, checkout.ranges), placement=RowLayout.IN_RANGES
    )
    return catalog.read()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the four jobs, counting values over 255 characters as rejected."""
    return runs.run_summary(Tables(spark, data_dir).catalog(), FITS_COLUMN)


def export_change_set_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rebuild's change set as CSV for bulk loading, then read the files back."""
    changes = search_keys.rebuild_search_keys(
        Tables(spark, data_dir).catalog()
    ).changes()
    return read_csv_export(
        export_csv(changes, new_folder(spark, "change-set")), changes.schema
    )


def update_catalog_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key rebuild and tag backfill in place on a catalog copy in an embedded database."""
    with embedded_database(spark) as database:
        table = load_table(database, "wine", Tables(spark, data_dir).catalog())
        catalog = DatabaseCatalog(table, create_store(spark, "database-runs"))
        for job in (runs.KEY_REBUILD, runs.TAG_BACKFILL):
            runs.run_job(catalog, job, "run")
        return materialize(
            table.read().select("id", "ws_name", "text_search", "pairing")
        )


def backfill_pending_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both backfills on an embedded database and return each fetched row's stored value."""
    with embedded_database(spark) as database:
        table = load_table(database, "wine", Tables(spark, data_dir).catalog())
        catalog = DatabaseCatalog(table, create_store(spark, "database-runs"))

        def run_backfill(job: runs.Job) -> DataFrame:
            fetched_df = runs.run_job(catalog, job, "run").changes.select("id")
            stored_df = table.read().select(
                "id", F.col(job.scan.target).alias("stored")
            )
            return fetched_df.join(stored_df, "id").select(
                F.lit(job.name).alias("job"), "id", "stored"
            )

        return materialize(
            union_all(map(run_backfill, (runs.KEY_BACKFILL, runs.TAG_BACKFILL)))
        )
