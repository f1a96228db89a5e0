"""Jobs that ingest external updates: the change log, manual edits and import files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.operators.changes import write_updates
from cellarsweep.operators.key_ranges import RowLayout
from cellarsweep.plans import edits, feed, imports, runs, wine
from cellarsweep.plans.versions import diff_active_products
from cellarsweep.queries.outputs import create_store, open_catalog
from cellarsweep.sources.catalogs import FileCatalog
from cellarsweep.sources.tables import Tables
from cellarsweep.workspace import materialize


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the catalog and return the saved rows with their merge action."""
    catalog = open_catalog(spark, data_dir, "merged-feed")
    checkout = catalog.checkout()
    merged_df = feed.merge_feed(
        checkout.rows, Tables(spark, data_dir).feed(), checkout.ranges
    )
    checkout.replace(merged_df, ["action"], RowLayout.IN_RANGES)
    return catalog.read_with_notes()


def _build_refreshed_catalog(spark: SparkSession, data_dir: str) -> FileCatalog:
    catalog = open_catalog(spark, data_dir, "refreshed-catalog")
    checkout = catalog.checkout()
    merged_df = feed.merge_feed(checkout.rows, Tables(spark, data_dir).feed())
    checkout.replace(
        runs.cleaned(merged_df, checkout.ranges), placement=RowLayout.IN_RANGES
    )
    return catalog


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log, clean the result, publish it as a single version and return it."""
    return _build_refreshed_catalog(spark, data_dir).read()


def diff_catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog, then publish and return the resulting diff of active products."""
    diff_df = diff_active_products(_build_refreshed_catalog(spark, data_dir), old=None)
    version = create_store(spark, "catalog-difference").publish(difference=diff_df)
    published_df = version.read("difference", diff_df.schema)
    return published_df.select("id", "action", "changed_columns", *wine.TEXT_COLUMNS)


def incremental_key_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a change set limited to the search keys affected by the change log."""
    tables = Tables(spark, data_dir)
    changes = feed.incremental_key_rebuild(tables.catalog(), tables.feed())
    return (
        create_store(spark, "change-set")
        .publish(changes=changes)
        .read("changes", changes.schema)
    )


def search_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals (SCD Type 2) of each product's search keys in the change log."""
    return feed.search_key_history(Tables(spark, data_dir).feed())


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalog with the latest manual edit of each value, quarantining invalid edits."""
    catalog = open_catalog(spark, data_dir, "edited-catalog")
    checkout = catalog.checkout()
    result = edits.apply_latest_edits(
        checkout.rows, Tables(spark, data_dir).edits(), checkout.ranges
    )
    rejected = result.set_aside()
    checkout.replace(
        result.catalog, ["edited_columns"], RowLayout.IN_RANGES, set_aside=rejected
    )
    return catalog.read_with_notes().select(
        "id", *edits.EDITABLE_COLUMNS, "edited_columns"
    )


def apply_updates_if_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual edits whose old value matches the current value; return each edit's status."""
    checkout = open_catalog(spark, data_dir, "edited-catalog").checkout()
    result = edits.apply_edits_if_current(
        checkout.rows, Tables(spark, data_dir).edits()
    )
    checkout.replace(result.catalog, set_aside=result.set_aside())
    return result.edits.select("edit_id", "status", "value_after")


def patch_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition the catalog by id, patch it twice, and return each row's file per version.

    The first patch applies ten search keys from a dry-run rebuild, and the second all manual edits.
    """
    catalog = open_catalog(spark, data_dir, "patched-catalog")
    catalog.checkout().replace(catalog.initial)
    preview_df = runs.run_key_job(catalog, "test", all_rows=True, limit=10).changes
    write_updates(preview_df, catalog, "id", "text_search")
    catalog.patch(
        materialize(edits.build_latest_edits_patch(Tables(spark, data_dir).edits()))
    )

    path_cols = [f"file_{number}" for number in range(3)]
    *previous_dfs, df = (
        catalog.files(number).read(name) for number, name in enumerate(path_cols)
    )
    for version_df, name in zip(previous_dfs, path_cols):
        df = df.join(version_df.select("id", name), "id")
    return df.select("id", *edits.EDITABLE_COLUMNS, *path_cols)


def import_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid import lines with search key and tags, quarantine the rest, and return both."""
    raw_lines_df = Tables(spark, data_dir).import_lines()
    version = imports.import_lines(raw_lines_df, create_store(spark, "import"))
    accepted_df = version.read("accepted").withColumn("status", F.lit("ok"))
    lines_df = accepted_df.unionByName(
        version.read("quarantine"), allowMissingColumns=True
    )
    return lines_df.select("line_id", "status", "text_search", "pairing")


def match_imports_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match import lines to existing catalog products so that loading adds no duplicates."""
    tables = Tables(spark, data_dir)
    return imports.match_to_catalog(tables.import_lines(), tables.catalog())


def load_imports_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate new imported products and insert them into the catalog; skip ambiguous lines."""
    catalog = open_catalog(spark, data_dir, "loaded-imports")
    imports.load_new_products(
        Tables(spark, data_dir).import_lines(), catalog.checkout()
    )
    actions_df = catalog.store.read("actions")
    catalog_df = catalog.read().select(
        F.col("id").alias("new_id"), "text_search", "pairing"
    )
    inserted_df = actions_df.join(catalog_df, "new_id")
    skipped_df = actions_df.filter(F.isnull("new_id"))
    return skipped_df.unionByName(inserted_df, allowMissingColumns=True)
