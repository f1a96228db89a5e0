"""Individual steps of the key and tag jobs, for tracing how a row's value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.functions.text import is_blank
from cellarsweep.operators import changes, duplicates, names, selection, tags
from cellarsweep.plans import food_tags, search_keys, wine
from cellarsweep.queries.key_jobs import FITS_COLUMN
from cellarsweep.queries.outputs import open_catalog
from cellarsweep.sources.tables import Tables
from cellarsweep.workspace import materialize


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog with its declared schema, as the jobs do."""
    return Tables(spark, data_dir).catalog()


def project_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used to build a search key."""
    return selection.project_inputs(
        read_table(spark, data_dir), ["id", *wine.NAME_COLUMNS]
    )


def filter_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the jobs' default id range, ``id > 0``."""
    return selection.filter_id_range(project_inputs(spark, data_dir), "id")


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose search key is still null."""
    pending_df = selection.filter_pending(read_table(spark, data_dir), "text_search")
    return pending_df.select("id", *wine.NAME_COLUMNS)


def flag_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag blank values in each of the three name columns."""
    flagged_df = names.flag_blank(project_inputs(spark, data_dir), wine.NAME_COLUMNS)
    return flagged_df.drop(*wine.NAME_COLUMNS)


def filter_complete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows eligible for duplicate grouping: those with no null in their group key."""
    keys_df = read_table(spark, data_dir).select("id", *wine.GROUP_KEY)
    return selection.filter_complete_keys(keys_df, wine.GROUP_KEY)


def filter_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate groups of 3 to 100 rows."""
    groups_df = duplicates.find_duplicate_groups(
        read_table(spark, data_dir), wine.GROUP_KEY
    )
    return duplicates.filter_group_size(groups_df, min_count=3, max_count=100)


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row in a duplicate group, with the group's key and size."""
    catalog = read_table(spark, data_dir)
    groups_df = duplicates.find_duplicate_groups(catalog, wine.GROUP_KEY)
    members_df = duplicates.duplicate_members(catalog, groups_df, wine.GROUP_KEY)
    return members_df.select("id", *wine.GROUP_KEY, "cnt")


def compose_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keys with the repair rule: combine the producer and product name."""
    keyed_df = names.compose_name(read_table(spark, data_dir), "winery_name", "name")
    return keyed_df.select("id", "search_key")


def prefer_or_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keys with the backfill rule: use the preferred name unless it is blank."""
    keyed_df = names.prefer_or_compose(
        read_table(spark, data_dir), "ws_name", "winery_name", "name"
    )
    return keyed_df.select("id", "search_key")


def unique_or_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keys with the rebuild rule: use the preferred name unless it is blank or duplicated."""
    flagged_df = duplicates.flag_duplicate_values(
        read_table(spark, data_dir), "ws_name"
    )
    keyed_df = names.unique_or_compose(flagged_df, "ws_name", "winery_name", "name")
    return keyed_df.select("id", "search_key")


def label_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with the branch of the rebuild rule that applies to it."""
    flagged_df = duplicates.flag_duplicate_values(
        read_table(spark, data_dir), "ws_name"
    )
    return names.label_source(flagged_df, "ws_name").select("id", "source")


def exclude_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop tags from each row's canonical tags, keeping duplicates."""
    return tags.exclude_tags(
        _load_canonical_tags(spark, data_dir), "tags", wine.STOP_TAGS
    )


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each row's canonical tags, keeping stop tags."""
    return tags.distinct_tags(_load_canonical_tags(spark, data_dir), "tags")


def _load_canonical_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    source_tags_df = read_table(spark, data_dir).select(
        "id", wine.source_tags().alias("tags")
    )
    return tags.canonicalize_tags(source_tags_df, "tags", wine.FIXED_VOCABULARY)


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each row's final tag list with the fixed vocabulary, ignoring any stored list."""
    return wine.with_tags(read_table(spark, data_dir)).select("id", "tags")


def tags_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row's final tag list to the JSON string that would be stored."""
    return tags.tags_to_json(merge_tags(spark, data_dir), "tags").select("id", "after")


def first_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a worklist of the 100 oldest non-deleted products with no matched listing."""
    unmatched_df = read_table(spark, data_dir).filter(
        F.isnull("deleted_at") & is_blank("ws_name")
    )
    products_df = wine.products(unmatched_df).select("id", "winery_name", "name")
    return selection.first_matches(products_df, "id", 100)


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the full duplicate repair and return its changes."""
    repair = search_keys.repair_duplicate_keys(read_table(spark, data_dir))
    return changes.preview_changes(repair.changes(), limit=None)


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag backfill's changes, with an ``error`` on lists too long for their column."""
    changes_df = (
        food_tags.backfill_tags(read_table(spark, data_dir))
        .changes()
        .select("id", "after")
    )
    accepted_df, rejected_df = changes.split_rejects(
        materialize(changes_df), FITS_COLUMN
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def write_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the key backfill's change set to a stored catalog by id, and read the keys back."""
    catalog = open_catalog(spark, data_dir, "backfilled-keys")
    changes_df = search_keys.backfill_search_keys(catalog.read()).changes()
    changes.write_updates(changes_df, catalog, "id", "text_search")
    return catalog.read().select("id", "text_search")
