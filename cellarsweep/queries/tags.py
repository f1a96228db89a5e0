"""Jobs that write food tag lists, and reports on tags and the vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.operators.reshape import union_all
from cellarsweep.plans import food_tags, runs, tag_reports, vocabulary_reports
from cellarsweep.plans.workload import get_midpoint_id
from cellarsweep.queries.outputs import create_store, open_catalog
from cellarsweep.sources.catalogs import iter_saved_runs
from cellarsweep.sources.tables import Tables


def backfill_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill merged tag lists for products that have none, and return the new values."""
    catalog = open_catalog(spark, data_dir, "backfilled-tags")
    return runs.run_job(catalog, runs.TAG_BACKFILL, "run").changes.select("id", "after")


def resume_tag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the tag backfill at the midpoint id, rerun it, and report which run processed each row."""
    catalog = open_catalog(spark, data_dir, "backfilled-tags")
    for end_id in (get_midpoint_id(catalog.read()), None):
        runs.run_job(catalog, runs.TAG_BACKFILL, "run", end_id=end_id)
    processed_df = union_all(
        run.changes.select("id", F.lit(run.version.number + 1).alias("run_no"))
        for run in iter_saved_runs(catalog, "backfill_tags")
    )
    run_counts_df = processed_df.groupBy("id").agg(
        F.count("*").cast("int").alias("visits"), F.max("run_no").alias("last_run")
    )
    return catalog.read().select("id", "pairing").join(run_counts_df, "id")


def sample_tag_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the source tags and merged tags for the first three rows pending backfill."""
    return food_tags.sample_tag_merges(Tables(spark, data_dir).catalog())


def rebuild_tags_with_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and save every product's tag list using the curated vocabulary and stop list."""
    checkout = open_catalog(spark, data_dir, "rebuilt-tags").checkout()
    run = checkout.save(
        food_tags.rebuild_tags(checkout.rows, Tables(spark, data_dir).vocabulary())
    )
    return run.changes.select("id", F.col("_tags").alias("tags"), "after")


def publish_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table with one row per product and tag, including the tag's source."""
    tables = Tables(spark, data_dir)
    tags_df = food_tags.tag_table(tables.catalog(), tables.vocabulary())
    return (
        create_store(spark, "tag-table")
        .publish(tags=tags_df)
        .read("tags", tags_df.schema)
    )


def split_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tag lists to one row per tag, flagging tags left unsplit by an unclosed bracket."""
    return tag_reports.explode_listed_tags(Tables(spark, data_dir).catalog())


def tag_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's product count per source and the agreement rate between the two sources."""
    tables = Tables(spark, data_dir)
    return tag_reports.tag_source_agreement(tables.catalog(), tables.vocabulary())


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur on at least five products, as candidates for merging."""
    tables = Tables(spark, data_dir)
    return tag_reports.tag_cooccurrence(tables.catalog(), tables.vocabulary())


def audit_stored_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored tag list as invalid, stale or current relative to its sources."""
    return tag_reports.audit_stored_pairings(Tables(spark, data_dir).catalog())


def canonicalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag spelling's canonical label in the fixed vocabulary and its usage count."""
    return vocabulary_reports.count_tag_spellings(Tables(spark, data_dir).catalog())


def unmapped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags missing from the curated vocabulary, with a suggested synonym for likely typos."""
    tables = Tables(spark, data_dir)
    return vocabulary_reports.unmapped_tags(tables.catalog(), tables.vocabulary())


def audit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vocabulary entries with no effect or an unintended one, and count matching products."""
    tables = Tables(spark, data_dir)
    return vocabulary_reports.audit_vocabulary(tables.catalog(), tables.vocabulary())


def vocabulary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products gained and lost per tag if the curated vocabulary replaces the fixed one."""
    tables = Tables(spark, data_dir)
    return vocabulary_reports.vocabulary_change_impact(
        tables.catalog(), tables.vocabulary()
    )


def resolve_synonym_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve tags whose label is itself a synonym to their final label, flagging cycles."""
    tables = Tables(spark, data_dir)
    return vocabulary_reports.resolve_synonym_chains(
        tables.catalog(), tables.synonyms()
    )
