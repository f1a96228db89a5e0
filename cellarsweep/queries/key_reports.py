"""Reports on search key quality and search hit rates."""

from pyspark.sql import DataFrame, SparkSession

from cellarsweep.plans import key_collisions, key_reports, searches
from cellarsweep.sources.tables import Tables


def rebuild_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys a rebuild would leave unchanged, fill, erase, respell or replace, by rule."""
    return key_reports.rebuild_impact(Tables(spark, data_dir).catalog())


def search_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that multiple products would still share after a rebuild."""
    return key_reports.search_key_collisions(Tables(spark, data_dir).catalog())


def compare_key_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage and collisions across the stored keys and each key rule."""
    return key_reports.compare_key_rules(Tables(spark, data_dir).catalog())


def rebuild_search_keys_legacy_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild keys with null names rendered as ``None``, to reconcile against legacy tools."""
    return key_reports.build_legacy_keys(Tables(spark, data_dir).catalog())


def repair_null_artifact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored keys containing a literal ``None`` for a null name, with their replacements."""
    return key_reports.find_null_artifact_keys(Tables(spark, data_dir).catalog())


def sample_changes_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 random changes per rule for manual review before a rebuild."""
    return key_reports.sample_changed_keys(Tables(spark, data_dir).catalog())


def make_search_keys_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unique key for every product by adding a suffix to colliding rebuilt keys."""
    return key_collisions.make_search_keys_unique(Tables(spark, data_dir).catalog())


def settle_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve key collisions by falling back to composed names until no preferred name collides."""
    return key_collisions.settle_key_collisions(Tables(spark, data_dir).catalog())


def lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged searches that match exactly one product, before and after a rebuild."""
    tables = Tables(spark, data_dir)
    return searches.lookup_hit_rate(tables.catalog(), tables.lookups())


def search_keys_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged search to the products whose rebuilt key contains all of its words."""
    tables = Tables(spark, data_dir)
    return searches.search_keys_by_words(tables.catalog(), tables.lookups())
