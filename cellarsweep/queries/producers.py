"""Reports and repairs by producer."""

from pyspark.sql import DataFrame, SparkSession

from cellarsweep.plans import producers
from cellarsweep.sources.tables import Tables


def producer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, unmatched and pending rows per producer to prioritize cleanup."""
    return producers.producer_quality(Tables(spark, data_dir).catalog())


def producer_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's three most frequent tags, as defaults for its untagged products."""
    tables = Tables(spark, data_dir)
    return producers.producer_top_tags(tables.catalog(), tables.vocabulary())


def infer_missing_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing producers by prefix-matching product names against known producers."""
    return producers.infer_missing_producers(Tables(spark, data_dir).catalog())


def producer_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each producer's spelling variants under its most frequent spelling."""
    return producers.producer_spelling_clusters(Tables(spark, data_dir).catalog())
