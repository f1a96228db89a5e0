"""Queries that profile the catalog before a job: text quality, frequent values and id ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.functions.columns import differs
from cellarsweep.operators import names, profiles
from cellarsweep.plans import wine, workload
from cellarsweep.sources.tables import Tables


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the three name columns and flag the rows that changed."""
    names_struct = F.struct(*wine.NAME_COLUMNS)
    catalog = Tables(spark, data_dir).catalog().withColumn("raw", names_struct)
    normalized_df = names.normalize_whitespace(catalog, wine.NAME_COLUMNS)
    return normalized_df.select(
        "id", *wine.NAME_COLUMNS, differs("raw", names_struct).alias("changed")
    )


def profile_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, irregularly spaced and clean values in each text column."""
    return profiles.count_blanks(Tables(spark, data_dir).catalog(), wine.TEXT_COLUMNS)


def approx_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and value lengths for the name and key columns in one scan."""
    columns = (*wine.NAME_COLUMNS, "ws_url", "text_search")
    return profiles.estimate_sizes(Tables(spark, data_dir).catalog(), columns)


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group key values in at least 0.2% of rows, e.g. placeholders and catch-all listings."""
    return profiles.find_frequent_values(
        Tables(spark, data_dir).catalog(), wine.GROUP_KEY
    )


def read_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the workload and overlap of each worker's id range, plus any unassigned rows."""
    tables = Tables(spark, data_dir)
    return workload.summarize_range_workloads(tables.catalog(), tables.worker_ranges())


def plan_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pending key backfill into four balanced id ranges."""
    return workload.plan_key_backfill(Tables(spark, data_dir).catalog())
