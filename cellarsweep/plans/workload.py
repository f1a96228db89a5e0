"""Partition the catalog across backfill workers by id range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.ranges import equal_ranges, with_covering_ranges
from cellarsweep.operators.selection import filter_pending


def summarize_range_workloads(
    catalog: DataFrame, worker_ranges: DataFrame
) -> DataFrame:
    """Count total, pending and overlapping rows per range; unassigned rows have a null worker."""
    flags = {
        "pending_keys": F.isnull("text_search"),
        "pending_tags": F.isnull("pairing"),
        "shared_rows": F.size("covering") > 1,
    }
    assignments_df = (
        with_covering_ranges(catalog, worker_ranges, "worker_name")
        .withColumns(flags)
        .select(F.explode_outer("covering").alias("worker_name"), "id", *flags)
    )
    null_worker_df = catalog.sparkSession.range(1).select(F.lit(None).cast("string"))
    all_workers_df = worker_ranges.select("worker_name").union(null_worker_df)
    return (
        assignments_df.unionByName(all_workers_df, allowMissingColumns=True)
        .groupBy("worker_name")
        .agg(
            F.count("id").alias("row_count"),
            *(F.count_if(flag).alias(flag) for flag in flags),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def plan_key_backfill(catalog: DataFrame, num_workers: int = 4) -> DataFrame:
    """Split all ids above 0 into non-overlapping ranges balanced by ``pending_rows``."""
    ranges_df = equal_ranges(filter_pending(catalog, "text_search"), num_workers)
    return ranges_df.withColumnRenamed("row_count", "pending_rows")


def get_midpoint_id(catalog: DataFrame) -> int:
    """Return half the maximum id, used as the split point for running a job in two parts."""
    return (catalog.agg(F.max("id")).first()[0] or 0) // 2
