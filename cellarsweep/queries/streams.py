"""Queries that run each streaming job by replaying a stored table in three batches."""

from pyspark.sql import DataFrame, SparkSession

from cellarsweep.sources.tables import Tables
from cellarsweep.streaming.arrivals import replay
from cellarsweep.streaming.catalog import BackfillJob, FeedMergeJob, KeyRebuildJob
from cellarsweep.streaming.duplicates import DuplicateAlertsJob, DuplicateGroupsJob
from cellarsweep.streaming.monitors import DailyQualityJob, UnmappedTagsJob
from cellarsweep.workspace import new_folder


def stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing keys and tag lists as catalog rows arrive."""
    job = BackfillJob(new_folder(spark, "stream-backfill"))
    replay(Tables(spark, data_dir).catalog(), job.start)
    return job.result().select("id", "text_search", "pairing")


def stream_rebuild_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rebuilt keys as catalog rows arrive and preferred names become duplicated."""
    job = KeyRebuildJob(new_folder(spark, "stream-keys"))
    replay(Tables(spark, data_dir).catalog(), job.start)
    return job.result()


def stream_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert change events into a cleaned catalog, handling late and duplicate events."""
    tables = Tables(spark, data_dir)
    job = FeedMergeJob(new_folder(spark, "stream-catalog"), tables.catalog())
    replay(tables.feed(), job.start)
    return job.result().select("id", "event_id", "deleted_at", "text_search", "pairing")


def stream_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the duplicate groups and their sizes from the change feed."""
    tables = Tables(spark, data_dir)
    job = DuplicateGroupsJob(new_folder(spark, "stream-groups"), tables.catalog())
    replay(tables.feed(), job.start)
    return job.result()


def stream_flag_duplicate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a change event gives a product a preferred name already used in the catalog."""
    tables = Tables(spark, data_dir)
    job = DuplicateAlertsJob(new_folder(spark, "stream-alerts"), tables.catalog())
    replay(tables.feed(), job.start)
    return job.result()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of change events that are late or missing a name, key or tags."""
    job = DailyQualityJob(new_folder(spark, "stream-quality"))
    replay(Tables(spark, data_dir).feed(), job.start)
    return job.result()


def stream_unmapped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming tags that are missing from the editor-maintained vocabulary."""
    tables = Tables(spark, data_dir)
    job = UnmappedTagsJob(new_folder(spark, "stream-tags"), tables.vocabulary())
    replay(tables.feed(), job.start)
    return job.result()
