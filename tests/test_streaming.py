"""Test streaming jobs one input file at a time, restarting for each and checking every batch."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from cellarsweep.plans.search_keys import rebuild_search_keys
from cellarsweep.sources import parts, schemas
from cellarsweep.streaming import upserts
from cellarsweep.streaming.arrivals import read_landing_stream
from cellarsweep.streaming.catalog import BackfillJob, FeedMergeJob, KeyRebuildJob
from cellarsweep.streaming.duplicates import DuplicateAlertsJob, DuplicateGroupsJob
from cellarsweep.streaming.monitors import DailyQualityJob
from cellarsweep.workspace import get_checkpoint_folder
from tests.invented_tables import BASE_TIMESTAMP, arrow_schema
from tests.support import (
    SMALL_CATALOG,
    to_multiset,
    collect_by_key,
    make_catalog_df,
    ids,
)

BIRCH = {"winery_name": "Birch", "ws_name": "Birch Reserve", "ws_url": "u2"}
CEDAR = {"winery_name": "Cedar", "ws_name": "Cedar Cuvée", "ws_url": "u3"}


def event(event_id, wine_id, hour, **columns):
    event_time = BASE_TIMESTAMP + timedelta(hours=hour)
    timestamps = {"changed_at": event_time, "received_at": event_time}
    return {"event_id": event_id, "id": wine_id, **timestamps, **columns}


def ingest_records(job, records, schema=schemas.FEED):
    """Write any records to the landing folder as one file, then process all available input."""
    landing = job.folder / "landing"
    landing.make_folder()
    if records:
        arrow_table = pa.Table.from_pylist(records, arrow_schema(schema))
        pq.write_table(arrow_table, f"{landing.uri}/{len(landing.names())}.parquet")
    job.start(read_landing_stream(landing, schema)).awaitTermination()


def crash_after_publishing(job, records, monkeypatch):
    """Simulate a crash after a batch publishes its tables but before Spark commits the batch."""
    original_apply_batch = job.apply_batch

    def apply_and_crash(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(job, "apply_batch", apply_and_crash)
        ingest_records(job, records)


def test_backfill_appends_each_row_once(folder):
    job = BackfillJob(folder)
    for records in (SMALL_CATALOG[:5], [], SMALL_CATALOG[5:]):
        ingest_records(job, records, schemas.CATALOG)
    assert ids(job.result()) == list(range(15))


def test_streaming_keys_match_batch_rebuild_across_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_FULL_COPY", 2)
    ingested_records = []
    for row_indices in ([3, 7, 14, 9], [2, 4, 5, 12], [0, 1, 6, 8, 10, 11, 13]):
        records = [SMALL_CATALOG[i] for i in row_indices]
        ingested_records += records
        ingest_records(KeyRebuildJob(folder), records, schemas.CATALOG)
        expected_df = (
            rebuild_search_keys(make_catalog_df(spark, ingested_records))
            .changes()
            .drop("before")
        )
        assert to_multiset(KeyRebuildJob(folder).result()) == to_multiset(expected_df)
    versions = KeyRebuildJob(folder).store.history()
    assert [version.has("full") for version in versions] == [False, True, False, False]


def test_running_job_processes_backlog_in_size_limited_batches(folder, catalog):
    landing = folder / "landing"
    job = KeyRebuildJob(folder)
    catalog.repartition(2).write.parquet(landing.uri)
    query = job.start(
        read_landing_stream(landing, schemas.CATALOG, bytes_per_batch=1),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.store.current().number == 2
    assert to_multiset(job.result()) == to_multiset(
        rebuild_search_keys(catalog).changes().drop("before")
    )


def test_late_and_duplicate_events_do_not_overwrite_newer_events(folder, catalog):
    job = FeedMergeJob(folder, catalog)
    first_event = event(1, 2, hour=1, name="first")
    ingest_records(
        job,
        [
            first_event,
            event(5, 2, hour=2, name="newest"),
            event(6, 99, hour=2, name="tied"),
        ],
    )
    ingest_records(
        job,
        [
            first_event,
            event(9, 2, hour=0, name="late"),
            event(7, 99, hour=2, name="won"),
        ],
    )
    keys = collect_by_key(job.result(), "id", "text_search")
    assert keys == {
        **collect_by_key(catalog, "id", "text_search"),
        2: "newest",
        99: "won",
    }


def test_group_counts_track_key_changes_and_batch_replay_is_idempotent(
    folder, catalog, monkeypatch
):
    job = DuplicateGroupsJob(folder, catalog)
    cedar_events = [event(1, 2, hour=5, **CEDAR), event(2, 99, hour=5, **CEDAR)]
    crash_after_publishing(job, cedar_events, monkeypatch)
    ingest_records(job, [])
    assert collect_by_key(job.result(), "ws_url", "cnt") == {"u3": 5, "u4": 2}
    ingest_records(
        job,
        [
            event(3, 2, hour=1, **BIRCH),
            event(4, 4, hour=1, **BIRCH),
            event(5, 9, hour=1),
        ],
    )
    assert collect_by_key(job.result(), "ws_url", "cnt") == {"u2": 2, "u3": 4}


def test_duplicate_alert_is_emitted_once_and_only_for_new_or_changed_name(
    folder, catalog
):
    job = DuplicateAlertsJob(folder, catalog)
    collision_event = event(1, 8, hour=0, **CEDAR)
    ingest_records(
        job,
        [
            collision_event,
            collision_event,
            event(2, 4, hour=0, **CEDAR),
            event(3, 8, hour=0, ws_name="\t"),
        ],
    )
    ingest_records(job, [collision_event, event(4, 99, hour=0, ws_name="Shared Zero")])
    assert to_multiset(job.result()) == to_multiset(
        [(1, 8, "Cedar Cuvée", 4, 4), (4, 99, "Shared Zero", 2, 0)]
    )
    assert job.store.read("delta/alerts").count() == 1


def test_streaming_state_is_consistent_after_batch_replay(folder, monkeypatch):
    job = DailyQualityJob(folder)
    first_event = event(1, 1, hour=0, name="Brut")
    crash_after_publishing(job, [first_event, event(2, 1, hour=-1)], monkeypatch)
    ingest_records(job, [first_event, event(3, 1, hour=23)])
    events_per_day = collect_by_key(job.result(), "change_date", "events")
    assert events_per_day == {date(2024, 12, 31): 1, date(2025, 1, 1): 2}


def test_job_fails_when_store_is_ahead_of_checkpoint(spark, folder):
    job = KeyRebuildJob(folder)
    for _ in range(8):
        job.store.publish()
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        job.apply_batch(make_catalog_df(spark, []), batch_id=0)


def test_compaction_drops_empty_groups(folder, catalog, monkeypatch):
    monkeypatch.setattr(upserts, "BATCHES_PER_FULL_COPY", 1)
    job = DuplicateGroupsJob(folder, catalog)
    ingest_records(job, [event(1, 2, hour=0, **CEDAR), event(2, 3, hour=0, **CEDAR)])
    assert job.read("groups").filter("ws_url = 'u2' OR cnt = 0").count() == 0


@pytest.mark.parametrize(
    "kind", [KeyRebuildJob, DuplicateGroupsJob, DuplicateAlertsJob]
)
def test_micro_batch_reads_few_rows_and_cleans_up_temporary_tables(
    spark, folder, monkeypatch, kind
):
    def make_product(wine_id: int) -> dict:
        return {
            "id": wine_id,
            "winery_name": "Alder",
            "ws_name": f"Lot {wine_id}",
            "ws_url": "u",
        }

    def read_and_count_rows(reader, *paths):
        df = original_read(reader, *paths)
        job_files = (
            path.removeprefix("file://")
            for path in df.inputFiles()
            if folder.uri in path
        )
        rows_read[-1] += sum(pq.read_metadata(path).num_rows for path in job_files)
        return df

    monkeypatch.setattr(parts, "ROWS_PER_PART", 100)
    monkeypatch.setattr(upserts, "BATCHES_PER_FULL_COPY", 100)
    products = list(map(make_product, range(4_000)))
    original_read = DataFrameReader.parquet
    rows_read = []
    job = (
        kind(folder)
        if kind is KeyRebuildJob
        else kind(folder, make_catalog_df(spark, products))
    )
    ingest_records(job, products if kind is KeyRebuildJob else [])
    existing_names = get_checkpoint_folder(spark).names()
    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_rows)
    for i in range(8):
        rows_read.append(0)
        ingest_records(job, [make_product(i) | event(i, 5_000 + i, hour=i)])
    assert max(rows_read) < 300
    assert get_checkpoint_folder(spark).names() == existing_names
    assert job.result().count() == (4_007 if kind is KeyRebuildJob else 8)
