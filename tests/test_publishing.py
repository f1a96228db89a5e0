import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellarsweep.filesystem import Location
from cellarsweep.operators.changes import exceeds_max_length, write_updates
from cellarsweep.operators.revision import Totals
from cellarsweep.plans import edits, feed, food_tags, imports, runs, search_keys
from cellarsweep.sources.catalogs import FileCatalog, get_last_totals
from cellarsweep.sources.csv_export import export_csv, read_csv_export
from cellarsweep.sources.store import StaleVersionError
from cellarsweep.sources.tables import Tables
from cellarsweep.workspace import (
    IterationCheckpoint,
    materialize,
    get_checkpoint_folder,
    temporary_tables,
)
from tests.support import to_multiset, collect_by_key, ids, table

CHANGES = "id BIGINT, after STRING"


@pytest.fixture
def stored(catalog, store):
    return FileCatalog(catalog, store)


def test_run_publishes_catalog_totals_and_rejects_together(stored):
    result = runs.run_key_job(
        stored, "run", all_rows=True, rules={"long": exceeds_max_length(13)}
    )
    assert (
        result.totals
        == get_last_totals(stored, "rebuild_search_keys")
        == Totals(14, 12, 2, 14, 3)
    )
    assert ids(stored.store.read("rejects")) == [2, 3]
    assert collect_by_key(stored.read(), "id", "text_search")[4] == "Cedar Rouge"
    assert stored.read().dtypes == stored.initial.dtypes


def test_dry_run_returns_one_row_and_writes_nothing(stored):
    result = runs.run_key_job(stored, "test")
    expected_row = (2, "winery+name(force)", "Birch Reserve", "Birch Reserve 2018")
    assert result.changes.collect() == [expected_row]
    assert not stored.store.root.exists()


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"limit": 2}, {1: "Alder Brut NV", 2: "Birch Reserve 2018"}),
        (
            {"limit": 2, "rules": {"long": exceeds_max_length(13)}},
            {1: "Alder Brut NV", 4: "Cedar Rouge"},
        ),
        ({"limit": 5, "start_id": 13}, {14: "Fir White"}),
        ({"limit": 5, "start_id": 3, "end_id": 3}, {}),
        ({"limit": 0}, {}),
    ],
)
def test_limited_rebuild_detects_duplicates_across_full_catalog(
    stored, options, expected
):
    result = runs.run_key_job(stored, "test", all_rows=True, **options)
    assert collect_by_key(result.changes, "id", "after") == expected


@pytest.mark.parametrize("mode", [None, "", "RUN"])
def test_invalid_mode_raises_before_reading_catalog(mode):
    with pytest.raises(ValueError, match="mode must be"):
        runs.run_key_job(None, mode)


def test_limited_run_resumes_from_saved_last_id(stored):
    runs.run_key_job(stored, "run", limit=4)
    last_id = get_last_totals(stored, "repair_duplicate_keys").last_id
    resumed_result = runs.run_key_job(stored, "run", start_id=last_id)
    assert ids(resumed_result.changes) == [6, 9, 10]
    assert to_multiset(stored.read()) == to_multiset(
        search_keys.repair_duplicate_keys(stored.initial).table()
    )


def test_last_id_is_tracked_per_job(stored):
    with pytest.raises(LookupError):
        get_last_totals(stored, "rebuild_search_keys")
    runs.run_key_job(stored, "run", all_rows=True, limit=3)
    runs.run_job(stored, runs.TAG_BACKFILL, "run")
    stored.checkout().replace(stored.read())
    assert get_last_totals(stored, "rebuild_search_keys").last_id == 3
    assert get_last_totals(stored, "backfill_tags").last_id == 14


def test_stale_checkout_cannot_save_or_replace(stored):
    stale_checkout = stored.checkout()
    revision = search_keys.backfill_search_keys(stale_checkout.rows)
    runs.run_key_job(stored, "run")
    repaired_rows = to_multiset(stored.read())
    with pytest.raises(StaleVersionError):
        stale_checkout.save(revision)
    with pytest.raises(StaleVersionError):
        stale_checkout.replace(revision.table())
    assert to_multiset(stored.read()) == repaired_rows


def test_rollback_preserves_later_edits_and_is_idempotent(spark, stored):
    runs.run_key_job(stored, "run", all_rows=True)
    write_updates(table(spark, CHANGES, [(4, "by hand")]), stored, "id", "text_search")
    expected = {**collect_by_key(stored.initial, "id", "text_search"), 4: "by hand"}
    for restored_count in (12, 0):
        assert (
            runs.roll_back_last_run(stored, "rebuild_search_keys").totals.updated
            == restored_count
        )
        assert collect_by_key(stored.read(), "id", "text_search") == expected


def test_reloading_same_import_lines_inserts_nothing(spark, awkward_tables, store):
    tables = Tables(spark, awkward_tables)
    catalog = FileCatalog(tables.catalog(), store)
    row_counts = []
    for _ in range(2):
        imports.load_new_products(tables.import_lines(), catalog.checkout())
        row_counts.append(catalog.read().count())
    assert catalog.initial.count() < row_counts[0] == row_counts[1]


IDEMPOTENT_JOBS = {
    "rebuild": lambda df, _: search_keys.rebuild_search_keys(df).table(),
    "repair": lambda df, _: search_keys.repair_duplicate_keys(df).table(),
    "key backfill": lambda df, _: search_keys.backfill_search_keys(df).table(),
    "tag backfill": lambda df, _: food_tags.backfill_tags(df).table(),
    "clean": lambda df, _: runs.cleaned(df),
    "feed": lambda df, tables: feed.merge_feed(df, tables.feed()),
    "edits": lambda df, tables: edits.apply_latest_edits(df, tables.edits()).catalog,
}


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, awkward_tables, store, job):
    tables = Tables(spark, awkward_tables)
    catalog = FileCatalog(tables.catalog(), store)
    catalog.checkout().replace(IDEMPOTENT_JOBS[job](catalog.read(), tables))
    first_run_rows = to_multiset(catalog.read())
    catalog.checkout().replace(IDEMPOTENT_JOBS[job](catalog.read(), tables))
    assert to_multiset(catalog.read()) == first_run_rows != to_multiset(catalog.initial)


def test_write_updates_writes_nulls_and_ignores_unknown_ids(spark, stored):
    changes_df = table(spark, CHANGES, [(2, None), (4, "new"), (99, "unknown")])
    write_updates(changes_df, stored, "id", "text_search", dry_run=True)
    assert stored.store.current() is None
    write_updates(changes_df, stored, "id", "text_search")
    expected = {
        **collect_by_key(stored.initial, "id", "text_search"),
        2: None,
        4: "new",
    }
    assert collect_by_key(stored.read(), "id", "text_search") == expected


def test_write_updates_rejects_duplicate_ids(spark, stored):
    with pytest.raises(ValueError, match="id 4 more than once"):
        write_updates(
            table(spark, CHANGES, [(4, "a"), (4, "b")]), stored, "id", "text_search"
        )
    assert stored.store.current() is None


def test_publish_is_atomic_and_retry_needs_no_cleanup(catalog, store):
    store.publish(first=catalog.limit(1), second=catalog.limit(1))
    failing_df = catalog.repartition(2).filter(
        F.assert_true(F.col("id") < 14, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish(first=catalog, second=failing_df)
    assert store.read("first").count() == 1
    store.publish(first=catalog, second=catalog)
    assert store.read("first").count() == 15
    assert [version.number for version in store.history()] == [1, 0]


def test_draft_fails_to_publish_after_concurrent_commit(catalog, store):
    with pytest.raises(RuntimeError, match="another run"), store.draft() as stale_draft:
        stale_draft.write("rows", catalog)
        store.publish(rows=catalog.limit(1))
    assert store.read("rows").count() == 1


def test_version_lookup_does_not_list_directories(store, monkeypatch):
    monkeypatch.delattr(Location, "names")
    for version_number in range(18):
        assert store.next_number() == version_number
        assert store.publish() == store.current()


def test_reading_empty_store_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("catalog")


def test_csv_export_round_trips_and_overwrites_previous_export(spark, folder):
    rng = random.Random(4)
    tokens = [*'",\\\r\n \ta#\x00\ufeff😀\u2028', "\r\n", "\\N", "null"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)]
    records = list(enumerate([None, "", "x" * 100_000, *texts]))
    first_export = export_csv(table(spark, CHANGES, [(-1, "stale")]), folder)
    second_export = export_csv(table(spark, CHANGES, records), folder)
    with pytest.raises(Exception, match="disk full"):
        export_csv(
            spark.range(1).select(F.raise_error("disk full").cast("string")), folder
        )

    assert second_export == first_export
    assert to_multiset(read_csv_export(second_export, CHANGES)) == to_multiset(records)
    parsed_records = []
    for path in Path(second_export.uri).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parsed_records += [
                (int(row["id"]), row["after"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_records) == [(row_id, text or "") for row_id, text in records]


def test_materialize_writes_to_configured_checkpoint_dir(spark, catalog):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in materialize(catalog).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_checkpoint_retains_only_latest_table(spark, catalog):
    existing_names = set(get_checkpoint_folder(spark).names())
    checkpoint = IterationCheckpoint()
    for _ in range(3):
        catalog = checkpoint.replace(catalog)
    assert len(set(get_checkpoint_folder(spark).names()) - existing_names) == 1
    assert catalog.count() == 15


def test_temporary_tables_cleans_up_on_error_and_preserves_existing_tables(
    spark, catalog
):
    existing_df = materialize(catalog)
    existing_names = get_checkpoint_folder(spark).names()
    with pytest.raises(OSError, match="power cut"), temporary_tables():
        materialize(existing_df)
        raise OSError("power cut")
    assert (
        get_checkpoint_folder(spark).names() == existing_names
        and existing_df.count() == 15
    )
