"""Test that a stored catalog stays clustered by id and small jobs access only relevant files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellarsweep.operators.changes import changes_to_patch, write_updates
from cellarsweep.operators.differences import apply_diff, diff_tables
from cellarsweep.operators.key_ranges import KeyRanges, RowLayout
from cellarsweep.plans import runs, search_keys
from cellarsweep.plans.edits import EDITABLE_COLUMNS
from cellarsweep.plans.versions import diff_active_products
from cellarsweep.queries import updates
from cellarsweep.sources import catalogs
from cellarsweep.sources.catalogs import FileCatalog
from cellarsweep.sources.store import TableStore
from cellarsweep.sources.tables import Tables
from tests import plain_catalog as plain
from tests.brute_force import group_by
from tests.support import (
    simulate_cluster,
    to_multiset,
    collect_by_key,
    ids,
    read_stored_rows,
    table,
)

CHANGES = "id BIGINT, after STRING"


@pytest.fixture
def fresh(spark, sample_tables, folder) -> FileCatalog:
    return FileCatalog(
        Tables(spark, sample_tables).catalog(), TableStore(folder / "wine cellar")
    )


@pytest.fixture
def stored(fresh) -> FileCatalog:
    fresh.checkout().replace(fresh.initial)
    return fresh


def read_ids_by_file(catalog: FileCatalog) -> list[list[int]]:
    """Read the ids in each file of the current version without using Spark."""
    paths = (Path(catalog.store.root.uri, file.path) for file in catalog.files().files)
    return [pq.ParquetFile(path).read(["id"])["id"].to_pylist() for path in paths]


def assert_clustered(catalog: FileCatalog) -> None:
    ids_by_file = read_ids_by_file(catalog)
    all_ids = ids(catalog.initial)
    assert (
        sum(ids_by_file, []) == all_ids
        and max(map(len, ids_by_file)) <= len(all_ids) / 4
    )
    assert [file[:3] for file in catalog.files().files] == [
        (x[0], x[-1], len(x)) for x in ids_by_file
    ]


@pytest.mark.parametrize(
    "cuts", [[], [0], [-(2**63), 3, 4, 2**63 - 2], list(range(-9, 9))]
)
def test_assigns_each_key_to_correct_range(spark, cuts):
    keys = [-(2**63), *range(-10, 10), 2**63 - 1]
    df = table(spark, "id BIGINT", zip(keys)).withColumn(
        "n", KeyRanges("id", cuts).number()
    )
    assert collect_by_key(df, "id", "n") == {
        key: sum(cut < key for cut in cuts) for key in keys
    }


def test_ranges_are_balanced_despite_large_id_gap(spark):
    df = spark.range(30_000).union(spark.range(2**62, 2**62 + 10_000))
    range_counts = df.groupBy(KeyRanges.of(df, "id").number()).count().collect()
    assert len(range_counts) == 8 and all(
        4_000 < count < 6_000 for _, count in range_counts
    )


def test_all_jobs_preserve_clustering(spark, fresh, monkeypatch):
    with simulate_cluster(spark):
        for job in runs.JOBS:
            runs.run_job(fresh, job, "run")
            assert_clustered(fresh)
    runs.roll_back_last_run(fresh, "backfill_tags")
    assert_clustered(fresh)
    monkeypatch.setattr(catalogs, "ROWS_PER_FILE", 50)
    runs.run_key_job(fresh, "run", min_count=3)
    assert_clustered(fresh)
    assert max(file.rows for file in fresh.files().files) == 50


def test_clustering_adds_no_shuffle_to_rebuild(spark, fresh, capsys):
    checkout = fresh.checkout()
    revision = search_keys.rebuild_search_keys(checkout.rows, ranges=checkout.ranges)
    with simulate_cluster(spark):
        revision.table().explain("formatted")
    assert capsys.readouterr().out.count(") Exchange") == 3
    assert revision.placement is RowLayout.IN_RANGES


def test_range_read_and_preview_prune_files(stored):
    files = stored.files().files
    all_ids = ids(stored.initial)
    file_counts = {
        (files[1].high, files[2].high): 1,
        (files[2].low, files[4].low): 3,
        (2**62, None): 0,
    }
    for (start_id, end_id), expected_count in file_counts.items():
        df = stored.read_range(start_id, end_id)
        assert len(df.inputFiles()) == expected_count
        assert ids(df) == [n for n in all_ids if start_id < n <= (end_id or n)]
    for n in (1, files[1].rows, files[1].rows + 1, 10**4):
        expected = [x for x in all_ids if x > files[1].low][n - 1 : n] or [None]
        assert [
            stored.nth_id(n, runs.KEY_REBUILD.scan._replace(start_id=files[1].low))
        ] == expected
    preview_df = runs.run_job(stored, runs.KEY_BACKFILL, "test", limit=5).changes
    assert len(preview_df.inputFiles()) == 1 and preview_df.count() == 5


@pytest.mark.parametrize("placement", [RowLayout.SCATTERED, RowLayout.AS_READ])
def test_small_update_rewrites_only_affected_files(spark, fresh, placement):
    fresh.checkout().replace(fresh.initial.repartition(12), placement=placement)
    before = fresh.files()
    ids_by_file = read_ids_by_file(fresh)
    assert before.is_clustered == (placement is RowLayout.SCATTERED)
    unknown_id = min(
        set(range(min(ids_by_file[3]), max(ids_by_file[3]))[:5_000])
        - set(sum(ids_by_file, []))
    )
    values = {
        ids_by_file[0][0]: "first",
        ids_by_file[0][1]: None,
        ids_by_file[5][-1]: "last",
    }
    changes_df = table(
        spark, CHANGES, [*values.items(), (unknown_id, "unknown"), (None, "no id")]
    )
    write_updates(changes_df, fresh, "id", "text_search")

    after = fresh.files()
    assert before.without(after).files == [before.files[0], before.files[5]]
    assert (
        len(after.without(before).files) == 2
        and after.is_clustered == before.is_clustered
    )
    expected = collect_by_key(fresh.initial, "id", "text_search") | values
    assert collect_by_key(fresh.read(), "id", "text_search") == expected
    assert to_multiset(fresh.read().drop("text_search")) == to_multiset(
        fresh.initial.drop("text_search")
    )


def test_failed_or_empty_patch_leaves_catalog_unchanged(spark, stored):
    before = stored.files()
    failing_df = stored.read().select(
        "id", F.raise_error("disk full").cast("string").alias("after")
    )
    with pytest.raises(Exception, match="disk full"):
        stored.patch(changes_to_patch(failing_df, "id", "pairing"))
    assert stored.store.next_number() == 1 and to_multiset(
        stored.read()
    ) == to_multiset(stored.initial)
    write_updates(table(spark, CHANGES, []), stored, "id", "pairing")
    assert stored.files() == before


def test_diff_after_patch_reads_only_changed_files(spark, stored):
    row_id = stored.read().filter(F.isnull("deleted_at")).first().id
    write_updates(table(spark, CHANGES, [(row_id, "by hand")]), stored, "id", "pairing")
    diff_df = diff_active_products(stored, old=0)
    assert len(diff_df.inputFiles()) == 2
    assert [row[:3] for row in diff_df.collect()] == [(row_id, "changed", ["pairing"])]


def test_diff_is_exact_and_round_trips(spark):
    old_rows = [
        (1, None, None),
        (2, None, "é"),
        (3, "a", "b"),
        (4, None, None),
        (6, "a", "x"),
    ]
    new_rows = [
        (1, None, None),
        (2, "", "e\u0301"),
        (3, "a", "b "),
        (5, None, None),
        (6, "A", "x"),
    ]
    old_df, new_df = (
        table(spark, "id BIGINT, z STRING, a STRING", rows)
        for rows in (old_rows, new_rows)
    )
    diff_df = diff_tables(old_df, new_df)
    assert sorted(row[:3] for row in diff_df.collect()) == [
        (2, "changed", ["a", "z"]),
        (3, "changed", ["a"]),
        (4, "removed", []),
        (5, "added", []),
        (6, "changed", ["z"]),
    ]
    assert to_multiset(apply_diff(old_df, diff_df)) == to_multiset(new_rows)


@pytest.mark.parametrize("data_dir", ["sample_tables", "awkward_tables"], indirect=True)
def test_consecutive_patches_update_values_and_rewrite_only_affected_files(
    spark, data_dir
):
    rows = updates.patch_catalog_files(spark, data_dir).collect()
    reference, edits = plain.ReferenceCatalog(data_dir), read_stored_rows(
        data_dir, "wine_edits"
    )
    edits = [edit for edit in edits if edit["target_column"] in EDITABLE_COLUMNS]
    edits.sort(key=lambda x: (x["edited_at"] is not None, x["edited_at"], x["edit_id"]))
    patches = [
        {
            (row_id, "text_search"): reference.keys[row_id]
            for row_id in sorted(reference.keys)[:10]
        },
        {(edit["id"], edit["target_column"]): edit["new_value"] for edit in edits},
    ]
    values = patches[0] | patches[1]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (x["id"], *(values.get((x["id"], name), x[name]) for name in EDITABLE_COLUMNS))
        for x in reference.wines
    )
    for step, patch in enumerate(patches):
        patched_ids = {row_id for row_id, _ in patch}
        for file_name, file_rows in group_by(
            rows, lambda row: row[f"file_{step}"]
        ).items():
            is_affected = any(row.id in patched_ids for row in file_rows)
            assert all(
                (row[f"file_{step + 1}"] != file_name) == is_affected
                for row in file_rows
            )
