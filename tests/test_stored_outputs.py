"""Check the outputs that registered queries persist by reading them back without Spark."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellarsweep.operators.revision import NOTES_COL
from cellarsweep.queries.registry import discover_queries
from cellarsweep.sources.store import TableStore
from cellarsweep.workspace import get_checkpoint_folder
from tests import plain_catalog as plain
from tests.brute_force import fold, group_by
from tests.support import to_multiset


class StoreSnapshot:
    """Read-only view of the current version of a table store."""

    def __init__(self, store: TableStore):
        self.folder = Path(store.require_current().folder.uri)

    def rows(self, name: str, *columns: str):
        return to_multiset(pq.read_table(self.folder / name, columns=list(columns)))

    def totals(self) -> tuple:
        metrics = json.loads((self.folder / "totals.json").read_text())
        return tuple(
            metrics[name] for name in ("scanned", "updated", "failed", "last_id")
        )

    def holds_catalog(self, expected_rows: list[dict]) -> bool:
        catalog_table = pq.read_table(self.folder / "catalog")
        assert [
            name for name in catalog_table.column_names if name != NOTES_COL
        ] == list(expected_rows[0])
        return self.rows("catalog", *expected_rows[0]) == to_multiset(
            row.values() for row in expected_rows
        )


@pytest.fixture(scope="module")
def tables(awkward_tables):
    return plain.ReferenceCatalog(awkward_tables)


@pytest.fixture
def stores_of(spark, awkward_tables):
    """Return a function that calls a query and snapshots the stores it published to.

    The query's result is not evaluated.
    """

    def run_query(name: str) -> list[StoreSnapshot]:
        checkpoint_folder = get_checkpoint_folder(spark)
        existing_names = set(checkpoint_folder.names())
        discover_queries()[name](spark, awkward_tables)
        stores = [
            TableStore(checkpoint_folder / folder)
            for folder in set(checkpoint_folder.names()) - existing_names
        ]
        return [StoreSnapshot(store) for store in stores if store.current()]

    return run_query


def pending(tables, target_col):
    return [row["id"] for row in tables.products if row[target_col] is None]


# Job name -> (target column, whether only pending rows are scanned, expected values function).
REVISIONS = {
    "rebuild_search_keys": ("text_search", False, lambda ref: ref.keys),
    "rebuild_search_keys_ignoring_case": (
        "text_search",
        False,
        lambda ref: plain.rebuilt_keys(ref.wines, fold),
    ),
    "repair_duplicate_keys": (
        "text_search",
        False,
        lambda ref: plain.repaired_keys(ref.wines),
    ),
    "repair_duplicate_keys_by_size": (
        "text_search",
        False,
        lambda ref: plain.repaired_keys(ref.wines, range(3, 101)),
    ),
    "backfill_search_keys": (
        "text_search",
        True,
        lambda ref: plain.compute_backfill_values(
            ref.wines, "text_search", plain.first_choice
        ),
    ),
    "backfill_tags": (
        "pairing",
        True,
        lambda ref: plain.compute_backfill_values(ref.wines, "pairing", plain.pairing),
    ),
    "rebuild_tags_with_vocabulary": (
        "pairing",
        False,
        lambda ref: {
            row["id"]: plain.pairing(row, ref.editors) for row in ref.products
        },
    ),
}


@pytest.mark.parametrize("name", REVISIONS)
def test_job_persists_full_catalog_and_totals(stores_of, tables, name):
    (snapshot,), (target_col, only_pending, compute_values) = (
        stores_of(name),
        REVISIONS[name],
    )
    values = compute_values(tables)
    scanned_ids = pending(tables, target_col) if only_pending else tables.keys
    assert values and snapshot.holds_catalog(
        plain.apply_updates(tables.wines, target_col, values)
    )
    assert snapshot.totals() == (len(scanned_ids), len(values), 0, max(scanned_ids))


def test_backfill_by_range_persists_totals_per_worker(stores_of, tables):
    def find_worker(wine_id):
        matching_ranges = (
            r for r in ranges if r["start_id"] < wine_id <= (r["end_id"] or wine_id)
        )
        return next((r["worker_name"] for r in matching_ranges), None)

    (snapshot,) = stores_of("backfill_search_keys_by_range")
    ranges = sorted(
        tables.table("worker_ranges"), key=lambda r: (r["start_id"], r["worker_name"])
    )
    pending_rows = (
        row
        for row in tables.wines
        if row["text_search"] is None and find_worker(row["id"])
    )
    keys = {row["id"]: plain.first_choice(row) for row in pending_rows}
    assert snapshot.holds_catalog(
        plain.apply_updates(tables.wines, "text_search", keys)
    )
    ids_by_worker = group_by(keys, find_worker)
    expected = [
        (
            name,
            len(ids_by_worker[name]),
            len(ids_by_worker[name]),
            0,
            max(ids_by_worker[name], default=start_id),
        )
        for name, start_id, _ in map(dict.values, ranges)
    ]
    columns = "worker_name", "scanned", "updated", "failed", "last_id"
    assert snapshot.rows("worker_totals", *columns) == to_multiset(expected)


def test_rejected_rows_are_persisted_with_input_columns(stores_of, tables):
    (snapshot,) = stores_of("rebuild_keys_with_rejects")
    valid_keys = {wine_id: key for wine_id, key in tables.keys.items() if key}
    rejected_rows = [row for row in tables.products if row["id"] not in valid_keys]
    assert rejected_rows and snapshot.holds_catalog(
        plain.apply_updates(tables.wines, "text_search", valid_keys)
    )
    expected = [
        (row["id"], *map(row.get, plain.NAME_COLUMNS), "no_key")
        for row in rejected_rows
    ]
    assert snapshot.rows("rejects", "id", *plain.NAME_COLUMNS, "error") == to_multiset(
        expected
    )
    assert snapshot.totals() == (
        len(tables.keys),
        len(valid_keys),
        len(rejected_rows),
        max(tables.keys),
    )


def test_key_job_entry_point_publishes_only_non_dry_runs(stores_of, tables):
    snapshots = stores_of("key_job_entry_point")
    wines = tables.wines
    assert len(snapshots) == 3
    repairs = (
        plain.repaired_keys(wines, group_sizes) for group_sizes in ([2], range(3, 1000))
    )
    for keys in (*repairs, tables.keys):
        expected_rows = plain.apply_updates(wines, "text_search", keys)
        assert any(snapshot.holds_catalog(expected_rows) for snapshot in snapshots)


def test_merge_and_clean_jobs_persist_catalog(stores_of, tables):
    assert stores_of("merge_feed")[0].holds_catalog(tables.merged())
    assert stores_of("clean_catalog")[0].holds_catalog(plain.clean_rows(tables.wines))


@pytest.mark.parametrize("name", ["apply_updates", "apply_updates_if_current"])
def test_apply_updates_persists_catalog_and_quarantined_edits(stores_of, tables, name):
    (snapshot,) = stores_of(name)
    expected_rows, quarantined_ids = tables.edited(
        tables.wines, only_if_current=name.endswith("current")
    )
    assert snapshot.holds_catalog(expected_rows)
    assert snapshot.rows("set_aside", "edit_id") == to_multiset(zip(quarantined_ids))
    assert (None,) not in snapshot.rows("set_aside", "reason")


def test_import_preserves_existing_rows_and_quarantines_rejected_and_held_lines(
    stores_of, tables
):
    (snapshot,), import_records = (
        stores_of("load_imports_into_catalog"),
        tables.delivered(),
    )
    actions = snapshot.rows("actions", "line_id", "action", "new_id")
    inserted_rows = [
        (new_id, *import_records[line_id].values())
        for line_id, _, new_id in actions
        if new_id
    ]
    existing_rows = [(row["id"], *map(row.get, plain.FIELDS)) for row in tables.wines]
    assert inserted_rows and snapshot.rows(
        "catalog", "id", *plain.FIELDS
    ) == to_multiset(existing_rows + inserted_rows)
    assert snapshot.rows("catalog", *tables.wines[0]) > to_multiset(
        map(dict.values, tables.wines)
    )

    quarantined_ids = {
        line_id for line_id, action, _ in actions if action in ("rejected", "held")
    }
    expected_lines = [
        line.values()
        for line in tables.table("wine_import")
        if line["line_id"] in quarantined_ids
    ]
    assert snapshot.rows("set_aside", "line_id", "file_name", "payload") == to_multiset(
        expected_lines
    )
    assert (None,) not in snapshot.rows("set_aside", "reason")
