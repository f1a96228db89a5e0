from datetime import timedelta

import pytest

from cellarsweep.plans.edits import apply_edits_if_current, apply_latest_edits
from cellarsweep.sources import schemas
from tests.invented_tables import BASE_TIMESTAMP
from tests.support import to_multiset, collect_by_key, table

LATER = BASE_TIMESTAMP + timedelta(days=1)
INVALID_EDIT_REASONS = {
    5: "missing_id",
    6: "unknown_id",
    7: "unknown_column",
    8: "unknown_column",
}


@pytest.fixture
def edits(spark):
    return table(
        spark,
        schemas.EDITS,
        [
            (1, 9, "text_search", "old", "second", LATER),
            (2, 9, "text_search", "old", "first", None),
            (3, 2, "text_search", "Birch Reserve", None, BASE_TIMESTAMP),
            (4, 2, "pairing", None, "not json", BASE_TIMESTAMP),
            (5, None, "pairing", None, "x", BASE_TIMESTAMP),
            (6, 99, "pairing", None, "x", BASE_TIMESTAMP),
            (7, 1, "name", "Brut", "x", BASE_TIMESTAMP),
            (8, 1, None, None, "x", BASE_TIMESTAMP),
        ],
    )


def changed_rows(result):
    changed_df = result.catalog.filter("edited_columns > 0")
    return to_multiset(
        changed_df.select("id", "text_search", "pairing", "edited_columns")
    )


def test_applies_latest_edit(catalog, edits):
    result = apply_latest_edits(catalog, edits)
    assert changed_rows(result) == to_multiset(
        [(9, "second", None, 1), (2, None, "not json", 2)]
    )
    assert (
        collect_by_key(result.set_aside(), "edit_id", "reason") == INVALID_EDIT_REASONS
    )


def test_rejects_stale_edit(catalog, edits):
    result = apply_edits_if_current(catalog, edits)
    assert changed_rows(result) == to_multiset(
        [(9, "first", None, 1), (2, None, "not json", 2)]
    )
    assert collect_by_key(result.set_aside(), "edit_id", "reason") == {
        1: "stale_value",
        **INVALID_EDIT_REASONS,
    }
    other_columns = [
        name for name in catalog.columns if name not in ("text_search", "pairing")
    ]
    assert to_multiset(result.catalog.select(other_columns)) == to_multiset(
        catalog.select(other_columns)
    )
