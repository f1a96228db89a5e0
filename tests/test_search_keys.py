import pytest
from pyspark.sql import functions as F

from cellarsweep.operators import selection
from cellarsweep.operators.changes import exceeds_max_length
from cellarsweep.operators.duplicates import (
    find_duplicate_groups,
    find_duplicate_values,
)
from cellarsweep.operators.revision import Totals
from cellarsweep.operators.selection import project_inputs
from cellarsweep.plans import wine
from cellarsweep.plans.key_collisions import (
    make_search_keys_unique,
    settle_key_collisions,
)
from cellarsweep.plans.search_keys import (
    backfill_search_keys,
    backfill_search_keys_by_range,
    rebuild_search_keys,
    repair_duplicate_keys,
    worker_totals,
)
from cellarsweep.sources import schemas
from tests.support import to_multiset, collect_by_key, make_catalog_df, ids, table

OWN = "ws_name"
SHARED = "winery+name(ws_name_dup)"
BLANK = "winery+name(ws_name_blank)"
EXPECTED_REBUILT_KEYS = [
    (1, OWN, "Alder Brut NV"),
    (2, SHARED, "Birch Reserve 2018"),
    (3, SHARED, "BIRCH Reserve 2019"),
    (4, SHARED, "Cedar Rouge"),
    (5, SHARED, "Cedar Blanc"),
    (6, SHARED, "Cedar"),
    (7, SHARED, "Cedar Rosé"),
    (8, BLANK, "Dune Syrah"),
    (9, BLANK, None),
    (10, BLANK, "Merlot"),
    (11, BLANK, "Brut"),
    (12, OWN, "Elm Estate"),
    (13, OWN, "Elm Estate"),
    (14, SHARED, "Fir White"),
]


def collect_totals(revision) -> Totals:
    return Totals(*revision.totals().first())


def test_rebuild_search_keys(catalog):
    revision = rebuild_search_keys(catalog)
    assert to_multiset(
        revision.changes().select("id", "source", "after")
    ) == to_multiset(EXPECTED_REBUILT_KEYS)
    assert collect_totals(revision) == Totals(14, 14, 0, last_id=14, duplicate_keys=3)


def test_rebuild_updates_only_key_column_and_may_set_it_to_null(catalog):
    rebuilt_df = rebuild_search_keys(catalog).table()
    assert rebuilt_df.columns == catalog.columns
    assert to_multiset(rebuilt_df.drop("text_search")) == to_multiset(
        catalog.drop("text_search")
    )
    assert collect_by_key(rebuilt_df, "id", "text_search") == {
        0: None,
        **{wine_id: key for wine_id, _, key in EXPECTED_REBUILT_KEYS},
    }


def test_union_of_adjacent_id_ranges_matches_full_rebuild(catalog):
    range_dfs = [
        rebuild_search_keys(catalog, *bounds).changes()
        for bounds in [(0, 2), (2, 5), (5, None)]
    ]
    full_df = rebuild_search_keys(catalog).changes()
    assert to_multiset(range_dfs[0]) + to_multiset(range_dfs[1]) + to_multiset(
        range_dfs[2]
    ) == to_multiset(full_df)
    assert ids(rebuild_search_keys(catalog, start_id=None, end_id=1).changes()) == [
        0,
        1,
    ]


@pytest.mark.parametrize("job", [rebuild_search_keys, backfill_search_keys])
def test_null_as_replaces_null_name_with_placeholder(catalog, job):
    assert (
        collect_by_key(job(catalog, null_as="None").changes(), "id", "after")[11]
        == "None Brut"
    )


def test_backfill_search_keys(catalog):
    revision = backfill_search_keys(catalog)
    assert collect_by_key(revision.changes(), "id", "after") == {
        1: "Alder Brut NV",
        3: "Birch Reserve",
        4: "Cedar Cuvée",
        7: "Cedar Cuvée",
        8: "Dune Syrah",
        10: "Merlot",
        11: "Brut",
        12: "Elm Estate",
        13: "Elm Estate",
        14: "Shared Zero",
    }
    assert collect_totals(revision) == Totals(
        10, 10, 0, last_id=14, duplicate_keys=None
    )


def test_backfill_by_range_reports_totals_for_every_worker(spark, catalog):
    bounds = [("b", 0, 7), ("a", 3, 10), ("idle", 4, 6), ("open", 12, None)]
    ranges_df = table(spark, schemas.WORKER_RANGES, bounds)
    revision = backfill_search_keys_by_range(catalog, ranges_df)
    assert to_multiset(worker_totals(revision.applied(), ranges_df)) == to_multiset(
        [
            ("b", 4, 4, 0, 7),
            ("a", 2, 2, 0, 10),
            ("idle", 0, 0, 0, 4),
            ("open", 2, 2, 0, 14),
        ]
    )
    assert ids(revision.table().filter(F.isnull("text_search"))) == [0, 11, 12]


def test_finds_duplicate_groups_and_values(catalog):
    assert to_multiset(find_duplicate_groups(catalog, wine.GROUP_KEY)) == to_multiset(
        [
            (" ", "", "u4", 2),
            ("Birch", "Birch Reserve", "u2", 2),
            ("Cedar", "Cedar Cuvée", "u3", 3),
        ]
    )
    assert to_multiset(find_duplicate_values(catalog, "ws_name")) == to_multiset(
        [("Birch Reserve", 2), ("Cedar Cuvée", 4), ("Shared Zero", 2)]
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [2, 3, 4, 5, 6, 9, 10]),
        ({"min_count": 1}, [2, 3, 4, 5, 6, 9, 10]),
        ({"min_count": 3}, [4, 5, 6]),
        ({"max_count": 2}, [2, 3, 9, 10]),
        ({"max_count": 0}, []),
        ({"start_id": 2, "end_id": 4}, [3, 4]),
    ],
)
def test_repair_duplicate_keys(catalog, options, expected):
    revision = repair_duplicate_keys(catalog, **options)
    assert to_multiset(
        revision.changes().select("id", "source", "after")
    ) == to_multiset(
        (wine_id, "winery+name(force)", key)
        for wine_id, _, key in EXPECTED_REBUILT_KEYS
        if wine_id in expected
    )
    totals = collect_totals(revision)
    assert (totals.updated, totals.duplicate_keys) == (len(expected), 3)


@pytest.mark.parametrize("top_k_rows", [0, 1000])
def test_limit_stops_scan_at_last_match(catalog, monkeypatch, top_k_rows):
    monkeypatch.setattr(selection, "TOP_K_ROWS", top_k_rows)
    revision = repair_duplicate_keys(catalog)
    assert ids(revision.limited(3).changes()) == [2, 3, 4]
    assert collect_totals(revision.limited(3)) == Totals(
        4, 3, 0, last_id=4, duplicate_keys=3
    )
    assert collect_totals(revision.limited(99)) == Totals(
        14, 7, 0, last_id=14, duplicate_keys=3
    )
    assert collect_totals(revision.limited(0)) == Totals(
        0, 0, 0, last_id=0, duplicate_keys=3
    )
    with pytest.raises(ValueError, match="negative"):
        revision.limited(-1)


def test_rejected_rows_keep_existing_key_and_do_not_count_towards_limit(catalog):
    revision = rebuild_search_keys(catalog).rejecting(
        {"no_key": F.isnull, "long": exceeds_max_length(13)}
    )
    assert collect_by_key(revision.rejects(), "id", "error") == {
        2: "long",
        3: "long",
        9: "no_key",
    }
    assert collect_by_key(revision.table(), "id", "text_search")[9] == "old"
    assert collect_totals(revision)[:3] == (14, 11, 3)
    assert collect_totals(revision.limited(2))[:4] == (4, 2, 2, 4)


def test_error_lists_missing_input_columns(catalog):
    with pytest.raises(ValueError, match="vintage, colour"):
        project_inputs(catalog, ["id", "vintage", "colour"])


def test_generated_suffix_does_not_collide_with_existing_keys(spark):
    names = ["Red", "Red", "Red #2", "Red ##2", "Red #2", "Red #99999999999999999999"]
    df = make_catalog_df(
        spark,
        [{"id": wine_id, "name": name} for wine_id, name in enumerate(names, start=1)],
    )
    keys = collect_by_key(make_search_keys_unique(df), "id", "unique_key")
    assert keys == {
        1: "Red",
        2: "Red ###2",
        3: "Red #2",
        4: "Red ##2",
        5: "Red #2 #5",
        6: names[5],
    }


def test_long_collision_chain_converges(spark):
    chain_rows = [
        {"id": n, "ws_name": f"k{n}", "name": f"k{n + 1}"} for n in range(1, 21)
    ]
    trigger_row = {"id": 50, "name": "k1"}
    swapped_rows = [
        {"id": 60, "ws_name": "p", "name": "q"},
        {"id": 61, "ws_name": "q", "name": "p"},
    ]
    resolved_df = settle_key_collisions(
        make_catalog_df(spark, [*chain_rows, trigger_row, *swapped_rows])
    )
    expected = {**{n: n for n in range(1, 21)}, 50: 0, 60: None, 61: None}
    assert collect_by_key(resolved_df, "id", "switched_round") == expected
