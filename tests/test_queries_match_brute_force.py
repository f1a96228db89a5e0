"""Check exact and approximate queries that are hard to express in SQL against brute force."""

import math
from collections import Counter
from itertools import combinations

import pytest

from cellarsweep.queries import key_jobs, key_reports, producers, profiles, tags
from tests.brute_force import (
    connected_components,
    composed,
    edit_distance,
    fold,
    group_by,
    loose,
    split_outside_brackets,
    tidy,
)
from tests.support import to_multiset, collect_by_key, read_stored_rows

pytestmark = [
    pytest.mark.usefixtures("eager_splitting"),
    pytest.mark.parametrize(
        "data_dir", ["sample_tables", "awkward_tables"], indirect=True
    ),
]


@pytest.fixture
def wines(data_dir):
    return read_stored_rows(data_dir, "wine")


def test_producer_spelling_clusters(spark, data_dir, wines):
    name_counts = Counter(
        fold(row["winery_name"]) for row in wines if tidy(row["winery_name"])
    )
    long_names = [name for name in name_counts if len(name) >= 8]
    edges = [pair for pair in combinations(long_names, 2) if edit_distance(*pair) == 1]
    expected = [
        (
            name,
            name_counts[name],
            min(component, key=lambda member: (-name_counts[member], member)),
            len(component),
        )
        for name, component in connected_components(name_counts, edges).items()
    ]
    assert edges
    assert to_multiset(
        producers.producer_spelling_clusters(spark, data_dir)
    ) == to_multiset(expected)


def test_settle_key_collisions(spark, data_dir, wines):
    rows_by_id = {row["id"]: row for row in wines if row["id"] > 0}
    keys = {
        wine_id: tidy(row["ws_name"]) or composed(row)
        for wine_id, row in rows_by_id.items()
    }
    switched_round = {
        wine_id: 0 for wine_id, row in rows_by_id.items() if not tidy(row["ws_name"])
    }
    for iteration in range(1, len(rows_by_id) + 2):
        key_counts = Counter(keys.values())
        for wine_id in [
            wine_id
            for wine_id in rows_by_id
            if wine_id not in switched_round and key_counts[keys[wine_id]] > 1
        ]:
            keys[wine_id], switched_round[wine_id] = (
                composed(rows_by_id[wine_id]),
                iteration,
            )
    expected = [
        (
            wine_id,
            key,
            switched_round.get(wine_id),
            key is not None and key_counts[key] > 1,
        )
        for wine_id, key in keys.items()
    ]
    assert to_multiset(
        key_reports.settle_key_collisions(spark, data_dir)
    ) == to_multiset(expected)


def test_unmapped_tags(spark, data_dir, wines):
    entries = [
        (row["entry_id"], fold(row["synonym"]), fold(row["label"]))
        for row in read_stored_rows(data_dir, "tag_synonyms")
        if tidy(row["synonym"]) and tidy(row["label"])
    ]
    known_tags = {
        "",
        *(fold(row["stop_tag"]) for row in read_stored_rows(data_dir, "tag_stop_list")),
    }
    known_tags.update(text for entry in entries for text in entry[1:])
    tag_counts = Counter(
        tag
        for row in wines
        for tag in {
            *map(fold, split_outside_brackets(row["vv_parings"])),
            fold(row["ws_paring"]),
        }
    )
    expected = []
    for tag in tag_counts.keys() - known_tags:
        distance, _, synonym = min(
            (edit_distance(tag, text), entry_id, text) for entry_id, text, _ in entries
        )
        suggestion = (synonym, distance) if distance <= 2 else (None, None)
        expected.append((tag, tag_counts[tag], *suggestion))
    assert to_multiset(tags.unmapped_tags(spark, data_dir)) == to_multiset(expected)


def test_make_search_keys_unique(spark, data_dir):
    rebuilt_keys = collect_by_key(
        key_jobs.rebuild_search_keys(spark, data_dir), "id", "after"
    )
    rows = sorted(key_reports.make_search_keys_unique(spark, data_dir).collect())
    assert [(row.id, row.base_key) for row in rows] == sorted(rebuilt_keys.items())

    seen_keys = set()
    for row in rows:
        assert row.suffixed == (row.base_key is not None and row.base_key in seen_keys)
        if row.suffixed:
            assert row.unique_key.startswith(f"{row.base_key} #")
        else:
            assert row.unique_key == row.base_key
        seen_keys.add(row.base_key)
    assert max(Counter(row.unique_key for row in rows if row.unique_key).values()) == 1


def test_sample_changes_for_review(spark, data_dir):
    changes = key_jobs.rebuild_search_keys(spark, data_dir).collect()
    changed_by_source = group_by(
        (row for row in changes if row.before != row.after), lambda row: row.source
    )
    sample = key_reports.sample_changes_for_review(spark, data_dir).collect()
    sampled_by_source = group_by(
        sorted(sample, key=lambda row: row.id), lambda row: row.source
    )
    assert sampled_by_source.keys() == changed_by_source.keys()
    for source, rows in sampled_by_source.items():
        assert [row.sample_no for row in rows] == list(
            range(1, min(100, len(changed_by_source[source])) + 1)
        )
        assert {row.changed_rows for row in rows} == {len(changed_by_source[source])}
        assert to_multiset(
            (row.id, source, row.before, row.after) for row in rows
        ) <= to_multiset(changed_by_source[source])


def test_approx_catalog_profile(spark, data_dir, wines):
    rows = profiles.approx_catalog_profile(spark, data_dir).collect()
    assert len(rows) == 5
    for row in rows:
        values = [
            wine[row.column_name] for wine in wines if wine[row.column_name] is not None
        ]
        lengths, distinct_count = sorted(map(len, values)), len(set(values))
        quantiles = {
            q: lengths[math.ceil(q * len(lengths)) - 1]
            for q in (0.49, 0.51, 0.985, 0.995)
        }
        assert (row.filled, row.max_length) == (len(values), lengths[-1])
        assert abs(row.distinct_values - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert quantiles[0.49] <= row.median_length <= quantiles[0.51]
        assert quantiles[0.985] <= row.p99_length <= quantiles[0.995]


def test_approx_frequent_names(spark, data_dir, wines):
    rows_by_column = group_by(
        profiles.approx_frequent_names(spark, data_dir).collect(), lambda row: row[0]
    )
    for column in ("winery_name", "ws_name", "ws_url"):
        counts = Counter(row[column] for row in wines if row[column] is not None)
        non_null_count = counts.total()
        frequent_values = {
            value for value, count in counts.items() if count >= 0.002 * non_null_count
        }
        assert frequent_values <= {row.raw_value for row in rows_by_column[column]}
        for row in rows_by_column[column]:
            assert row.filled == non_null_count
            assert counts[row.raw_value] >= 0.001 * non_null_count
            assert (
                abs(row.estimated_rows - counts[row.raw_value])
                <= 0.001 * non_null_count
            )
