"""Test that publishing a catalog version shuffles full rows at most once."""

import re

import pytest

from cellarsweep.operators import joins
from cellarsweep.operators.duplicates import with_group_size
from cellarsweep.queries import key_jobs
from cellarsweep.sources.store import Version
from tests.support import simulate_cluster, to_multiset, table


def count_full_row_shuffles(spark, capsys, query, data_dir: str) -> list[int]:
    """Count the full-row shuffles in the physical plan of each catalog that a query writes."""
    counts, original_write = [], Version.write

    def explain_and_write(version, name, df, *options):
        if "vv_parings" in df.columns:
            df.explain("formatted")
            plan = capsys.readouterr().out
            counts.append(len(re.findall(r"\) Exchange\nInput.*vv_parings", plan)))
        original_write(version, name, df, *options)

    with pytest.MonkeyPatch.context() as patch, simulate_cluster(spark):
        patch.setattr(Version, "write", explain_and_write)
        query(spark, data_dir)
    return counts


def test_each_live_rollout_run_shuffles_catalog_once(spark, capsys, awkward_tables):
    query = key_jobs.key_job_entry_point
    assert count_full_row_shuffles(spark, capsys, query, awkward_tables) == [1, 1, 1]


def test_group_size_handles_small_and_large_groups_with_duplicate_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)
    expected = [
        *((n, "a", "x", 5, 1) for n in (1, 2, 3, 4, 4)),
        *((n, "a", "", 2, 3) for n in (3, 9)),
        *((n, "a", None, None, None) for n in (1, 7)),
        (2, "", "a", None, None),
    ]
    df = table(
        spark, "id BIGINT, one STRING, two STRING", [row[:3] for row in expected]
    )
    result_df = with_group_size(df, ["one", "two"])
    assert to_multiset(
        result_df.select(*df.columns, "group_size", "first_member")
    ) == to_multiset(expected)


def test_rebuild_edits_and_undo_each_shuffle_catalog_once(
    spark, capsys, awkward_tables
):
    assert count_full_row_shuffles(
        spark, capsys, key_jobs.undo_key_rebuild, awkward_tables
    ) == [1, 1, 1]
