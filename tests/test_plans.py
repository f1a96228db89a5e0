"""Check the physical plan properties that the core jobs rely on to scale."""

import re

import pytest

from cellarsweep import workspace
from cellarsweep.operators import selection
from cellarsweep.operators.joins import bloom_prefilter
from cellarsweep.plans import food_tags, runs, search_keys
from cellarsweep.queries.registry import discover_queries
from cellarsweep.sources.store import Version
from cellarsweep.sources.tables import Tables
from tests.support import simulate_cluster, ids

QUERIES = discover_queries()


@pytest.fixture
def stored(spark, sample_tables):
    return Tables(spark, sample_tables).catalog()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with simulate_cluster(spark):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, target, unread",
    [
        (search_keys.backfill_search_keys, "text_search", "vv_parings"),
        (food_tags.backfill_tags, "pairing", "winery_name"),
    ],
)
def test_backfills_push_down_filters_and_prune_columns_without_shuffle(
    stored, plan_of, job, target, unread
):
    plan = plan_of(job(stored).changes())
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        f"IsNull({target})" in pushed_filters and "GreaterThan(id,0)" in pushed_filters
    )
    assert unread not in plan
    assert "Exchange" not in plan + plan_of(job(stored).table())


def test_tags_are_split_once_in_scan_codegen_stage(stored, plan_of):
    plan = plan_of(food_tags.backfill_tags(stored).table())
    codegen_stage = "".join(re.findall(r"\[codegen id : 1\]\n(?:.+\n)+", plan))
    assert (
        codegen_stage.count("regexp_extract_all") == 1 and "lambda" not in codegen_stage
    )
    assert plan.count("crc32") == 1


def test_tag_rebuild_with_small_vocabulary_avoids_shuffle(
    spark, stored, plan_of, awkward_tables
):
    revision = food_tags.rebuild_tags(
        stored, Tables(spark, awkward_tables).vocabulary()
    )
    assert "Exchange" not in plan_of(revision.table())


@pytest.mark.parametrize(
    "job", [lambda df: search_keys.rebuild_search_keys(df).table(), runs.cleaned]
)
def test_full_catalog_jobs_join_once_on_id_without_python_udfs(stored, plan_of, job):
    plan = plan_of(job(stored))
    assert re.findall(r"Left keys \[\d\]: \[(\w+)", plan) == ["id"]
    assert "partial_count" in plan and plan.count(") Exchange") == 3
    assert not re.search("Python|Arrow|Window|Broadcast|Cartesian", plan)


def count_catalog_scans(plan: str) -> int:
    return plan.count("wine.parquet]")


def find_operators_above_catalog_scans(plan: str) -> list[str]:
    """Return the nearest join, aggregate or exchange downstream of each catalog scan."""
    nodes = re.findall(r"^([ :]*)(?:[+:]- )?(\w+).* \((\d+)\)$", plan, re.MULTILINE)
    scan_ids = re.findall(
        r"\((\d+)\) Scan parquet.*\n.*\n.*\nLocation.*wine.parquet]", plan
    )
    barrier_by_indent, operators = {}, []
    for indent, operator, node_id in nodes:
        is_barrier = re.search("Join|Aggregate|Exchange", operator)
        barrier_by_indent[len(indent)] = (
            operator if is_barrier else barrier_by_indent.get(len(indent) - 3)
        )
        operators += [barrier_by_indent[len(indent)]] * (node_id in scan_ids)
    return operators


@pytest.mark.parametrize("name", ["backfill_search_keys", "backfill_tags"])
def test_registered_backfills_write_in_one_pass_without_shuffle(
    spark, sample_tables, plan_of, monkeypatch, name
):
    written_dfs, original_write = [], Version.write
    monkeypatch.setattr(
        Version,
        "write",
        lambda *args: (written_dfs.append(args[2]), original_write(*args)),
    )
    result = QUERIES[name](spark, sample_tables)
    plans = "".join(map(plan_of, [*written_dfs, result]))
    assert count_catalog_scans(plans) == 1 and "Exchange" not in plans


@pytest.mark.parametrize(
    "name",
    [
        "rebuild_search_keys",
        "rebuild_search_keys_ignoring_case",
        "repair_duplicate_keys",
        "repair_duplicate_keys_by_size",
        "backfill_search_keys_by_range",
        "rebuild_keys_with_rejects",
        "rebuild_tags_with_vocabulary",
        "merge_feed",
        "apply_updates",
    ],
)
def test_persisted_job_result_is_not_recomputed(spark, sample_tables, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_tables))
    assert count_catalog_scans(plan) == 0
    assert not re.search("Aggregate|Join|Exchange|RLIKE|regexp", plan)


@pytest.mark.parametrize(
    "name, scans", [("run_summary", 3), ("key_job_entry_point", 5)]
)
def test_reports_have_expected_catalog_scan_count(
    spark, sample_tables, plan_of, name, scans
):
    assert count_catalog_scans(plan_of(QUERIES[name](spark, sample_tables))) == scans


def test_preview_filters_full_catalog_scan_with_broadcast_join(
    spark, sample_tables, plan_of
):
    plan = plan_of(QUERIES["preview_key_rebuild"](spark, sample_tables))
    is_bounded = [
        "LessThanOrEqual(id" in filters
        for filters in re.findall("PushedFilters.*", plan)
    ]
    scans = zip(find_operators_above_catalog_scans(plan), is_bounded, strict=True)
    assert [operator for operator, bounded in scans if not bounded] == [
        "BroadcastHashJoin"
    ]


def test_incremental_rebuild_does_not_shuffle_catalog(
    spark, sample_tables, plan_of, monkeypatch
):
    captured_dfs = []
    original_write_and_read = workspace.write_and_read
    monkeypatch.setattr(
        workspace,
        "write_and_read",
        lambda *args: captured_dfs.append(args[0]) or original_write_and_read(*args),
    )
    captured_dfs.append(QUERIES["incremental_key_rebuild"](spark, sample_tables))
    operators = [
        operator
        for df in captured_dfs
        for operator in find_operators_above_catalog_scans(plan_of(df))
    ]
    assert operators == ["BroadcastHashJoin"] * 2


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = ids(
        bloom_prefilter(
            spark.range(-50_000, 50_000), spark.range(-9_000, 9_000, 9), ["id"]
        )
    )
    assert (
        set(range(-9_000, 9_000, 9)) <= set(candidate_ids)
        and len(candidate_ids) < 2_020
    )


def test_large_limit_avoids_single_partition(spark, plan_of):
    limit = selection.TOP_K_ROWS + 7
    with simulate_cluster(spark):
        limited_df = selection.first_matches(spark.range(90_000, 0, -3), "id", limit)
    assert not re.search("TakeOrdered|Limit|SinglePartition", plan_of(limited_df))
    assert ids(limited_df) == list(range(3, 3 * limit + 1, 3))
