"""Test the operators that handle key skew and long chains, using small data in many partitions."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from cellarsweep.operators import components, conditional_edits, joins
from cellarsweep.operators.chains import find_chain_ends, find_reachable_nodes
from cellarsweep.operators.ordered import (
    CHUNK_COL,
    split_into_chunks,
    with_following_totals,
    with_preceding_totals,
)
from cellarsweep.operators.profiles import find_frequent_values
from cellarsweep.operators.sampling import stratified_sample
from cellarsweep.queries import updates, updates_sql
from tests.brute_force import connected_components
from tests.support import (
    simulate_cluster,
    assert_matches_sql,
    to_multiset,
    collect_by_key,
    ids,
    session_settings,
    table,
)

EDGES = "node BIGINT, next BIGINT"


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with simulate_cluster(spark):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a third null, the rest uniform."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(90_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = table(
        spark, "key BIGINT, value STRING", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, ["key"], how))


def test_salted_join_distributes_hot_keys_across_all_partitions(skewed):
    key_counts_df = skewed.groupBy("key").count()
    joined_df = joins.salted_join(
        skewed, key_counts_df, ["key"], "left", spread_by="id"
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pylist()
    for hot_key in (0, None):
        partition_counts = Counter(row["task"] for row in rows if row["key"] == hot_key)
        assert len(partition_counts) == 4
        assert max(partition_counts.values()) < partition_counts.total() / 2


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="repeated rows"):
        joins.salted_join(skewed, skewed, ["key"], "full", spread_by="id")
    with pytest.raises(ValueError, match="same types"):
        joins.salted_join(
            skewed, table(spark, "key INT", [(0,)]), ["key"], spread_by="id"
        )


def test_fits_broadcast_compares_size_to_threshold(spark):
    assert not joins.fits_broadcast(spark.range(10))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert joins.fits_broadcast(spark.range(10))
        assert not joins.fits_broadcast(spark.range(10**6))
        assert not joins.fits_broadcast(
            spark.range(10**12).join(spark.range(10**12), "id")
        )


def test_running_totals_span_chunk_boundaries(spark):
    rng = random.Random(5)
    groups = (rng.choice([None, "hot", "hot", f"g{n}"]) for n in range(400))
    records = [(group, n, rng.randrange(9)) for n, group in enumerate(groups)]
    chunked_df = split_into_chunks(
        table(spark, "g STRING, n BIGINT, x BIGINT", records), ["g"], ["n"]
    )
    assert chunked_df.filter("g = 'hot'").select(CHUNK_COL).distinct().count() > 1

    preceding_df = with_preceding_totals(
        chunked_df, ["g"], ["n"], total=(F.sum, F.col("x"))
    )
    following_df = with_following_totals(
        chunked_df, ["g"], ["n"], following=(F.min, F.col("n"))
    )
    expected_totals, expected_following = {}, {}
    for group in {record[0] for record in records}:
        _, positions, values = zip(
            *(record for record in records if record[0] == group)
        )
        expected_totals.update(zip(positions, [None, *accumulate(values)]))
        expected_following.update(pairwise([*positions, None]))
    assert collect_by_key(preceding_df, "n", "total") == expected_totals
    assert collect_by_key(following_df, "n", "following") == expected_following


def test_key_history_handles_id_spanning_chunks(spark, awkward_tables):
    history = updates.search_key_history(spark, awkward_tables).toArrow()
    assert_matches_sql(history, updates_sql.SEARCH_KEY_HISTORY, awkward_tables)


def test_conditional_edits_match_sql_above_fold_limit(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(conditional_edits, "EDITS_PER_FOLD", 4)
    result = updates.apply_updates_if_current(spark, awkward_tables).toArrow()
    assert_matches_sql(result, updates_sql.APPLY_UPDATES_IF_CURRENT, awkward_tables)


def test_connected_components_on_chains_stars_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_BLOCK", 10)
    rng = random.Random(7)
    nodes = rng.sample(range(-(2**40), 2**40), 500)
    edges = [
        *pairwise(nodes[:60]),
        *((max(nodes[60:200]), node) for node in nodes[60:200]),
        *(tuple(rng.choices(nodes[200:], k=2)) for _ in range(150)),
    ]
    components_df = components.connected_components(
        table(spark, "a BIGINT, b BIGINT", edges * 2), "a", "b"
    )
    roots = {
        node: min(cluster)
        for node, cluster in connected_components(nodes, edges).items()
    }
    assert collect_by_key(components_df, "node", "component") == {
        n: root for n, root in roots.items() if n != root
    }


def test_reachability_handles_merging_chains_and_cycles(spark):
    edges_df = table(spark, EDGES, [*pairwise(range(12)), (11, 3), (20, 9), (30, 31)])
    reachable_df = find_reachable_nodes(
        table(spark, "node BIGINT", [(0,), (20,), (20,), (40,)]), edges_df
    )
    expected = {**{n: n for n in range(9)}, 20: 0, 9: 1, 10: 2, 11: 3, 40: 0}
    assert collect_by_key(reachable_df, "node", "distance") == expected


@pytest.mark.parametrize("length", [1, 4, 7])
def test_find_chain_ends_distinguishes_long_chains_from_cycles(spark, length):
    edges_df = table(
        spark, EDGES, [*pairwise(range(length + 1)), (50, 51), (51, 52), (52, 51)]
    )
    cycle_rows = [(node, None, None) for node in (50, 51, 52)]
    chain_rows = [(node, length, length - node) for node in range(length)]
    assert to_multiset(find_chain_ends(edges_df)) == to_multiset(
        chain_rows + cycle_rows
    )


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(50_000).withColumn(
        "kind", F.when(F.col("id") < 30, "few").otherwise("many")
    )
    sampled_ids = ids(stratified_sample(df, "kind", 400))
    assert sampled_ids == ids(stratified_sample(df.orderBy(F.desc("id")), "kind", 400))
    assert sampled_ids[:30] == list(range(30)) and len(set(sampled_ids)) == 430
    assert all(
        70 < count < 130
        for count in Counter(n // 12_500 for n in sampled_ids[30:]).values()
    )


def test_finds_frequent_values_when_sketches_overflow(spark):
    bucket = F.col("id") % 10_000
    value = (
        F.when(bucket < 20, "just frequent")
        .when(bucket < 29, "just rare")
        .when(bucket < 3_000, "hot")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(400_000, numPartitions=5).select(value.alias("value"))
    estimates = collect_by_key(
        find_frequent_values(df, ["value"]), "raw_value", "estimated_rows"
    )
    assert estimates == pytest.approx({"just frequent": 800, "hot": 118_840}, abs=400)
