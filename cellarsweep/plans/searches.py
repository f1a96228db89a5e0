"""Evaluate search key quality by replaying the search log against active products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.text import fold, is_blank, words
from cellarsweep.operators.containment import containment_join
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.reshape import aggregate_by_label
from cellarsweep.plans.search_keys import rebuild_search_keys
from cellarsweep.workspace import materialize

KEY_SETS = ("stored", "rebuilt")


def lookup_hit_rate(catalog: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count searches with zero, one or multiple exact matches, for both stored and rebuilt keys."""
    key_counts_df = (
        _active_search_keys(catalog)
        .withColumn("text", F.explode(F.array_distinct(F.array(*KEY_SETS))))
        .groupBy("text")
        .agg(
            *(F.count_if(F.col(name) == F.col("text")).alias(name) for name in KEY_SETS)
        )
    )
    hits_df = (
        _normalize_lookups(lookups)
        .groupBy("text")
        .count()
        .join(key_counts_df, "text", "left")
    )

    def count_searches(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def build_metrics(hits: Column) -> dict[str, Column]:
        return {
            "lookups": count_searches(hits >= 0),
            "no_hit": count_searches(hits == 0),
            "one_hit": count_searches(hits == 1),
            "many_hits": count_searches(hits > 1),
        }

    metrics_by_key_set = {name: build_metrics(F.zeroifnull(name)) for name in KEY_SETS}
    return aggregate_by_label(hits_df, "key_set", metrics_by_key_set)


def search_keys_by_words(catalog: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each search, count the rebuilt keys that contain all of its words.

    ``best_id`` identifies the shortest match. Word sets are deduplicated on both sides of the join.
    """
    searches_df = materialize(
        _normalize_lookups(lookups).select("lookup_id", words("text").alias("query"))
    )
    keys_df = materialize(
        _active_search_keys(catalog)
        .groupBy(F.array_join(words("rebuilt"), " ").alias("words"))
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .withColumn("words", words("words"))
    )
    matches_df = (
        containment_join(searches_df.select("query").distinct(), keys_df, "id")
        .groupBy("query", F.size("words").alias("length"))
        .agg(F.sum("holders").alias("holders"), F.min("id").alias("id"))
        .groupBy("query")
        .agg(
            F.sum("holders").alias("matches"), F.min_by("id", "length").alias("best_id")
        )
    )
    results_df = salted_join(
        searches_df, matches_df, ["query"], "left", spread_by="lookup_id"
    )
    return results_df.select(
        "lookup_id", F.zeroifnull("matches").alias("matches"), "best_id"
    )


def _normalize_lookups(lookups: DataFrame) -> DataFrame:
    non_blank_df = lookups.filter(~is_blank("query_text"))
    return non_blank_df.select("lookup_id", fold("query_text").alias("text")).distinct()


def _active_search_keys(catalog: DataFrame) -> DataFrame:
    active_df = (
        rebuild_search_keys(catalog)
        .changes("deleted_at")
        .filter(F.isnull("deleted_at"))
    )
    return active_df.select(
        "id", fold("before").alias("stored"), F.lower("after").alias("rebuilt")
    )
