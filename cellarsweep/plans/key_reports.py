"""Dry-run reports for deciding whether and how to run a search key rebuild."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import differs
from cellarsweep.functions.names import (
    KEY_SOURCE_PREFERRED,
    preferred_name_or_fallback,
    unique_name_or_fallback,
)
from cellarsweep.functions.text import fold, tidy, clean_or_null
from cellarsweep.operators.duplicates import flag_duplicate_values
from cellarsweep.operators.names import unique_or_compose
from cellarsweep.operators.reshape import aggregate_by_label
from cellarsweep.operators.sampling import stratified_sample
from cellarsweep.plans import wine
from cellarsweep.plans.search_keys import rebuild_search_keys


def rebuild_impact(catalog: DataFrame) -> DataFrame:
    """Count keys by source rule and change type: unchanged, filled, erased, respelled or replaced."""
    change_type = (
        F.when(F.equal_null("before", "after"), "unchanged")
        .when(F.isnull("before"), "filled")
        .when(F.isnull("after"), "erased")
        .when(fold("before") == F.lower("after"), "respelled")
        .otherwise("replaced")
    )
    return (
        rebuild_search_keys(catalog)
        .changes("deleted_at")
        .groupBy("source", change_type.alias("change"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("deleted_at").alias("deleted_rows"),
            F.min("id").alias("first_id"),
        )
    )


def search_key_collisions(catalog: DataFrame) -> DataFrame:
    """Find keys that still collide after a rebuild, as composed names are not checked for uniqueness."""
    producer_counts_df = (
        rebuild_search_keys(catalog)
        .changes(clean_or_null("winery_name").alias("producer"))
        .groupBy(F.col("after").alias("search_key"), "producer")
        .agg(
            F.count("after").alias("row_count"),
            F.count_if(F.col("source") == KEY_SOURCE_PREFERRED).alias("preferred_rows"),
            F.min("id").alias("first_id"),
        )
    )
    return (
        producer_counts_df.groupBy("search_key")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("preferred_rows").alias("preferred_rows"),
            F.count("producer").alias("producers"),
            F.min("first_id").alias("first_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def compare_key_rules(catalog: DataFrame) -> DataFrame:
    """Compare the coverage and uniqueness of the stored keys and each of the three key rules."""
    composed = F.col("composed")
    rules = {
        "stored": F.col("text_search"),
        "prefer": preferred_name_or_fallback("ws_name", composed),
        "unique": unique_name_or_fallback("ws_name", "is_dup", composed),
        "compose": composed,
    }
    keys_df = (
        wine.products(flag_duplicate_values(catalog, "ws_name"))
        .withColumn("composed", wine.composed_name())
        .select(*(key.alias(rule) for rule, key in rules.items()))
    )
    # The rules mostly agree, so shuffle each row once per distinct key rather than once per rule.
    key_counts_df = (
        keys_df.withColumn("key", F.explode(F.array_distinct(F.array(*rules))))
        .groupBy("key")
        .agg(*(F.count_if(F.col(rule) == F.col("key")).alias(rule) for rule in rules))
    )

    def build_metrics(row_count: Column) -> dict[str, Column]:
        return {
            "keyed_rows": F.zeroifnull(F.sum(row_count)),
            "distinct_keys": F.count_if(row_count > 0),
            "colliding_rows": F.zeroifnull(F.sum(F.when(row_count > 1, row_count))),
            "largest_group": F.zeroifnull(F.max(row_count)),
        }

    return aggregate_by_label(
        key_counts_df, "key_rule", {rule: build_metrics(F.col(rule)) for rule in rules}
    )


def build_legacy_keys(catalog: DataFrame) -> DataFrame:
    """Return the key built by legacy tools as ``after``, and whether the current rule ``differs``."""
    products_df = wine.products(flag_duplicate_values(catalog, "ws_name"))
    name_columns = ("ws_name", "winery_name", "name")
    products_df = unique_or_compose(
        products_df, *name_columns, null_as=wine.LEGACY_NULL, output="after"
    )
    products_df = unique_or_compose(products_df, *name_columns, output="today")
    is_affected = _has_missing_name() & differs("after", "today")
    return products_df.select("id", "after", is_affected.alias("differs"))


def find_null_artifact_keys(catalog: DataFrame) -> DataFrame:
    """Find stored keys with a stringified null for a missing name, and their replacements."""
    has_artifact = F.array_contains(F.split(tidy("text_search"), " "), wine.LEGACY_NULL)
    is_corrupted = (_has_missing_name() & has_artifact).alias("damaged")
    changes_df = rebuild_search_keys(catalog).changes(is_corrupted)
    return changes_df.filter("damaged").select("id", "before", "after")


def sample_changed_keys(
    catalog: DataFrame, samples_per_rule: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of the keys that would change, stratified by rule."""
    changed_df = (
        rebuild_search_keys(catalog).changes().filter(differs("before", "after"))
    )
    return stratified_sample(changed_df, "source", samples_per_rule, seed=seed).select(
        "source",
        "sample_no",
        F.col("stratum_rows").alias("changed_rows"),
        "id",
        "before",
        "after",
    )


def _has_missing_name() -> Column:
    return F.isnull("winery_name") | F.isnull("name")
