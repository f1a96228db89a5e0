"""Reports on exact and near duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import most_frequent
from cellarsweep.functions.text import normalize_or_null, is_blank, loose, tidy, words
from cellarsweep.operators.joins import join_pair_values
from cellarsweep.operators.reshape import aggregate_by_label
from cellarsweep.operators.selection import filter_complete_keys, has_complete_key
from cellarsweep.operators.set_similarity import jaccard_self_join
from cellarsweep.plans import wine
from cellarsweep.plans.consolidation import duplicate_clusters
from cellarsweep.plans.search_keys import rebuild_search_keys
from cellarsweep.workspace import materialize


def summarize_duplicate_group_sizes(catalog: DataFrame) -> DataFrame:
    """Count, per group size, the rows that the repair would leave without a unique key."""
    is_unresolved = F.isnull("composed") | (F.col("count") > 1)
    groups_df = (
        filter_complete_keys(catalog, wine.GROUP_KEY)
        .groupBy(*wine.GROUP_KEY, wine.composed_name().alias("composed"))
        .count()
        .groupBy(*wine.GROUP_KEY)
        .agg(
            F.sum("count").alias("group_size"),
            F.sum(F.when(is_unresolved, F.col("count")).otherwise(0)).alias(
                "unresolved"
            ),
        )
        .filter(F.col("group_size") > 1)
    )
    return groups_df.groupBy("group_size").agg(
        F.count("*").alias("group_count"),
        F.sum("group_size").alias("member_rows"),
        F.sum("unresolved").alias("unresolved_rows"),
        F.count_if(F.col("unresolved") == 0).alias("resolved_groups"),
    )


def find_name_variants(catalog: DataFrame) -> DataFrame:
    """Find preferred names with variants that differ only in case, whitespace or accents."""
    variants_df = (
        catalog.filter(~is_blank("ws_name"))
        .groupBy("ws_name")
        .agg(F.count("*").alias("uses"), F.min("id").alias("first_id"))
        .withColumn("loose_form", loose("ws_name"))
    )
    return (
        variants_df.groupBy("loose_form")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("uses").alias("row_count"),
            F.count("*").alias("spellings"),
            F.count_if(F.col("uses") == 1).alias("missed_rows"),
            most_frequent("ws_name", "uses", ties="first_id").alias("main_spelling"),
        )
        .filter(F.col("spellings") > 1)
        .drop("loose_form")
    )


def find_soft_delete_duplicates(catalog: DataFrame) -> DataFrame:
    """Find active products whose preferred name is shared only with soft-deleted rows."""
    active_id = F.when(F.isnull("deleted_at"), F.col("id"))
    single_active_df = (
        catalog.filter(~is_blank("ws_name"))
        .groupBy("ws_name")
        .agg(
            F.min(active_id).alias("id"),
            F.count(active_id).alias("live"),
            F.count("deleted_at").alias("deleted_sharers"),
        )
        .filter((F.col("live") == 1) & (F.col("deleted_sharers") > 0))
    )
    affected_df = wine.products(catalog).drop("ws_name").join(single_active_df, "id")
    return affected_df.select(
        "id",
        "deleted_sharers",
        wine.composed_name().alias("key_now"),
        tidy("ws_name").alias("key_if_purged"),
    )


def find_conflicting_source_urls(catalog: DataFrame) -> DataFrame:
    """Find URLs with multiple producers or preferred names (bad matches or renamed listings)."""
    normalized_names = F.array(
        normalize_or_null("winery_name"), normalize_or_null("ws_name")
    )
    value_counts_df = (
        catalog.filter(~is_blank("ws_url"))
        .select("ws_url", F.posexplode(normalized_names).alias("field", "value"))
        .groupBy("ws_url", "field", "value")
        .count()
    )
    is_producer = F.col("field") == 0
    producer = F.when(is_producer, F.col("value"))
    return (
        value_counts_df.groupBy("ws_url")
        .agg(
            F.sum(F.when(is_producer, F.col("count"))).alias("row_count"),
            F.count(producer).alias("producers"),
            F.count(F.when(~is_producer, F.col("value"))).alias("ws_names"),
            most_frequent(producer, "count").alias("main_producer"),
        )
        .filter(F.greatest("producers", "ws_names") > 1)
    )


def find_near_duplicate_names(catalog: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find similar pairs of composed names by Jaccard similarity of their words.

    Each name is represented by its lowest id.
    """
    lowercase_name = F.lower(wine.composed_name()).alias("name")
    names_df = catalog.groupBy(lowercase_name).agg(F.min("id").alias("id"))
    return jaccard_self_join(names_df, "id", words("name"), threshold)


def evaluate_duplicate_rules(catalog: DataFrame, labeled_pairs: DataFrame) -> DataFrame:
    """Compute each duplicate rule's confusion matrix, precision and recall against majority labels."""
    ordered_ids = F.least("left_id", "right_id"), F.greatest("left_id", "right_id")
    pairs_df = materialize(
        labeled_pairs.filter(F.col("left_id") != F.col("right_id"))
        .groupBy(*ordered_ids)
        .agg(F.count_if("same_wine") - F.count_if(~F.col("same_wine")))
        .toDF("left_id", "right_id", "lead")
        .filter(F.col("lead") != 0)
    )
    # A rule treats two rows as duplicates if its expression gives both the same non-null value.
    rules = {
        "group": F.when(has_complete_key(wine.GROUP_KEY), F.struct(*wine.GROUP_KEY)),
        "ws_name": F.nullif("ws_name", F.lit("")),
        "search_key": F.when(F.col("id") > 0, F.col("text_search")),
        "cluster": F.col("cluster_id"),
    }
    clustered_df = (
        rebuild_search_keys(catalog).table().join(duplicate_clusters(catalog), "id")
    )
    rule_values = F.struct(*(value.alias(rule) for rule, value in rules.items())).alias(
        "values"
    )
    pair_values_df = join_pair_values(
        pairs_df, materialize(clustered_df.select("id", rule_values)), "values"
    )

    def build_metrics(rule: str) -> dict[str, Column]:
        is_predicted = F.coalesce(
            F.col("left")[rule] == F.col("right")[rule], F.lit(False)
        )
        is_duplicate = F.col("lead") > 0
        true_positives = F.count_if(is_predicted & is_duplicate)
        return {
            "true_pos": true_positives,
            "false_pos": F.count_if(is_predicted & ~is_duplicate),
            "false_neg": F.count_if(~is_predicted & is_duplicate),
            "true_neg": F.count_if(~is_predicted & ~is_duplicate),
            "pair_precision": F.try_divide(true_positives, F.count_if(is_predicted)),
            "pair_recall": F.try_divide(true_positives, F.count_if(is_duplicate)),
        }

    return aggregate_by_label(
        pair_values_df, "duplicate_rule", {rule: build_metrics(rule) for rule in rules}
    )
