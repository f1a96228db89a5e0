"""Reports on the catalog's food tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.json_text import from_json_list
from cellarsweep.functions.tags import (
    lowercase_tags,
    open_brackets,
    distinct_lowercase_tags,
)
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.reshape import unnest, unnest_with_position
from cellarsweep.operators.tags import split_top_level
from cellarsweep.operators.vocabulary import Vocabulary
from cellarsweep.plans import wine
from cellarsweep.plans.food_tags import tags_by_source
from cellarsweep.workspace import materialize, materialize_with_metric


def explode_listed_tags(catalog: DataFrame) -> DataFrame:
    """Explode ``vv_parings`` into one row per tag.

    ``unclosed`` flags tags where an unclosed parenthesis consumed the rest of the list.
    """
    exploded_df = unnest_with_position(
        split_top_level(catalog, "vv_parings"), "tags", "tag", "id"
    )
    return exploded_df.withColumn(
        "unclosed", F.col("tag").contains("(") & (open_brackets("tag") > 0)
    )


def tag_source_agreement(catalog: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each tag's occurrences per source and compute how often "vv" confirms "ws"."""
    tag_sets_df = tags_by_source(catalog, vocabulary).select(
        distinct_lowercase_tags("vv").alias("vv"),
        distinct_lowercase_tags("ws").alias("ws"),
    )
    exploded_df = unnest_with_position(
        tag_sets_df,
        F.array_union("vv", "ws"),
        "tag",
        "ws",
        F.size("vv").alias("vv_count"),
    )
    in_vv = F.col("pos") <= F.col("vv_count")
    in_ws = F.array_contains("ws", F.col("tag"))
    counts_df = exploded_df.groupBy("tag").agg(
        F.count_if(in_vv).alias("vv_wines"),
        F.count_if(in_ws).alias("ws_wines"),
        F.count_if(in_vv & in_ws).alias("both_wines"),
        F.count_if(in_ws & (F.col("vv_count") > 0)).alias("comparable_wines"),
    )
    return counts_df.withColumn(
        "confirm_rate", F.try_divide("both_wines", "comparable_wines")
    )


def tag_cooccurrence(
    catalog: DataFrame, vocabulary: Vocabulary, min_wines: int = 5
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_wines`` products, with their ``lift``.

    Pairs are generated within each distinct tag list, once for all products that share it. Tags
    that do not reach ``min_wines`` on their own are pruned first.
    """
    tagged_df = wine.with_tags(wine.products(catalog), vocabulary)
    tag_lists_df, tagged_wine_count = materialize_with_metric(
        tagged_df.groupBy(F.sort_array(lowercase_tags("tags")).alias("tags")).agg(
            F.min("id").alias("list_id"), F.count("*").alias("wines")
        ),
        F.sum(F.when(F.size("tags") > 0, F.col("wines"))),
    )
    exploded_df = unnest(tag_lists_df, "tags", "tag", "list_id", "wines")
    tag_counts_df = exploded_df.groupBy("tag").agg(F.sum("wines").alias("reach"))
    frequent_tags_df = materialize(tag_counts_df.filter(F.col("reach") >= min_wines))
    subsequent_tags = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pairs_df = (
        salted_join(exploded_df, frequent_tags_df, ["tag"], spread_by="list_id")
        .groupBy("list_id", "wines")
        .agg(F.sort_array(F.collect_list(F.struct("tag", "reach"))).alias("tags"))
        .select("wines", "tags", F.posexplode("tags").alias("place", "a"))
        .select("wines", "a", F.explode(subsequent_tags).alias("b"))
    )
    support_product = F.max(F.col("a.reach").cast("double") * F.col("b.reach"))
    lift = F.sum("wines").cast("double") * (tagged_wine_count or 0) / support_product
    return (
        pairs_df.groupBy(F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"))
        .agg(F.sum("wines").alias("wines"), lift.alias("lift"))
        .filter(F.col("wines") >= min_wines)
    )


def audit_stored_pairings(catalog: DataFrame) -> DataFrame:
    """Classify each stored list as invalid, stale or current, and count missing and extra tags."""
    tag_lists_df = wine.with_tags(
        catalog.filter(F.isnotnull("pairing")), output="fresh"
    ).select("id", "fresh", from_json_list("pairing").alias("stored"))
    is_valid = F.isnotnull("stored")
    expected_tags = lowercase_tags("fresh")
    stored_tags = lowercase_tags("stored")
    status = F.when(~is_valid, "invalid").when(
        F.col("stored") == F.col("fresh"), "current"
    )
    return tag_lists_df.select(
        "id",
        status.otherwise("stale").alias("status"),
        F.when(is_valid, F.size(F.array_except(expected_tags, stored_tags))).alias(
            "missing"
        ),
        F.when(is_valid, F.size(F.array_except(stored_tags, expected_tags))).alias(
            "extra"
        ),
    )
