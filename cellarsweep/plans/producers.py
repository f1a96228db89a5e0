"""Producer-level reports and data repairs, keyed on the normalized ``winery_name``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarsweep.functions.columns import most_frequent, typed_literal
from cellarsweep.functions.tags import lowercase_tags
from cellarsweep.functions.text import fold, is_blank
from cellarsweep.operators.components import build_star_edges, with_cluster_ids
from cellarsweep.operators.duplicates import flag_duplicate_values, flag_duplicates
from cellarsweep.operators.edit_distance import one_edit_signatures
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.reshape import (
    repartition_for_fan_out,
    unnest,
    unnest_with_position,
)
from cellarsweep.operators.vocabulary import Vocabulary
from cellarsweep.plans import wine
from cellarsweep.workspace import materialize, materialize_with_metric


def get_known_producers(catalog: DataFrame) -> DataFrame:
    """Return each non-blank ``producer`` with its ``row_count`` and minimum id (``first_id``)."""
    return (
        catalog.filter(~is_blank("winery_name"))
        .groupBy(fold("winery_name").alias("producer"))
        .agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"))
    )


def producer_quality(catalog: DataFrame) -> DataFrame:
    """Count the soft-deleted, unmatched, duplicate and pending rows per producer."""
    flagged_df = flag_duplicate_values(catalog, "ws_name")
    flagged_df = flag_duplicates(
        flagged_df, wine.GROUP_KEY, output="in_group", among=catalog
    )
    return flagged_df.groupBy(
        F.coalesce(fold("winery_name"), F.lit("")).alias("producer")
    ).agg(
        F.count("*").alias("row_count"),
        F.count("deleted_at").alias("deleted_rows"),
        F.count_if(is_blank("ws_name")).alias("blank_ws_names"),
        F.count_if(F.col("is_dup") & ~is_blank("ws_name")).alias("shared_ws_names"),
        F.count_if("in_group").alias("group_members"),
        F.count_if(F.isnull("text_search")).alias("pending_keys"),
        F.count_if(F.isnull("pairing")).alias("pending_tags"),
    )


def producer_top_tags(
    catalog: DataFrame, vocabulary: Vocabulary, top_n: int = 3
) -> DataFrame:
    """Return each producer's ``top_n`` tags and the ``share`` of its tagged rows with each tag."""
    tagged_df = wine.with_tags(
        wine.products(catalog).filter(~is_blank("winery_name")), vocabulary
    )
    tag_lists_df = tagged_df.select(
        fold("winery_name").alias("producer"), lowercase_tags("tags").alias("tags")
    )
    tag_counts_df = materialize(
        unnest_with_position(tag_lists_df, "tags", "tag", "producer")
        .groupBy("producer", "tag")
        .agg(
            F.count("*").alias("wines"),
            F.count_if(F.col("pos") == 1).alias("lists_begun"),
        )
    )
    producer_totals_df = tag_counts_df.groupBy("producer").agg(
        F.sum("lists_begun").alias("tagged_rows")
    )
    # Spark pushes the top-N filter into each task before the shuffle (window group limit).
    rank_window = Window.partitionBy("producer").orderBy(F.desc("wines"), "tag")
    return (
        tag_counts_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(producer_totals_df, "producer")
        .withColumn("share", F.col("wines") / F.col("tagged_rows"))
        .select("producer", "place", "tag", "wines", "share")
    )


def infer_missing_producers(catalog: DataFrame) -> DataFrame:
    """Infer missing producers by longest-prefix match on ``ws_name``, falling back to ``name``."""

    def word_count(column: str) -> Column:
        return F.size(F.split(column, " "))

    known_producers_df, word_counts = materialize_with_metric(
        get_known_producers(catalog).select("producer"),
        F.collect_set(word_count("producer")),
    )
    missing_producer_df = catalog.filter(is_blank("winery_name"))
    names_df = missing_producer_df.unpivot(
        "id", ["ws_name", "name"], "found_in", "text"
    )
    names_df = names_df.withColumn("text", fold("text")).withColumn(
        "words", word_count("text")
    )
    prefixes = F.transform(
        F.filter(
            typed_literal(word_counts, "array<int>"),
            lambda count: count <= F.col("words"),
        ),
        lambda count: F.call_function(
            "substring_index", F.col("text"), F.lit(" "), count
        ),
    )
    candidates_df = unnest(names_df, prefixes, "producer", "id", "found_in")
    match_priority = F.struct(F.col("found_in") == "ws_name", F.length("producer"))
    best_match_df = (
        salted_join(
            candidates_df, known_producers_df, ["producer"], "left_semi", spread_by="id"
        )
        .groupBy("id")
        .agg(
            *(
                F.max_by(name, match_priority).alias(name)
                for name in ("producer", "found_in")
            )
        )
    )
    return missing_producer_df.select("id").join(best_match_df, "id", "left")


def producer_spelling_clusters(catalog: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster producers transitively by single-character edits, labeled by most frequent spelling.

    Names shorter than ``min_length`` remain singletons, since one edit is too large a change to
    treat as a typo.
    """
    producers_df = materialize(get_known_producers(catalog))
    long_names_df = repartition_for_fan_out(
        producers_df.filter(F.length("producer") >= min_length), "first_id"
    )
    signatures_df = long_names_df.select(
        "first_id", F.inline(one_edit_signatures("producer"))
    )
    edges_df = build_star_edges(signatures_df, "first_id", ["upper", "lower"])
    clustered_df = materialize(
        with_cluster_ids(producers_df, edges_df, "first_id", "cluster")
    )
    cluster_summary_df = clustered_df.groupBy("cluster").agg(
        most_frequent("producer", "row_count").alias("main_producer"),
        F.count("*").alias("spellings"),
    )
    labeled_df = salted_join(
        clustered_df, cluster_summary_df, ["cluster"], spread_by="first_id"
    )
    return labeled_df.select("producer", "row_count", "main_producer", "spellings")
