"""Two strategies for resolving the search key collisions that remain after a rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.text import clean_or_null
from cellarsweep.operators.chains import find_reachable_nodes
from cellarsweep.operators.duplicates import flag_duplicates
from cellarsweep.operators.joins import salted_join
from cellarsweep.plans import wine
from cellarsweep.plans.search_keys import rebuild_search_keys
from cellarsweep.workspace import materialize

_ID_SUFFIX = r" (#++)(-?[0-9]++)\z"


def make_search_keys_unique(catalog: DataFrame) -> DataFrame:
    """Make rebuilt keys unique by appending ``#<id>`` for all but the lowest id with each key.

    If a rebuilt key already ends in a row's suffix, that row uses more ``#`` characters than any
    such key, so a suffixed key never collides with another key.
    """
    keys_df = materialize(
        rebuild_search_keys(catalog)
        .changes()
        .select("id", F.col("after").alias("base_key"))
    )
    owners_df = keys_df.groupBy("base_key").agg(F.min("id").alias("id"))
    existing_suffixes_df = (
        keys_df.filter(F.col("base_key").rlike(_ID_SUFFIX))
        .groupBy(
            F.regexp_extract("base_key", _ID_SUFFIX, 2).try_cast("long").alias("id")
        )
        .agg(
            F.max(F.length(F.regexp_extract("base_key", _ID_SUFFIX, 1))).alias(
                "marks_taken"
            )
        )
    )
    needs_suffix = F.isnotnull("base_key") & F.isnull("is_owner")
    separator = F.repeat(F.lit("#"), F.zeroifnull("marks_taken") + 1)
    suffixed_key = F.concat(
        "base_key", F.lit(" "), separator, F.col("id").cast("string")
    )
    return (
        keys_df.join(
            owners_df.select("id", F.lit(True).alias("is_owner")), "id", "left"
        )
        .join(existing_suffixes_df, "id", "left")
        .select(
            "id",
            "base_key",
            needs_suffix.alias("suffixed"),
            F.when(needs_suffix, suffixed_key)
            .otherwise(F.col("base_key"))
            .alias("unique_key"),
        )
    )


def settle_key_collisions(catalog: DataFrame) -> DataFrame:
    """Fall back from preferred to composed names until no preferred name collides with another key.

    ``switched_round`` is 0 for rows without a preferred name, 1 for rows whose name collides
    initially, n + 1 for rows that collide with a fallback from round n, and null for rows that
    never fall back.
    """
    names_df = materialize(
        wine.products(catalog).select(
            "id",
            clean_or_null("ws_name").alias("preferred"),
            wine.composed_name().alias("composed"),
        )
    )
    initial_keys_df = names_df.withColumn("key", F.coalesce("preferred", "composed"))
    initial_round = (
        F.when(F.isnull("preferred"), 0).when(F.col("is_dup"), 1).alias("step")
    )
    flagged_df = materialize(
        flag_duplicates(initial_keys_df, ["key"]).select(
            *names_df.columns, initial_round
        )
    )

    fallback_round = F.coalesce("step", F.col("distance") + 2).cast("int")
    resolved_df = flagged_df.join(
        _find_cascading_fallbacks(flagged_df), F.col("id") == F.col("node"), "left"
    ).select(
        "id",
        F.when(fallback_round.isNull(), F.col("preferred"))
        .otherwise(F.col("composed"))
        .alias("search_key"),
        fallback_round.alias("switched_round"),
    )
    return flag_duplicates(resolved_df, ["search_key"], output="shared").drop(
        "shared_first"
    )


def _find_cascading_fallbacks(df: DataFrame) -> DataFrame:
    """Return rows that fall back after round 1, as ``node`` and its ``distance`` from round 2.

    The preferred names left after round 1 are unique, so each fallback triggers at most one more.
    The cascades therefore form chains that can be traversed several hops at a time.
    """
    remaining_df = df.filter(F.isnull("step"))
    key_owners_df = remaining_df.select(
        F.col("preferred").alias("composed"), F.col("id").alias("next")
    )
    fallback_keys_df = df.filter(F.col("step") == 1).select("composed").distinct()
    start_nodes_df = key_owners_df.join(
        fallback_keys_df, "composed", "left_semi"
    ).select(F.col("next").alias("node"))
    candidates_df = remaining_df.filter(F.col("composed") != F.col("preferred"))
    edges_df = salted_join(candidates_df, key_owners_df, ["composed"], spread_by="id")
    return find_reachable_nodes(
        start_nodes_df, edges_df.withColumnRenamed("id", "node")
    )
