"""Batch jobs over the change feed, where each event is a full snapshot of a row's source columns.

Events may be duplicated, late or out of order. They are ordered only by ``changed_at`` and then
``event_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import differs
from cellarsweep.functions.text import is_blank
from cellarsweep.operators.joins import bloom_prefilter
from cellarsweep.operators.key_ranges import KeyRanges, join_by_key
from cellarsweep.operators.ordered import split_into_chunks, with_preceding_totals
from cellarsweep.plans import wine
from cellarsweep.plans.search_keys import rebuild_search_keys
from cellarsweep.workspace import materialize

EVENT_ORDER = ("changed_at", "event_id")


def get_latest_events(
    feed: DataFrame, columns: Sequence[str] = wine.SOURCE_COLUMNS
) -> DataFrame:
    """Return the latest event for each id. Map-side aggregation avoids skew from hot keys."""
    latest_event = F.max_by(F.struct(*EVENT_ORDER, *columns), F.struct(*EVENT_ORDER))
    return feed.groupBy("id").agg(latest_event.alias("event")).select("id", "event.*")


def merge_feed(
    catalog: DataFrame, feed: DataFrame, ranges: KeyRanges | None = None
) -> DataFrame:
    """Upsert the latest events into the catalog, adding the ``action`` taken on each row.

    A key or tag list whose inputs changed is set to null, so the next backfill recomputes it.
    """
    existing_df = catalog.select("id", F.struct(*catalog.columns).alias("old"))
    events_df = get_latest_events(feed).select(
        "id", F.struct(*wine.SOURCE_COLUMNS).alias("new")
    )
    has_event = F.isnotnull("new")

    def has_changed(columns: Sequence[str]) -> Column:
        old, new = (
            F.struct(*(f"{side}.{name}" for name in columns)) for side in ("old", "new")
        )
        return has_event & differs(old, new)

    values = {name: F.col("old")[name] for name in catalog.columns}
    for name in wine.SOURCE_COLUMNS:
        values[name] = F.when(has_event, F.col("new")[name]).otherwise(values[name])
    values["id"] = F.col("id")
    values["text_search"] = F.when(
        ~has_changed(wine.NAME_COLUMNS), values["text_search"]
    )
    values["pairing"] = F.when(~has_changed(wine.TAG_COLUMNS), values["pairing"])
    values["action"] = (
        F.when(F.isnull("old"), "inserted")
        .when(has_changed(wine.SOURCE_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    return (
        join_by_key(existing_df, events_df, "id", "full", ranges)
        .withColumns(values)
        .select(*values)
    )


def incremental_key_rebuild(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the rebuilt keys that the events change, with the ``cause``, without a full rebuild.

    Apart from the changed rows, only peers that share a preferred name with one of them can be
    affected. Two peers per name are enough: with two or more, the name is duplicated both before
    and after the events, so none of their keys change.
    """
    names_df = catalog.select("id", *wine.NAME_COLUMNS)
    new_df = materialize(
        get_latest_events(feed, wine.NAME_COLUMNS).select(*names_df.columns)
    )
    old_df = materialize(
        bloom_prefilter(names_df, new_df, ["id"]).join(new_df, "id", "left_semi")
    )
    # Bloom filter false positives have the same keys before and after, and are filtered out below.
    row_struct = F.struct(*names_df.columns)
    peers_df = materialize(
        bloom_prefilter(
            names_df.filter(~is_blank("ws_name")), old_df.union(new_df), ["ws_name"]
        )
        .join(new_df, "id", "left_anti")
        .groupBy("ws_name")
        .agg(
            F.array_distinct(F.array(F.min(row_struct), F.max(row_struct))).alias(
                "rows"
            )
        )
        .select(F.inline_outer("rows"))
    )

    def rebuild_with_peers(changed_df: DataFrame) -> DataFrame:
        direct_df = changed_df.withColumn("cause", F.lit("own_event"))
        indirect_df = peers_df.withColumn("cause", F.lit("other_row"))
        candidates_df = direct_df.union(indirect_df).withColumn(
            "text_search", F.lit(None).cast("string")
        )
        return rebuild_search_keys(candidates_df).changes("cause")

    old_keys_df = rebuild_with_peers(old_df).select(
        "id", "cause", F.col("after").alias("before")
    )
    return (
        old_keys_df.join(
            rebuild_with_peers(new_df).select("id", "after"), "id", "right"
        )
        .filter(F.isnull("cause") | differs("before", "after"))
        .fillna({"cause": "new"})
    )


def search_key_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's search key, numbered by ``version``."""
    events_df = feed.select(
        "id", *EVENT_ORDER, wine.preferred_or_composed_key().alias("search_key")
    ).distinct()
    lagged_df = with_preceding_totals(
        split_into_chunks(events_df, ["id"], EVENT_ORDER),
        ["id"],
        EVENT_ORDER,
        previous=(F.max, F.struct(*EVENT_ORDER, "search_key")),
    )
    is_new_key = F.isnull("previous") | differs("previous.search_key", "search_key")
    flagged_df = materialize(
        lagged_df.withColumn("opens", is_new_key.cast("long")).drop("previous")
    )
    numbered_df = with_preceding_totals(
        flagged_df, ["id"], EVENT_ORDER, opened=(F.sum, F.col("opens"))
    )

    # An event that starts a version is emitted twice, so that it also closes the previous version.
    exploded_df = numbered_df.withColumn(
        "closes", F.explode(F.sequence(F.lit(0), "opens"))
    )
    version = F.zeroifnull("opened") + F.col("opens") - F.col("closes")
    is_in_version = F.col("closes") == 0
    return (
        exploded_df.groupBy("id", version.alias("version"))
        .agg(
            F.min(F.when(is_in_version, F.col("search_key"))).alias("search_key"),
            F.count_if(is_in_version).alias("events"),
            F.min("changed_at").alias("valid_from"),
            F.min(F.when(~is_in_version, F.col("changed_at"))).alias("valid_to"),
        )
        .filter(F.col("version") > 0)
    )
