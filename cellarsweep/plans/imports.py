"""Ingest product files that are expected to contain one JSON object per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.json_text import (
    fields_of_long_text,
    fields_of_short_text,
    is_long_text,
)
from cellarsweep.functions.text import fold, is_blank
from cellarsweep.operators.joins import bloom_prefilter, salted_join
from cellarsweep.operators.ordered import split_into_chunks, with_preceding_totals
from cellarsweep.plans import wine
from cellarsweep.plans.search_keys import rebuild_search_keys
from cellarsweep.sources.catalogs import FileCheckout
from cellarsweep.sources.store import TableStore, Version
from cellarsweep.workspace import materialize, materialize_with_metric, temporary_tables

FIELDS = (*wine.NAME_COLUMNS, "ws_url", *wine.TAG_COLUMNS)


def _with_status(
    lines: DataFrame, parsed_fields: Column, *passthrough_cols: Column | str
) -> DataFrame:
    status = (
        F.when(F.isnull("parsed"), "malformed")
        .when(F.col("has_other_types"), "bad_type")
        .when(wine.all_names_blank(), "no_name")
        .otherwise("ok")
    )
    parsed_df = lines.withColumn("parsed", parsed_fields)
    return parsed_df.select("*", "parsed.*").select(
        *passthrough_cols, *FIELDS, status.alias("status")
    )


def parse_lines(lines: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Add the product fields and a ``status``: malformed, bad_type, no_name or ok.

    Bad input never raises. The lines are read once and the result is materialized. That pass defers
    lines that are too long for Spark's parser, and Python workers start only if there are any.
    """
    passthrough_cols = [
        name for name in lines.columns if keep_payload or name != "payload"
    ]
    payload = F.col("payload")
    deferred = F.col("_deferred")
    spark_fields = F.when(~is_long_text(payload), fields_of_short_text(payload, FIELDS))
    parsed_df, long_line_count = materialize_with_metric(
        _with_status(
            lines,
            spark_fields,
            *passthrough_cols,
            F.when(is_long_text(payload), payload).alias("_deferred")
        ),
        F.count(deferred),
    )
    short_lines_df = parsed_df.filter(deferred.isNull()).drop("_deferred")
    if not long_line_count:
        return short_lines_df
    long_lines_df = parsed_df.filter(deferred.isNotNull()).select(
        *passthrough_cols, deferred
    )
    python_fields = fields_of_long_text(deferred, FIELDS)
    return short_lines_df.union(
        materialize(_with_status(long_lines_df, python_fields, *passthrough_cols))
    )


def import_lines(lines: DataFrame, store: TableStore) -> Version:
    """Publish valid lines, with key and tags, as ``accepted``, and the rest as ``quarantine``."""
    with temporary_tables():
        parsed_df = parse_lines(lines)
        is_valid = F.col("status") == "ok"
        return store.publish(
            accepted=wine.with_derived_columns(
                parsed_df.filter(is_valid).select("line_id", *FIELDS)
            ),
            quarantine=parsed_df.filter(~is_valid).select(
                "line_id", "file_name", "payload", "status"
            ),
        )


def match_to_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each valid line's highest-priority matching rule and the lowest catalog id it matches."""
    parsed_df = parse_lines(lines, keep_payload=False)
    return _best_matches(parsed_df.filter(F.col("status") == "ok"), catalog)


def _best_matches(incoming_df: DataFrame, catalog: DataFrame) -> DataFrame:
    incoming_keys_df = wine.build_match_keys(incoming_df, "line_id")
    candidates_df = (
        bloom_prefilter(
            wine.build_match_keys(catalog, "id"), incoming_keys_df, ["rule", "value"]
        )
        .groupBy("rule", "value")
        .agg(F.count("*").alias("candidates"), F.min("id").alias("wine_id"))
    )
    best_matches_df = (
        salted_join(
            incoming_keys_df, candidates_df, ["rule", "value"], spread_by="line_id"
        )
        .groupBy("line_id")
        .agg(
            *(
                F.min_by(name, "rule").alias(name)
                for name in ("rule", "candidates", "wine_id")
            )
        )
    )
    rule_name = F.get(F.lit(list(wine.MATCH_RULES)), "rule")
    return incoming_df.join(best_matches_df, "line_id", "left").select(
        "line_id",
        F.coalesce(rule_name, F.lit("none")).alias("matched_on"),
        F.zeroifnull("candidates").alias("candidates"),
        "wine_id",
    )


def _name_match_key() -> Column:
    """Return the lowercase composed name to use as a join key.

    If either of its parts is blank, use all three case-folded names separated by newlines instead.
    """
    fallback_key = F.concat_ws(
        "\n", *(F.coalesce(fold(name), F.lit("")) for name in wine.NAME_COLUMNS)
    )
    is_partial = is_blank("winery_name") | is_blank("name")
    return (
        F.when(is_partial, fallback_key)
        .otherwise(F.lower(wine.composed_name()))
        .alias("identity")
    )


def _classify_import_actions(incoming_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``line_id``, ``action`` and ``matched_on`` for each valid line."""
    incoming_keys_df = incoming_df.select("line_id", _name_match_key())
    existing_keys_df = bloom_prefilter(
        catalog.select(_name_match_key()), incoming_keys_df, ["identity"]
    ).distinct()
    existing_keys_df = existing_keys_df.withColumn("is_known", F.lit(True))
    action = F.when(F.col("is_known"), "known").when(F.col("candidates") > 0, "held")
    classified_df = materialize(
        salted_join(
            incoming_keys_df,
            existing_keys_df,
            ["identity"],
            "left",
            spread_by="line_id",
        )
        .join(_best_matches(incoming_df, catalog), "line_id")
        .select("line_id", "identity", "matched_on", action.alias("action"))
    )
    inserts_df = (
        classified_df.filter(F.isnull("action"))
        .groupBy("identity")
        .agg(F.min("line_id").alias("line_id"), F.lit("inserted").alias("as_first"))
    )
    action = F.coalesce("action", "as_first", F.lit("repeat")).alias("action")
    return classified_df.join(inserts_df, "line_id", "left").select(
        "line_id", action, "matched_on"
    )


def _build_product_rows(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign new sequential ids, and the search keys that a rebuild after the insert would produce."""
    max_id = catalog.agg(F.greatest(F.max("id"), F.lit(0))).first()[0]
    chunked_df = split_into_chunks(lines.select("line_id", *FIELDS), [], ["line_id"])
    ranked_df = with_preceding_totals(
        chunked_df, [], ["line_id"], earlier=(F.sum, F.lit(1))
    )
    new_id = (F.zeroifnull("earlier") + max_id + 1).alias("id")
    products_df = materialize(
        wine.with_derived_columns(ranked_df.select(new_id, "line_id", *FIELDS))
    )
    combined_df = catalog.unionByName(products_df, allowMissingColumns=True)
    keys_df = rebuild_search_keys(
        combined_df, start_id=max_id, small_range=True
    ).changes()
    return products_df.drop("text_search").join(
        keys_df.selectExpr("id", "after AS text_search"), "id"
    )


def load_new_products(lines: DataFrame, checkout: FileCheckout) -> None:
    """Append products that have no catalog match and publish, leaving existing rows unchanged.

    Also publishes ``actions``, the outcome for each line, and ``set_aside``, the lines that are
    invalid or only partially match an existing product.
    """
    with temporary_tables():
        parsed_df = parse_lines(lines)
        is_valid = F.col("status") == "ok"
        classified_df = materialize(
            parsed_df.join(
                _classify_import_actions(parsed_df.filter(is_valid), checkout.rows),
                "line_id",
                "left",
            ).fillna({"action": "rejected"})
        )
        inserts_df = classified_df.filter(F.col("action") == "inserted")
        products_df = materialize(_build_product_rows(inserts_df, checkout.rows))
        new_ids_df = products_df.select("line_id", F.col("id").alias("new_id"))
        reason = F.coalesce(F.concat(F.lit("same_"), "matched_on"), "status").alias(
            "reason"
        )
        review_df = classified_df.filter(F.col("action").isin("rejected", "held"))
        checkout.replace(
            checkout.rows.unionByName(products_df, allowMissingColumns=True),
            actions=classified_df.select("line_id", "action").join(
                new_ids_df, "line_id", "left"
            ),
            set_aside=review_df.select("line_id", "file_name", "payload", reason),
        )
