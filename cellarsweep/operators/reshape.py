"""Helpers for reshaping arrays and columns into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import ColumnOrName


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def repartition_for_fan_out(rows: DataFrame, key: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions by their unique ``key``.

    Spark sizes tasks by input bytes, which gives too little parallelism when rows later fan out.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def unnest(
    rows: DataFrame, array: ColumnOrName, element: str, *keep_cols: ColumnOrName
) -> DataFrame:
    """Explode ``array`` into one row of ``keep_cols`` and ``element`` per non-null element.

    With a plain ``explode``, Catalyst infers a non-empty filter and pushes it down, which evaluates
    a computed array two more times. ``explode_outer`` avoids that filter.
    """
    return rows.select(*keep_cols, F.explode_outer(array).alias(element)).filter(
        F.isnotnull(element)
    )


def unnest_with_position(
    rows: DataFrame, array: ColumnOrName, element: str, *keep_cols: ColumnOrName
) -> DataFrame:
    """Like :func:`unnest`, but also add each element's 1-based position as ``pos``."""
    exploded = rows.select(*keep_cols, F.posexplode_outer(array).alias("pos", element))
    return exploded.filter(F.isnotnull(element)).withColumn("pos", F.col("pos") + 1)


def aggregate_by_label(
    rows: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of named aggregates per label in a single pass, even for empty input."""
    results = [
        F.struct(
            F.lit(label).alias(label_col),
            *(agg.alias(name) for name, agg in aggs.items())
        )
        for label, aggs in aggs_by_label.items()
    ]
    return rows.agg(F.array(*results).alias("results")).select(F.inline("results"))
