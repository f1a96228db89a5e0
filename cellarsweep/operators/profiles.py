"""String column profiling. Each profile scans once and shuffles only counters or sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.text import is_blank, tidy
from cellarsweep.operators.reshape import aggregate_by_label

# 2**14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# Sketches are pre-merged in this many groups, so no task receives one from every input partition.
_MERGE_GROUPS = 512

_BLANK_CATEGORIES = ("nulls", "empties", "spaces_only", "untidy", "clean")


def count_blanks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, empty, whitespace-only, unnormalized and clean values in each column."""

    def classify(value: Column) -> Column:
        return (
            F.when(value.isNull(), "nulls")
            .when(value == "", "empties")
            .when(is_blank(value), "spaces_only")
            .when(tidy(value) != value, "untidy")
            .otherwise("clean")
        )

    classified = rows.select(*(classify(F.col(name)).alias(name) for name in columns))
    counts = {
        name: {
            category: F.count_if(F.col(name) == category)
            for category in _BLANK_CATEGORIES
        }
        for name in columns
    }
    return aggregate_by_label(classified, "column_name", counts)


def estimate_sizes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, max length, and estimated cardinality and length quantiles."""

    def build_aggs(name: str) -> dict[str, Column]:
        # The sketch ignores empty strings, so hash the values first.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _HLL_REGISTER_BITS
        )
        quantiles = F.percentile_approx(F.length(name), [0.5, 0.99], accuracy=2_000)
        return {
            "filled": F.count(name),
            "max_length": F.max(F.length(name)),
            "distinct_values": F.hll_sketch_estimate(sketch),
            "median_length": quantiles[0],
            "p99_length": quantiles[1],
        }

    return aggregate_by_label(
        rows, "column_name", {name: build_aggs(name) for name in columns}
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Return all values with a relative frequency of at least ``min_support``, and none below half that.

    A frequent-items sketch that tracks n values has an error of at most 3.5 / n of the rows. It is
    sized to keep the error within ``min_support / 4``, and the cutoff is midway between the bounds.
    """
    max_tracked = math.ceil(14 / min_support)
    top_k = math.ceil(2 / min_support)
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    sketches = (
        rows.select(*columns, merge_group.alias("_group"))
        .unpivot("_group", list(columns), "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name", "_group")
        .agg(
            F.count("*").alias("filled"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("filled").alias("filled"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        sketches.select(
            "column_name", "filled", top_values.alias("raw_value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("filled"))
        .select("column_name", "raw_value", "filled", "estimated_rows")
    )
