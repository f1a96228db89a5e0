"""General-purpose helpers for building column expressions."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return null-safe inequality (``IS DISTINCT FROM``). Never returns null."""
    return ~F.equal_null(left, right)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark does not eliminate common subexpressions inside array lambdas, so an expensive expression
    referenced in a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def look_up(key: Column, entries: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``entries`` in constant time, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are bucketed into small maps by CRC32 hash.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(len(entries) + 1)]
    for entry_key, value in entries.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    return F.get(typed_literal(buckets, "array<map<string,string>>"), bucket_index)[key]


def array_or_empty(strings: ColumnOrName) -> Column:
    """Return the string array, or an empty array if it is null."""
    return F.coalesce(strings, F.array().cast("array<string>"))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(intersection_size, F.size(F.array_union(left, right)))


def most_frequent(
    value: ColumnOrName, count_col: str, ties: ColumnOrName | None = None
) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count_col``, then lowest ``ties``."""
    value = as_column(value)
    sort_key = F.struct(-F.col(count_col), value if ties is None else ties)
    return F.min_by(value, F.when(value.isNotNull(), sort_key))
