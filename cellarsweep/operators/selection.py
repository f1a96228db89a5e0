"""Row filters and column projections for job inputs. All filters are pushed down to the scan."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.ordered import split_into_chunks, with_preceding_totals
from cellarsweep.workspace import temporary_tables

# Spark's top-k merges in a single task. Above this many rows, rank keys in range partitions instead.
TOP_K_ROWS = 10_000


def project_inputs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select a job's input columns, raising a single error that lists any missing ones."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")
    return rows.select(*columns)


def in_id_range(
    key: str, start_id: int | None = 0, end_id: int | None = None
) -> Column:
    """Build the predicate ``start_id < key <= end_id``, where None leaves that side unbounded."""
    after_start = F.lit(True) if start_id is None else F.col(key) > start_id
    return after_start if end_id is None else after_start & (F.col(key) <= end_id)


def filter_id_range(
    rows: DataFrame, key: str, start_id: int | None = 0, end_id: int | None = None
) -> DataFrame:
    """Keep ``start_id < key <= end_id``, so one run's last id is the next run's ``start_id``."""
    return rows.filter(in_id_range(key, start_id, end_id))


def filter_pending(rows: DataFrame, target: str) -> DataFrame:
    """Keep rows whose ``target`` is still null. An empty string counts as processed."""
    return rows.filter(F.col(target).isNull())


def has_complete_key(keys: Sequence[str], allow_empty: bool = True) -> Column:
    """Check that all key columns are non-null and, unless ``allow_empty`` is set, non-empty."""
    conditions = [F.col(name).isNotNull() for name in keys]
    if not allow_empty:
        conditions += [F.col(name) != "" for name in keys]
    return reduce(operator.and_, conditions)


def filter_complete_keys(
    rows: DataFrame, keys: Sequence[str], allow_empty: bool = True
) -> DataFrame:
    """Keep rows with complete ``keys``, so that missing values are never grouped as equal."""
    return rows.filter(has_complete_key(keys, allow_empty))


def nth_smallest_key(rows: DataFrame, key: str, n: int) -> int | None:
    """Return the ``n``-th smallest unique key (1-based), or None if there are fewer than ``n``."""
    keys = rows.select(key)
    if n <= TOP_K_ROWS:
        smallest = keys.orderBy(key).limit(n)
        return smallest.agg(F.when(F.count("*") == n, F.max(key))).first()[0]
    with temporary_tables():
        chunks = split_into_chunks(keys, [], [key])
        ranked = with_preceding_totals(chunks, [], [key], _earlier=(F.sum, F.lit(1)))
        return (
            ranked.filter(F.zeroifnull("_earlier") == n - 1).agg(F.max(key)).first()[0]
        )


def within_limit(rows: DataFrame, key: str, limit: int) -> Column:
    """Build a predicate for keys up to the ``limit``-th smallest in ``rows``. Triggers a Spark job."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, but is {limit}")
    return (
        in_id_range(key, None, nth_smallest_key(rows, key, limit))
        if limit
        else F.lit(False)
    )


def first_matches(rows: DataFrame, key: str, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows by unique key, or all if None. Scales to large limits."""
    if limit is None:
        return rows
    if 0 <= limit <= TOP_K_ROWS:
        return rows.orderBy(key).limit(limit)
    return rows.filter(within_limit(rows, key, limit))
