"""What sets one version of a keyed table apart from another, and bringing a copy up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import differs


def table_difference(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """The unique ``key``, ``action``, ``changed_columns`` and new values of each row that differs.

    ``action`` is ``added``, ``removed``, with null for all values, or ``changed``. Only a changed
    row lists its differing columns, in code point order. Values are compared exactly, and null
    equals null.
    """
    names = [name for name in new.columns if name != key]
    was, now = F.col("_old"), F.col("_new")
    joined = old.select(key, F.struct(*names).alias("_old")).join(
        new.select(key, F.struct(*names).alias("_new")), key, "full"
    )
    in_both = was.isNotNull() & now.isNotNull()
    changed = [
        F.when(in_both & differs(was[name], now[name]), name) for name in sorted(names)
    ]
    action = F.when(in_both, "changed").when(was.isNull(), "added").otherwise("removed")
    return joined.filter(differs(was, now)).select(
        key,
        action.alias("action"),
        F.array_compact(F.array(*changed)).alias("changed_columns"),
        "_new.*",
    )


def apply_difference(
    rows: DataFrame, difference: DataFrame, key: str = "id"
) -> DataFrame:
    """Turn a copy of the old version, or of some of its columns, into one of the new version."""
    staying = rows.join(difference, key, "left_anti")
    return staying.unionByName(
        difference.filter(F.col("action") != "removed").select(rows.columns)
    )
