"""Column expressions that derive a product's search key from its names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarsweep.functions.columns import ColumnOrName, as_column
from cellarsweep.functions.text import is_blank, tidy

# Labels that record in a change set which rule generated each key.
KEY_SOURCE_PREFERRED = "ws_name"
KEY_SOURCE_PREFERRED_BLANK = "winery+name(ws_name_blank)"
KEY_SOURCE_PREFERRED_DUPLICATE = "winery+name(ws_name_dup)"
KEY_SOURCE_FORCED = "winery+name(force)"


def composed_name(
    prefix: ColumnOrName, name: ColumnOrName, null_as: str = ""
) -> Column:
    """Concatenate producer and product name with normalized whitespace; null if both are blank.

    The producer is not prepended if the name already contains it, ignoring case. Null inputs are
    replaced with ``null_as``.
    """
    prefix, name = (F.coalesce(part, F.lit(null_as)) for part in (prefix, name))
    has_content = ~is_blank(name) | ~is_blank(prefix)
    prefix, name = tidy(prefix), tidy(name)
    contains_prefix = F.lower(name).contains(F.lower(prefix))
    joined = F.rtrim(F.concat(prefix, F.lit(" "), name))
    return F.when(has_content, F.when(contains_prefix, name).otherwise(joined))


def preferred_name_or_fallback(preferred: ColumnOrName, fallback: Column) -> Column:
    """Return the whitespace-normalized preferred name, or ``fallback`` if it is blank."""
    return F.when(is_blank(preferred), fallback).otherwise(tidy(preferred))


def unique_name_or_fallback(
    preferred: ColumnOrName, is_duplicate: ColumnOrName, fallback: Column
) -> Column:
    """Return the whitespace-normalized preferred name, or ``fallback`` if blank or duplicated."""
    needs_fallback = is_blank(preferred) | as_column(is_duplicate)
    return F.when(needs_fallback, fallback).otherwise(tidy(preferred))


def key_source(preferred: ColumnOrName, is_duplicate: ColumnOrName) -> Column:
    """Return the label of the rule that :func:`unique_name_or_fallback` applies to a row."""
    return (
        F.when(is_blank(preferred), KEY_SOURCE_PREFERRED_BLANK)
        .when(as_column(is_duplicate), KEY_SOURCE_PREFERRED_DUPLICATE)
        .otherwise(KEY_SOURCE_PREFERRED)
    )
