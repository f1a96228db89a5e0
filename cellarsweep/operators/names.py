"""DataFrame-level wrappers for the text and search key rules. None of them requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellarsweep.functions.names import (
    composed_name,
    key_source,
    preferred_name_or_fallback,
    unique_name_or_fallback,
)
from cellarsweep.functions.text import is_blank, tidy


def flag_blank(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_blank`` for each column: true for null, empty or whitespace-only values."""
    return rows.withColumns({f"{name}_blank": is_blank(name) for name in columns})


def normalize_whitespace(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize the whitespace in each of the given columns."""
    return rows.withColumns({name: tidy(name) for name in columns})


def compose_name(
    rows: DataFrame,
    prefix: str,
    name: str,
    null_as: str = "",
    output: str = "search_key",
) -> DataFrame:
    """Add a search key composed of the producer and product name."""
    return rows.withColumn(output, composed_name(prefix, name, null_as))


def prefer_or_compose(
    rows: DataFrame,
    preferred: str,
    prefix: str,
    name: str,
    null_as: str = "",
    output: str = "search_key",
) -> DataFrame:
    """Add a search key: the preferred name, or the composed name if it is blank."""
    return rows.withColumn(
        output,
        preferred_name_or_fallback(preferred, composed_name(prefix, name, null_as)),
    )


def unique_or_compose(
    rows: DataFrame,
    preferred: str,
    prefix: str,
    name: str,
    is_dup: str = "is_dup",
    null_as: str = "",
    output: str = "search_key",
) -> DataFrame:
    """Add a search key: the preferred name, or the composed name if it is blank or duplicated."""
    fallback = composed_name(prefix, name, null_as)
    return rows.withColumn(output, unique_name_or_fallback(preferred, is_dup, fallback))


def label_source(
    rows: DataFrame, preferred: str, is_dup: str = "is_dup", output: str = "source"
) -> DataFrame:
    """Label each row with the rule that :func:`unique_or_compose` applies to it."""
    return rows.withColumn(output, key_source(preferred, is_dup))
