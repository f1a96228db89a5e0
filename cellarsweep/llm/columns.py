"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str) -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def word_count(text_col: str) -> Column:
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("long")


def null_safe_key(column: Column) -> Column:
    """Return a non-null join key that sorts ``column`` by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


def nest_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions with ``working_columns``."""
    columns = [value.alias(name) for name, value in working_columns.items()]
    return rows.select(F.struct("*").alias("row"), *columns)


def restore_input_columns(nested_df: DataFrame, *added_columns: str) -> DataFrame:
    """Unnest the input columns and append ``added_columns``, which replace any of the same name."""
    names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return nested_df.select(
        *(F.col("row").getField(name).alias(name) for name in names), *added_columns
    )
