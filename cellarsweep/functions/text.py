"""Column expressions that normalize free text for storage and comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarsweep.functions.columns import ColumnOrName, as_column

# The Unicode White_Space property plus the four information separators, 29 characters in total.
# Java matches the property about four times faster than an explicit list of the same characters.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
YEAR_PATTERN = r"\b(?:19|20)\d\d\b"
_ONLY_ASCII_AND_LETTERS = r"\A(?:[ -~]+|\p{L})*+\z"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def null_if_blank(text: ColumnOrName) -> Column:
    """Return the text unchanged, or null if it is blank."""
    return F.when(~is_blank(text), as_column(text))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, preserving internal whitespace."""
    space = f"[{WHITE_SPACE}]"
    return F.regexp_replace(text, rf"\A{space}+|(?<!{space}){space}++\z", "")


def tidy(text: ColumnOrName) -> Column:
    """Normalize whitespace by trimming and collapsing each run to one space. Preserves nulls."""
    text = as_column(text)
    # Fast path: most text has nothing to collapse, and checking costs a third as much as replacing.
    is_collapsed = ~text.contains("  ") & text.rlike(_ONLY_ASCII_AND_LETTERS)
    collapsed = F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")
    return F.trim(F.when(is_collapsed, text).otherwise(collapsed))


def clean_or_null(text: ColumnOrName) -> Column:
    """Normalize whitespace, returning null if the text is blank."""
    return F.when(~is_blank(text), tidy(text))


def fold(text: ColumnOrName) -> Column:
    """Normalize whitespace and lowercase, preserving accents and Unicode normalization form."""
    return F.lower(tidy(text))


def normalize_or_null(text: ColumnOrName) -> Column:
    """Normalize whitespace and lowercase, returning null if the text is blank."""
    return F.lower(clean_or_null(text))


def loose(text: ColumnOrName) -> Column:
    """Apply :func:`fold`, decompose to NFD and drop nonspacing marks, so accents are ignored.

    Spark has no Unicode normalization function, so this calls its bundled ICU library by reflection.
    Spark allows such a call in a projection, but not in a join condition or an aggregate.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    decomposed = F.reflect(normalizer, F.lit("decompose"), fold(text), F.lit(False))
    return F.when(
        as_column(text).isNotNull(), F.regexp_replace(decomposed, r"\p{Mn}+", "")
    )


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units. Most emoji count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def words(tidied: ColumnOrName) -> Column:
    """Split whitespace-normalized text into distinct words, sorted so equal sets compare equal."""
    return F.sort_array(F.array_distinct(F.array_remove(F.split(tidied, " "), "")))


def terms(text: ColumnOrName) -> Column:
    """Extract the distinct alphanumeric tokens in order of first occurrence."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
