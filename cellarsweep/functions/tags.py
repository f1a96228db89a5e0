"""Column expressions for parsing, relabelling and deduplicating ordered tag lists."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarsweep.functions.columns import (
    ColumnOrName,
    as_column,
    let,
    look_up,
    array_or_empty,
)
from cellarsweep.functions.text import strip, tidy

# A single regex extracts the tags unless parentheses nest three or more deep, which is very rare.
_NESTED_PARENS_PATTERN = r"\((?:[^()]+|\([^)]*\)?)*+\)?"
_TAG_PATTERN = rf"(?:[^,(]+|{_NESTED_PARENS_PATTERN})++"
_TRIMMED_TAG_PATTERN = rf" ?+((?:[^,( ]+| (?!,)|{_NESTED_PARENS_PATTERN})++)"
_DEEP_NESTING_PATTERN = r"\((?:[^()]+|\([^()]*\))*+\([^()]*\("


def open_brackets(text: ColumnOrName, already_open: Column | int = 0) -> Column:
    """Count the parentheses still open at the end of ``text``, ignoring any unmatched ``)``."""
    return F.aggregate(
        F.regexp_extract_all(text, F.lit("[()]"), 0),
        F.lit(already_open),
        lambda depth, paren: F.greatest(
            depth + F.when(paren == "(", 1).otherwise(-1), F.lit(0)
        ),
    )


def split_on_top_level_commas(text: Column) -> Column:
    """Split on every comma, then rejoin the fragments that fall inside parentheses."""

    def make_state(completed: Column, partial: Column, depth: Column) -> Column:
        return F.struct(
            completed.alias("whole"), partial.alias("partial"), depth.alias("open")
        )

    def merge_fragment(acc: Column, fragment: Column) -> Column:
        token = F.concat_ws(",", acc["partial"], fragment)
        return let(
            open_brackets(fragment, acc["open"]),
            lambda depth: F.when(
                depth > 0, make_state(acc["whole"], token, depth)
            ).otherwise(
                make_state(F.concat(acc["whole"], F.array(token)), null_string, depth)
            ),
        )

    null_string = F.lit(None).cast("string")
    return F.aggregate(
        F.split(text, ","),
        make_state(F.array().cast("array<string>"), null_string, F.lit(0)),
        merge_fragment,
        lambda acc: F.concat(
            acc["whole"], F.array(F.coalesce(acc["partial"], F.lit("")))
        ),
    )


def _pieces(text: Column) -> Column:
    """Split on commas outside parentheses, using the cheapest correct method for each value."""
    return array_or_empty(
        F.when(~text.contains("("), F.split(text, ","))
        .when(
            ~text.rlike(_DEEP_NESTING_PATTERN),
            F.regexp_extract_all(text, F.lit(_TAG_PATTERN), 0),
        )
        .otherwise(split_on_top_level_commas(text))
    )


def split_shallow_tags(normalized: Column) -> Column:
    """Split whitespace-normalized text into trimmed tags without higher-order functions.

    Returns null if parentheses nest three or more deep.
    """
    compacted = F.replace(
        F.replace(normalized, F.lit(", "), F.lit(",")), F.lit(" ,"), F.lit(",")
    )
    return F.when(~normalized.contains("("), F.split(compacted, ",")).when(
        ~normalized.rlike(_DEEP_NESTING_PATTERN),
        F.regexp_extract_all(normalized, F.lit(_TRIMMED_TAG_PATTERN), 1),
    )


def trim_tags(tags: Column) -> Column:
    """Trim the spaces around each tag split from whitespace-normalized text."""
    return F.transform(tags, lambda tag: F.trim(tag))


def split_top_level(text: ColumnOrName) -> Column:
    """Split on commas outside parentheses, strip each token and drop the empty ones.

    Parentheses can nest, and an unclosed one extends to the end of the text. Never returns null.
    """
    return F.array_remove(F.transform(_pieces(as_column(text)), strip), "")


def listed_tags(text: ColumnOrName) -> Column:
    """Split a comma-separated list like :func:`split_top_level`, also normalizing whitespace."""
    return F.array_remove(trim_tags(let(tidy(text), _pieces)), "")


def single_tag_array(text: ColumnOrName) -> Column:
    """Wrap whitespace-normalized text in an array without splitting on commas; empty if blank."""
    return F.array_remove(F.array(F.coalesce(tidy(text), F.lit(""))), "")


def combine_source_tags(tag_list: ColumnOrName, single_tag: ColumnOrName) -> Column:
    """Parse ``tag_list`` and append ``single_tag``, normalizing only their whitespace."""
    return F.concat(listed_tags(tag_list), single_tag_array(single_tag))


def lowercase_tags(tags: ColumnOrName) -> Column:
    """Convert each tag to lowercase."""
    return F.transform(tags, lambda tag: F.lower(tag))


def distinct_lowercase_tags(tags: ColumnOrName) -> Column:
    """Return the distinct lowercased tags in order of first occurrence."""
    return F.array_distinct(lowercase_tags(tags))


def lookup_label(tag: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up a whitespace-normalized tag's label by lowercase key, defaulting to the tag."""
    return F.coalesce(look_up(F.lower(tag), labels), tag)


def is_stop_tag(tag: ColumnOrName, stop_tags: Collection[str]) -> Column:
    """Check whether the lowercase form of a whitespace-normalized tag is in ``stop_tags``."""
    return F.lower(tag).isin(sorted(stop_tags))


def map_tags_to_labels(tags: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Replace each tag with its label. The mapping is not applied transitively."""
    return F.transform(tags, lambda tag: lookup_label(tag, labels))


def remove_stop_tags(tags: ColumnOrName, stop_tags: Collection[str]) -> Column:
    """Remove the tags whose lowercase form is in ``stop_tags``."""
    return F.filter(tags, lambda tag: ~is_stop_tag(tag, stop_tags))


def may_have_duplicates(tags: ColumnOrName) -> Column:
    """Check for possible duplicates without higher-order functions.

    Returns false only if all tags are non-null and distinct, ignoring case.
    """
    lines = F.split(F.lower(F.array_join(tags, "\n", "\n")), "\n")
    return F.size(F.array_distinct(lines)) < F.size(lines)


def deduplicate_tags(tags: ColumnOrName) -> Column:
    """Deduplicate tags ignoring case, keeping the first occurrence's position and spelling."""

    def keep_first_occurrences(values: Column, keys: Column) -> Column:
        return F.filter(
            values, lambda _, i: F.array_position(keys, F.get(keys, i)) == i + 1
        )

    return let(
        as_column(tags),
        lambda values: let(
            lowercase_tags(values), lambda keys: keep_first_occurrences(values, keys)
        ),
    )
