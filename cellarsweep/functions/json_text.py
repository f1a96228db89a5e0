"""JSON serialization of tag lists, and strict JSON parsing.

Spark's built-in parser is lenient: it coerces numbers to strings and ignores trailing content
after the first value. Imports and audits need to detect both cases.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarsweep.functions.columns import ColumnOrName, as_column, let

# RFC 8259 grammar for an array of strings.
_GAP = r"[ \t\r\n]*+"
_STRING_CONTENT = r'(?:[^"\\\x00-\x1F]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_STRING = f'"{_STRING_CONTENT}"'
_STRING_ARRAY = (
    rf"\A{_GAP}\[{_GAP}(?:{_STRING}{_GAP}(?:,{_GAP}{_STRING}{_GAP})*+)?\]{_GAP}\z"
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEAL = "_digest_of_the_preceding_item"

# Spark's parser fails beyond 1,000 digits or nesting levels, so cap the length of its input.
LONGEST_FOR_SPARK = 1_000


def to_json_list(tags: ColumnOrName) -> Column:
    """Serialize tags for storage as a JSON array with ``", "`` separators, or null if empty.

    ``tags`` is referenced several times, so pass a column rather than an expensive expression.
    """
    has_nothing_to_escape = ~F.array_join(tags, "", '"').rlike(r'["\\\x00-\x1F]')
    joined = F.concat(F.lit('["'), F.array_join(tags, '", "'), F.lit('"]'))
    # Pretty printing gives [ "a", "b" ], which has the right separators but padded brackets.
    elements = F.btrim(F.to_json(tags, {"pretty": "true"}), F.lit("[ ]"))
    escaped = F.concat(F.lit("["), elements, F.lit("]"))
    encoded = F.when(has_nothing_to_escape, joined).otherwise(escaped)
    return F.when(F.size(tags) > 0, encoded)


def from_json_list(text: ColumnOrName) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON array of strings."""
    return F.when(
        as_column(text).rlike(_STRING_ARRAY), F.from_json(text, "array<string>")
    )


def _is_json_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one valid JSON object. Never returns null.

    The text is parsed as the first element of an array, followed by a sentinel holding the text's
    SHA-256 digest. Trailing content either invalidates the array or displaces the sentinel, which
    the text cannot forge. The schema selects none of the text's own fields, because Spark
    suppresses errors in the fields it reads.
    """
    digest = F.sha2(text, 256)
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(f', {{"{_SEAL}": "'), digest, F.lit('"}]')
    )
    return let(
        F.from_json(with_sentinel, f"array<struct<{_SEAL}: string>>", _STRICT),
        lambda items: F.get(items, 0).isNotNull()
        & F.get(items, 1)[_SEAL].eqNullSafe(digest),
    )


def is_long_text(text: ColumnOrName) -> Column:
    """Check whether ``text`` is long enough to require :func:`fields_of_long_text`. Never null."""
    return F.zeroifnull(F.length(text)) > LONGEST_FOR_SPARK


def fields_of_short_text(text: Column, fields: Sequence[str]) -> Column:
    """Extract top-level ``fields`` as a struct, or null unless ``text`` is exactly one JSON object.

    The last struct field, ``has_other_types``, is true if any of them is neither a string nor null.
    """
    # Spark returns non-string values as JSON text, so prefix real strings, including keys, with "_".
    prefixed = F.regexp_replace(text, rf'"({_STRING_CONTENT})"', '"_$1"')
    schema = ", ".join(f"`_{name}` STRING" for name in fields)

    def strip_prefixes(parsed: Column) -> Column:
        values = {name: parsed[f"_{name}"] for name in fields}
        non_string_flags = [
            value.isNotNull() & ~value.startswith("_") for value in values.values()
        ]
        return F.struct(
            *(F.substr(value, F.lit(2)).alias(name) for name, value in values.items()),
            F.array_contains(F.array(*non_string_flags), True).alias("has_other_types"),
        )

    return F.when(
        _is_json_object(text), let(F.from_json(prefixed, schema), strip_prefixes)
    )


def fields_of_long_text(text: Column, fields: Sequence[str]) -> Column:
    """Like :func:`fields_of_short_text`, but a UDF with no length, depth or number size limits."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_flat(tokens: list[str]) -> object:
        return json.loads(
            "".join(tokens),
            parse_int=len,
            parse_float=len,
            parse_constant=reject_constant,
        )

    def parse(document: str) -> object:
        """Parse without recursion: validate each nested container, then replace it with ``[]``."""
        stack = [[]]
        for token in re.findall(
            r'"(?:[^"\\]++|\\.?)*+"?|[][{}]|[^][{}"]+', document, re.DOTALL
        ):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                parse_flat(stack.pop())
                stack[-1].append("[]")
        return parse_flat(stack[0] + stack[1]) if len(stack) == 2 else None

    def extract_fields(document: str | None) -> dict | None:
        try:
            parsed = parse(document or "")
        except ValueError:
            return None
        if not isinstance(parsed, dict):
            return None
        non_null = {
            name: parsed[name] for name in fields if parsed.get(name) is not None
        }
        strings = {
            k: v.encode(errors="replace")
            for k, v in non_null.items()
            if isinstance(v, str)
        }
        return {**strings, "has_other_types": len(strings) < len(non_null)}

    def parse_batch(documents: pa.Array) -> pa.Array:
        columns = [
            *((name, pa.string()) for name in fields),
            ("has_other_types", pa.bool_()),
        ]
        return pa.array(map(extract_fields, documents.to_pylist()), pa.struct(columns))

    schema = (
        "".join(f"`{name}` STRING, " for name in fields) + "has_other_types BOOLEAN"
    )
    return F.arrow_udf(parse_batch, schema)(text)
