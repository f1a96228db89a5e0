"""Small synthetic corpora for tests."""

import random
import re

import numpy as np

from tests.support import table

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "rank",
        "lot",
        "level",
        "serial",
        "ids",
        "node",
        "digest",
        "pair",
        "n",
    ),
    *("n_tokens", "spans", "kept", "copies", "copy", "a.b", "odd`name"),
)

_SPECIAL_FRAGMENTS = [
    *"ab.,'s 1é\n\t\r\x0b\x1f\x7f\x00한😀",
    *"\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u200b",
    *("  ", "\n\n", "'ll", " the", "<|endoftext|>", "<|"),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words that rarely repeat."""
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate short, deliberately malformed mixes of whitespace, punctuation and special tokens."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(_SPECIAL_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Nulls in each column, empty and very long texts, repeated rows and keys, and extreme keys."""
    rng = random.Random(2)
    base_text = generate_text(rng, 40)
    return [
        (5, base_text, "en", "web"),
        (5, base_text, "en", "web"),
        (5, generate_text(rng, 30), "en", "books"),
        (None, base_text, "de", "web"),
        (None, None, None, None),
        (-(2**63), "", "en", ""),
        (2**63 - 1, " \n\t", None, "web"),
        (7, None, "en", "null"),
        (8, generate_text(rng, 30_000), "en", None),
        (9, "한" * 20_000, "ko", "Web"),
        (10, base_text.upper(), "en", "books"),
    ]


def documents(spark, rows, partitions: int = 3):
    return table(spark, DOCUMENTS, rows).repartition(partitions)


def with_conflicting_columns(docs):
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMN_NAMES)
    return docs.selectExpr("*", *(f"'theirs' AS `{name}`" for name in escaped_names))


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
