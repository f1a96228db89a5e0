import random
import sys
from functools import partial

import pytest

from cellarsweep.functions.names import composed_name
from cellarsweep.functions.text import fold, is_blank, loose, strip, tidy, words
from tests import brute_force
from tests.support import evaluate

WHITE_SPACE = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]
WHITESPACE_LOOKALIKES = ["\u200b", "\u180e", "\ufeff", "\x00", "\x1b"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabet = [*WHITE_SPACE, *WHITESPACE_LOOKALIKES, *"    aAbéÉİΣß한😀ﬁŁ\u0301"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(3000)
    ]
    return [
        *random_texts,
        *(f"a{space}b" for space in WHITE_SPACE),
        "é " * 50_000,
        " " * 50_000 + "x",
    ]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (tidy, brute_force.tidy),
        (fold, brute_force.fold),
        (loose, brute_force.loose),
        (strip, str.strip),
        (is_blank, lambda text: not text.strip()),
    ],
)
def test_rule_matches_python_reference(spark, texts, rule, expected):
    assert evaluate(spark, rule, texts) == [expected(text) for text in texts]


def test_tidy_is_idempotent(spark, texts):
    normalized = evaluate(spark, tidy, texts)
    assert evaluate(spark, tidy, normalized) == normalized


def test_null_propagates_and_counts_as_blank(spark):
    for rule in (tidy, fold, loose, strip):
        assert evaluate(spark, rule, [None]) == [None]
    assert evaluate(spark, is_blank, [None]) == [True]


def test_words_returns_sorted_distinct_tokens(spark):
    assert evaluate(spark, words, ["b a, b", "", None]) == [["a,", "b"], [], None]


# Each case is (producer, name, expected composed name, expected with null_as="None").
COMPOSED_NAME_CASES = [
    ("Alder", "Brut", "Alder Brut", "Alder Brut"),
    (" Alder\tHill ", "alder  hill Brut", "alder hill Brut", "alder hill Brut"),
    ("Alder Hill", "Alder", "Alder Hill Alder", "Alder Hill Alder"),
    ("Ro", "Rosé", "Rosé", "Rosé"),
    ("Château", "Chateau Rouge", "Château Chateau Rouge", "Château Chateau Rouge"),
    ("CHÂTEAU", "Château Rouge", "Château Rouge", "Château Rouge"),
    ("A%", "Abc", "A% Abc", "A% Abc"),
    ("", "Brut", "Brut", "Brut"),
    ("Alder", " ", "Alder", "Alder"),
    (" ", "", None, None),
    (None, "Brut", "Brut", "None Brut"),
    ("Alder", None, "Alder", "Alder None"),
    (None, None, None, "None"),
    (None, "", None, "None"),
    (None, "Nonesuch Red", "Nonesuch Red", "Nonesuch Red"),
    ("One", None, "One", "None"),
]


def test_composed_name(spark):
    producers, names, expected, expected_with_placeholder = zip(*COMPOSED_NAME_CASES)
    assert evaluate(spark, composed_name, producers, names) == list(expected)
    compose_with_placeholder = partial(composed_name, null_as="None")
    assert evaluate(spark, compose_with_placeholder, producers, names) == list(
        expected_with_placeholder
    )
