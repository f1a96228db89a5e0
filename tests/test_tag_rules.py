import json
import random
from itertools import product

import pytest

from cellarsweep.functions.tags import (
    lookup_label,
    listed_tags,
    open_brackets,
    split_top_level,
)
from cellarsweep.operators import vocabulary
from cellarsweep.operators.tags import canonicalize_tags, distinct_tags, exclude_tags
from cellarsweep.operators.vocabulary import InlineVocabulary
from cellarsweep.plans.food_tags import backfill_tags
from cellarsweep.plans.wine import FIXED_VOCABULARY, SYNONYMS, TAG_COLUMNS
from cellarsweep.queries import tags, tags_sql
from tests import brute_force
from tests.plain_catalog import FIXED_LABELS
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_catalog_df,
    evaluate,
    ids,
    table,
)

# Each case is (comma-separated tags, single tag, expected merged list).
MERGE_CASES = [
    ("Beef, Veal, Game (deer, venison)", None, ["Beef and Venison, Veal"]),
    (
        "Poultry, Rich fish (salmon, tuna etc)",
        "Chicken and Turkey",
        ["Chicken and Turkey", "Meaty and Oily Fish"],
    ),
    (None, "Shellfish, Crab and Lobster", ["Shellfish, Crab and Lobster"]),
    (
        "Shellfish, Crab and Lobster",
        None,
        ["Shellfish, Crab and Lobster", "Crab and Lobster"],
    ),
    ("Game (deer,venison)", " pasta ", ["Game (deer,venison)", "Tomato-based Dishes"]),
    ("Aperitif, APPETIZERS  and snacks", "aperitif", None),
    (None, "  ", None),
    ("", None, None),
    (" ,, Lamb , lamb,", "LAMB", ["Lamb"]),
    ("white fish, Lean fish", None, ["white fish"]),
    ("A (b, (c), d), E", None, ["A (b, (c), d)", "E"]),
    ("A (b, c", None, ["A (b, c"]),
    ("A, b), C", None, ["A", "b)", "C"]),
    (")(a,b", None, [")(a,b"]),
    ("[a, b]", None, ["[a", "b]"]),
    (
        "한우,\tGoat\ncheese",
        'Crème "brûlée"',
        ["한우", "Goats' Cheese and Feta", 'Crème "brûlée"'],
    ),
]


def test_backfill_stores_the_merged_list(spark):
    rows = [
        {"id": n, "vv_parings": tag_list, "ws_paring": single_tag}
        for n, (tag_list, single_tag, _) in enumerate(MERGE_CASES, start=1)
    ]
    actual = collect_by_key(
        backfill_tags(make_catalog_df(spark, rows)).table(), "id", "pairing"
    )
    expected = [
        merged and json.dumps(merged, ensure_ascii=False)
        for _, _, merged in MERGE_CASES
    ]
    assert [actual[row["id"]] for row in rows] == expected


def test_backfill_matches_python_reference_on_random_lists(spark):
    def reference_merge(tag_list: str, single_tag: str) -> str | None:
        normalized = map(
            brute_force.tidy,
            [*brute_force.split_outside_brackets(tag_list), single_tag],
        )
        canonical = (
            FIXED_VOCABULARY.labels.get(tag.lower(), tag) for tag in normalized if tag
        )
        filtered = [
            tag for tag in canonical if tag.lower() not in FIXED_VOCABULARY.stop_tags
        ]
        deduplicated = [
            variants[0]
            for variants in brute_force.group_by(filtered, str.lower).values()
        ]
        return json.dumps(deduplicated, ensure_ascii=False) if deduplicated else None

    rng = random.Random(3)
    tokens = [
        "Beef",
        " VEAL",
        "aperitif",
        "lamb\n",
        "Lamb",
        "ΟΣ",
        "ος",
        *"İ()",
        "",
        '"\\\x01',
    ]
    inputs = [
        (",".join(rng.choices(tokens, k=rng.randrange(16))), rng.choice(tokens))
        for _ in range(5_000)
    ]
    rows = [
        {"id": n, **dict(zip(TAG_COLUMNS, row))}
        for n, row in enumerate(inputs, start=1)
    ]
    actual = collect_by_key(
        backfill_tags(make_catalog_df(spark, rows)).changes(), "id", "after"
    )
    assert actual == {n: reference_merge(*row) for n, row in enumerate(inputs, start=1)}


def test_every_fixed_synonym_maps_to_its_label(spark):
    cases = [
        (tag, label) for label, synonyms in FIXED_LABELS.items() for tag in synonyms
    ]
    rows = [
        {"id": n, "ws_paring": tag.upper()} for n, (tag, _) in enumerate(cases, start=1)
    ]
    actual = collect_by_key(
        backfill_tags(make_catalog_df(spark, rows)).changes(), "id", "after"
    )
    assert actual == {
        n: json.dumps([label]) for n, (_, label) in enumerate(cases, start=1)
    }
    assert len(cases) == len(SYNONYMS) == 19


def test_backfill_preserves_existing_values_even_if_empty(spark):
    existing = {0: None, 1: "", 2: "broken", 3: None}
    rows = [
        {"id": n, "ws_paring": "Pasta", "pairing": text} for n, text in existing.items()
    ]
    assert ids(backfill_tags(make_catalog_df(spark, rows)).changes()) == [3]


def test_split_matches_python_reference_on_bracket_combinations(spark):
    rng = random.Random(2)
    texts = [
        "".join(chars) for size in range(8) for chars in product("(),x", repeat=size)
    ]
    texts += ["".join(rng.choices("(()),,ab \t\u2028", k=40)) for _ in range(2000)]
    texts += [None, "(" * 3000 + "a,b" + ")" * 3000 + ",c", "a (b, c) d" * 5000]
    expected = [brute_force.split_outside_brackets(text) for text in texts]
    assert evaluate(spark, split_top_level, texts) == expected
    assert evaluate(spark, listed_tags, texts) == [
        list(map(brute_force.tidy, x)) for x in expected
    ]


def test_open_bracket_count_is_never_negative(spark):
    assert evaluate(spark, open_brackets, ["", "))(", "(()", "())", "(("]) == [
        0,
        1,
        1,
        0,
        2,
    ]


@pytest.mark.parametrize("entries", [0, 1, 2, 1_000])
def test_lookup_label_handles_any_vocabulary_size(spark, entries):
    prefixes = ["lamb", 'crème "brûlée"', "한우", "😀\\"]
    labels = {f"{prefixes[n % 4]} {n}": f"Label {n}" for n in range(entries)}
    input_tags = [
        f"{prefix.upper()} {n}" for prefix, n in product(prefixes, range(entries + 1))
    ]
    actual = evaluate(
        spark, lambda tag: lookup_label(tag, labels), [*input_tags, "", None]
    )
    assert actual == [*(labels.get(tag.lower(), tag) for tag in input_tags), "", None]


def test_canonicalize_deduplicate_and_exclude_operators(spark):
    vocab = InlineVocabulary.of(
        [("a  b", " C "), ("A B", "ignored"), ("c", "D"), ("e", None)], []
    )
    rows = [(1, [" A\tb", "c", "e", "E", "d"]), (2, [])]
    df = table(spark, "id BIGINT, tags ARRAY<STRING>", rows)
    canonical_df = canonicalize_tags(df, "tags", vocab)
    assert collect_by_key(canonical_df, "id", "tags") == {
        1: ["C", "D", "e", "E", "d"],
        2: [],
    }
    assert collect_by_key(distinct_tags(canonical_df, "tags"), "id", "tags") == {
        1: ["C", "D", "e"],
        2: [],
    }
    assert collect_by_key(exclude_tags(canonical_df, "tags", [" E "]), "id", "tags")[
        1
    ] == ["C", "D", "d"]
    assert collect_by_key(exclude_tags(canonical_df, "tags", []), "id", "tags")[1] == [
        "C",
        "D",
        "e",
        "E",
        "d",
    ]


def test_distinct_tags_handles_unicode_newlines_and_nulls(spark):
    tokens = [*"aA\nΣσİ", "a\nA", "A\na", "", "ΟΣ", "ος", "οσ", "i\u0307", None]
    tag_lists = [
        list(combo) for size in range(4) for combo in product(tokens, repeat=size)
    ]
    df = table(
        spark, "id BIGINT, tags ARRAY<STRING>", enumerate(tag_lists)
    ).repartition(2)
    actual = collect_by_key(distinct_tags(df, "tags"), "id", "tags")
    for n, input_tags in enumerate(tag_lists):
        variants = brute_force.group_by(
            [tag for tag in input_tags if tag is not None], str.lower
        )
        assert actual[n] == [first for first, *_ in variants.values()]


@pytest.mark.usefixtures("eager_splitting")
def test_rebuild_matches_sql_when_vocabulary_exceeds_inline_limit(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(vocabulary, "INLINE_ENTRIES", 2)
    rebuilt = tags.rebuild_tags_with_vocabulary(spark, awkward_tables).toArrow()
    assert_matches_sql(rebuilt, tags_sql.REBUILD_TAGS_WITH_VOCABULARY, awkward_tables)
