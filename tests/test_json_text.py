"""All JSON here is made up for the tests, and much of it is corrupted on purpose."""

import json
import random

import pytest

from cellarsweep.functions import json_text
from cellarsweep.functions.json_text import from_json_list, to_json_list
from cellarsweep.plans import imports
from cellarsweep.plans.imports import FIELDS, import_lines, parse_lines
from cellarsweep.sources import schemas
from tests.brute_force import tidy
from tests.support import to_multiset, collect_by_key, evaluate, table

INVALID = object()


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def generate_corrupted_texts(texts, count):
    rng = random.Random(3)
    tokens = [*"\"\\,:[]{} \t\n'1-.eu/", "", "null", "\xa0", "\x01"]
    for text in rng.choices(texts, k=count):
        position = rng.randrange(len(text) + 1)
        yield text[:position] + rng.choice(tokens) + text[position + rng.randrange(2) :]


def test_to_json_list_matches_json_dumps(spark):
    lists = [
        ["a"],
        ['x",', ",", '", "'],
        ["[ a ]", "\\", "/"],
        ["é한😀\u200b\x7f"],
        ["\b\x01"],
    ]
    df = table(spark, "id BIGINT, tags ARRAY<STRING>", enumerate([*lists, []]))
    actual = collect_by_key(df.withColumn("text", to_json_list("tags")), "id", "text")
    expected = [json.dumps(tags, ensure_ascii=False) for tags in lists]
    assert actual == dict(enumerate([*expected, None]))


def test_from_json_list_parses_only_string_arrays(spark):
    valid_texts = [
        "[]",
        ' [ "a" ,\n"b\\u00e9\\n\\/" ] ',
        '["\\"", "\\\\", ""]',
        '["😀"]',
    ]
    long_text = json.dumps(["é\n"] * 20_000)
    texts = [
        None,
        "null",
        '["a"]\n[]',
        long_text,
        *valid_texts,
        *generate_corrupted_texts(valid_texts, 3000),
    ]

    def get_expected_list(text):
        value = parse_strict_json(text)
        return (
            value
            if isinstance(value, list) and all(isinstance(x, str) for x in value)
            else None
        )

    assert evaluate(spark, from_json_list, texts) == [
        get_expected_list(text) for text in texts
    ]


@pytest.mark.parametrize("longest_for_spark", [0, 1000])
def test_line_status_matches_strict_parser(spark, monkeypatch, longest_for_spark):
    monkeypatch.setattr(json_text, "LONGEST_FOR_SPARK", longest_for_spark)
    json_objects = [
        '{"name": "a", "ws_name": null}',
        '{"name": 1, "name": "b"}',
        '{"name": "b", "name": [1]}',
        '{"name": "b", "name": null}',
        '{"ws_url": {"a": 1, "a": 2}, "name": "c"}',
        '{"name": "c", "name": {"a": 1, "a": 2}}',
        '{"x": {"a": 1, "a": -2.5e3}, "name": "12"}',
        '{"n\\u0061me": "true", "_seal": 1}',
        '{"name": "{\\"a\\":1}", "NAME": 2}',
        '{"winery_name": " ", "vv_parings": "Beef"}',
    ]
    edge_cases = [
        None,
        "",
        "{}]",
        "{},{}",
        '{"x": NaN}',
        '{"x": 01}',
        "\ufeff{}",
        '{"name": 1e999}',
    ]
    payloads = [
        *json_objects,
        *edge_cases,
        *generate_corrupted_texts(json_objects, 4000),
    ]

    def get_expected_status(text):
        value = parse_strict_json(text)
        if not isinstance(value, dict):
            return "malformed"
        if any(not isinstance(value.get(field), str | None) for field in FIELDS):
            return "bad_type"
        return (
            "ok" if any(tidy(value.get(field)) for field in FIELDS[:3]) else "no_name"
        )

    lines_df = table(
        spark, schemas.IMPORT_LINES, [(n, "f", text) for n, text in enumerate(payloads)]
    )
    status_df = parse_lines(lines_df.repartition(2)).select("payload", "status")
    assert dict(status_df.collect()) == {
        text: get_expected_status(text) for text in payloads
    }


def test_status_is_independent_of_payload_size_and_nesting_depth(spark):
    digits = "9" * 5_000
    nested = "[" * 100_000 + "]" * 100_000
    expected = {
        f'{{"name": "a", "x": {digits[:1001]}}}': "ok",
        f'{{"name": "a", "x": {digits}.{digits}}}': "ok",
        f'{{"name": "a", "x": {nested}}}': "ok",
        f'{{"name": "a", "{"k" * 50_000}": 1}}': "ok",
        f'{{"name": "\\ud800", "x": {digits}}}': "ok",
        f'{{"name": {digits}}}': "bad_type",
        f'{{"name": {nested}}}': "bad_type",
        f'{{"name": "a", "x": [{nested}}}': "malformed",
        f'{{"name": "a", "x": 0{digits}}}': "malformed",
    }
    lines_df = table(
        spark, schemas.IMPORT_LINES, [(n, "f", text) for n, text in enumerate(expected)]
    )
    assert collect_by_key(parse_lines(lines_df), "line_id", "status") == dict(
        enumerate(expected.values())
    )


def test_short_lines_skip_python_fallback(spark, monkeypatch):
    monkeypatch.delattr(imports, "fields_of_long_text")
    lines_df = table(
        spark, schemas.IMPORT_LINES, [(1, "f", '{"name": "a"}'), (2, "f", None)]
    )
    assert collect_by_key(parse_lines(lines_df), "line_id", "status") == {
        1: "ok",
        2: "malformed",
    }
    assert parse_lines(table(spark, schemas.IMPORT_LINES, [])).collect() == []


@pytest.mark.parametrize("keep_payload", [True, False])
def test_long_and_short_lines_are_returned_exactly_once(spark, keep_payload):
    names = {size: "n" * size for size in (1, 987, 988, 989, 5_000)}
    rows = [(size, "f", json.dumps({"name": name})) for size, name in names.items()]
    parsed_df = parse_lines(
        table(spark, schemas.IMPORT_LINES, [*rows, (0, "f", None)]), keep_payload
    )
    assert collect_by_key(parsed_df, "line_id", "name") == {0: None, **names}
    assert ("payload" in parsed_df.columns) == keep_payload


def test_import_is_idempotent(spark, store):
    valid_payload = '{"winery_name": "Alder", "name": "Brut", "ws_paring": "Pasta"}'
    lines_df = table(
        spark, schemas.IMPORT_LINES, [(1, "f", valid_payload), (2, "f", "{")]
    )
    for _ in range(2):
        import_lines(lines_df, store)
    accepted_df = store.read("accepted").select(
        "line_id", "name", "text_search", "pairing"
    )
    assert to_multiset(accepted_df) == to_multiset(
        [(1, "Brut", "Alder Brut", '["Tomato-based Dishes"]')]
    )
    assert to_multiset(store.read("quarantine")) == to_multiset(
        [(2, "f", "{", "malformed")]
    )
