"""Every name, address, number and secret here is made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from cellarsweep.llm import newton, weak_supervision
from cellarsweep.llm.newton import ConvergenceWarning, SparseMatrix
from cellarsweep.llm.pii import (
    HIGH_CONFIDENCE_KINDS,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from cellarsweep.llm.pii_labelers import GIVEN_NAMES
from cellarsweep.llm.pii_spans import find_spans
from cellarsweep.llm.weak_supervision import fit_label_model, train_classifier
from tests.llm.corpora import documents, generate_text
from tests.support import to_multiset, collect_by_key

MASKING_CASES = {
    "😀 mail ann@mail.example.com, é": "😀 mail [EMAIL], é",
    "\ufefffrom 10.0.0.7\ufeff or 2001:db8::7334": "\ufefffrom [IP]\ufeff or [IP_ADDRESS]",
    "4111 1111 1111 1111": "[CARD]",
    "4111111111111111 224.1.2.3": "[CARD_NUMBER] [IP]",
    "+1 (415) 555-0132 or (415) 555-0199": "[PHONE] or [PHONE_NUMBER]",
    "Telefon: 030 1234567": "Telefon: [PHONE_NUMBER]",
    "root@10.0.0.7 logged in": "[EMAIL] logged in",
    "ann [at] example [dot] com": "[EMAIL_ADDRESS]",
    "SSN 123-45-6789": "SSN [NATIONAL_ID]",
    "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
    'token = "0a1b2c3d4e5f6a7b8c9d"': 'token = "[SECRET]"',
    "Contact Maria Quellen or Dr. Xeno Vartan": "Contact [PERSON] or Dr. [PERSON]",
    "with Mary Ann Walker-Reyes, Mr Okafor": "with [PERSON], Mr [PERSON]",
    "Ines McAllister, Kai O'Dwyer, Otto F. Brandl": "[PERSON], [PERSON], [PERSON]",
    "for Sarah North": "for [PERSON]",
    "as Élodie van der Hoek said": "as [PERSON] said",
    "fd12:3456:789a:1::1, fe80::1ff:fe23:4567:890a.": "[IP_ADDRESS], [IP_ADDRESS].",
    "to ::ffff:192.0.2.1": "to [IP_ADDRESS]",
    "telephone (our international switchboard, day and night): 030 1234 5678": (
        "telephone (our international switchboard, day and night): [PHONE_NUMBER]"
    ),
}
PII_FREE_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "released 2024-05-17 at 12:30:45",
    "order 415-555-0132",
    "4111111111111112 and 300.1.2.3",
    "password: required",
    "pi is 3.1415926535897932",
    "Dear Valued Customer",
    "The name of New York",
    "values[1::2] of a::b",
]


def base_spans(text):
    def digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        odd = digits(value)[::-2]
        even = digits(value)[-2::-2]
        return (sum(odd) + sum(sum(divmod(2 * digit, 10)) for digit in even)) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 12 <= len(digits(x)) <= 19 and passes_luhn(x),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
    ]
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [
        (HIGH_CONFIDENCE_KINDS[rule_index], start, end)
        for start, rule_index, end in matches
    ]


def test_high_confidence_spans_match_reference_regexes():
    rng = random.Random(10)
    fragments = [
        *"@@..+-_ (é",
        "a.b",
        "a@b.c",
        "1.2",
        ".0255",
        ".256",
        "4111",
        "1111 1111",
        "+49 30",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    detected = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in HIGH_CONFIDENCE_KINDS
        ]
        for spans in find_spans(pa.array(texts)).to_pylist()
    ]
    assert detected == list(map(base_spans, texts))
    assert {span[0] for spans in detected for span in spans} == set(
        HIGH_CONFIDENCE_KINDS
    )


@pytest.mark.parametrize(
    "run",
    [
        "a",
        "1",
        "1.",
        "a.",
        "@",
        "+1(",
        "key=",
        "a@b.c ",
        "1 ",
        "a:",
        "Ab ",
        "A. ",
        "Ab-",
        "::",
    ],
)
def test_long_repetitive_input_takes_linear_time(run):
    start_time = time.process_time()
    find_spans(pa.array([run * 40_000 + " x@y.z 1.2.3.4 +1 123456789012"]))
    assert time.process_time() - start_time < 2


def simulate_votes(
    accuracies: list[float], prior: float
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    true_labels = np.where(rng.random((50_000, 1)) < prior, 1, -1)
    votes = np.where(
        rng.random((50_000, len(accuracies))) < accuracies, true_labels, -true_labels
    )
    return true_labels.ravel() > 0, votes * (rng.random(votes.shape) < 0.6)


@pytest.mark.parametrize("prior", [0.5, 0.15])
def test_label_model_learns_reliabilities_and_class_prior_without_labels(prior):
    accuracies = [0.95, 0.85, 0.7, 0.6, 0.5]
    _, votes = simulate_votes(accuracies, prior)
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), np.full(5, 0.8)
    )
    assert model.reliabilities == pytest.approx(accuracies, abs=0.02)
    assert model.class_prior == pytest.approx(prior, abs=0.03)


def test_classifier_trained_on_soft_labels_beats_majority_vote():
    true_labels, votes = simulate_votes([0.95, 0.85, 0.7, 0.6], 0.5)
    feature = true_labels ^ (np.random.default_rng(12).random(len(true_labels)) < 0.1)
    ones = np.ones(len(true_labels))
    design_matrix = SparseMatrix(
        np.arange(len(true_labels)), feature.astype(int), ones, (len(true_labels), 2)
    )
    soft_labels = fit_label_model(votes, ones, np.full(4, 0.8)).labels
    predicted = (
        design_matrix @ train_classifier(design_matrix, soft_labels, ones, np.zeros(2))
        > 0
    )
    assert (
        np.mean(predicted == true_labels)
        > np.mean((votes.sum(axis=1) > 0) == true_labels) + 0.05
    )


def test_warns_when_fit_does_not_converge(monkeypatch):
    monkeypatch.setattr(weak_supervision, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(newton, "_MAX_ITERATIONS", 1)
    with pytest.warns(ConvergenceWarning, match="reliabilities"):
        fit_label_model(np.array([[1, 1]]), np.array([50]), np.full(2, 0.8))
    with pytest.warns(ConvergenceWarning, match="Newton"):
        indices, ones = np.zeros(1, int), np.ones(1)
        train_classifier(
            SparseMatrix(indices, indices, ones, (1, 1)), ones, 50 * ones, 0 * ones
        )


def generate_annotated_sentences(
    seed: int, count: int
) -> list[tuple[str, tuple | None]]:
    """Generate sentences, each paired with its one PII span or with None for a hard negative."""
    rng = random.Random(seed)

    def random_word() -> str:
        return generate_text(rng, 1).title()

    def fill_pattern(pattern: str, alphabet: str = "23456789") -> str:
        return re.sub("#", lambda _: rng.choice(alphabet), pattern)

    def random_iban() -> str:
        account = fill_pattern("#" * 18)
        return f"DE{98 - int(f'{account}131400') % 97:02d}{account}"

    def random_name() -> str:
        return f"{rng.choice([random_word(), rng.choice(GIVEN_NAMES.split())])} {random_word()}"

    specs = [
        *[
            ("person", template, random_name)
            for template in ("we met {} for lunch", "signed by {}, nurse")
        ]
        * 2,
        (
            None,
            "a ship sailed to {} in spring",
            lambda: f"{random_word()} {random_word()}",
        ),
        (
            None,
            "they drove along {} then",
            lambda: f"{random_word()} {rng.choice([random_word(), 'Road'])}",
        ),
        (
            "phone_number",
            "reach us on {} today",
            lambda: fill_pattern("(###) ###-####"),
        ),
        ("phone_number", "phone: {} now", lambda: fill_pattern("0## #### ####")),
        (None, "invoice {} is due", lambda: fill_pattern("0## #### ####")),
        (
            "ip_address",
            "seen from {} twice",
            lambda: fill_pattern("fd##:####::##1", "0123456789abcdef"),
        ),
        (None, "it ended at {} sharp", lambda: fill_pattern("1#:2#:3#")),
        (
            "email_address",
            "try {} instead",
            lambda: f"{random_word()} [at] example [dot] org",
        ),
        ("national_id", "her number is {} still", lambda: fill_pattern("1##-##-####")),
        ("iban", "pay into {} please", random_iban),
        (
            "secret",
            "with token={} set",
            lambda: fill_pattern("a1" + "#" * 20, "0123456789abcdef"),
        ),
        (None, "with token={} set", lambda: "placeholder"),
    ]
    samples = (
        (kind, template, make_value())
        for kind, template, make_value in rng.choices(specs, k=count)
    )
    return [
        (
            template.format(value),
            kind and (kind, template.index("{"), template.index("{") + len(value)),
        )
        for kind, template, value in samples
    ]


def test_detects_held_out_spans_of_every_kind_and_names_outside_gazetteer(spark):
    model = fit_span_model(
        documents(
            spark, enumerate(text for text, _ in generate_annotated_sentences(1, 3_000))
        )
    )
    unlisted_name_case = "we met Priya Raman for lunch", ("person", 7, 18)
    texts, spans = zip(unlisted_name_case, *generate_annotated_sentences(2, 1_500))
    rows = find_personal_data(documents(spark, enumerate(texts)), model).collect()
    detected_spans = {(row.doc_id, *span) for row in rows for span in row.spans}
    true_spans = {(n, *span) for n, span in enumerate(spans) if span}
    assert (0, *unlisted_name_case[1]) in detected_spans
    for kind in {span[1] for span in true_spans}:
        detected, expected = (
            {span for span in span_set if span[1] == kind}
            for span_set in (detected_spans, true_spans)
        )
        print(kind, len(detected & expected), len(detected), len(expected))
        assert len(detected & expected) >= 0.9 * max(len(detected), len(expected)), kind


def test_model_masks_additional_spans_and_leaves_clean_text_unchanged(spark):
    expected = {
        **MASKING_CASES,
        **dict(zip(PII_FREE_TEXTS, PII_FREE_TEXTS)),
        "a@b.io " * 5_000: "[EMAIL] " * 5_000,
    }
    docs_df = documents(spark, enumerate(expected))
    model = fit_span_model(docs_df)
    masked = collect_by_key(mask_personal_data(docs_df, model), "doc_id", "text")
    assert masked == dict(enumerate(expected.values()))
    assert model.kinds["email_address"].reliabilities["gazetteer"] > 0.95
    assert collect_by_key(find_personal_data(docs_df, model), "doc_id", "spans")[0] == [
        ("email", 7, 27)
    ]


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs):
    for docs_df in (odd_docs, no_docs):
        model = fit_span_model(docs_df)
        assert to_multiset(mask_personal_data(docs_df, model)) == to_multiset(docs_df)
        expected = [
            (row.asDict() | {"spans": []}).values() for row in docs_df.collect()
        ]
        assert to_multiset(find_personal_data(docs_df, model)) == to_multiset(expected)
