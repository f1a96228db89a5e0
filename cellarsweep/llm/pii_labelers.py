"""Labeling functions and features, as column expressions over a ``find_spans`` candidate."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarsweep.llm.pii_spans import TITLES

FEATURE_BUCKETS = 1 << 13

# Gazetteers: common given names, top-level domains, IBAN countries and placeholders for secrets.
GIVEN_NAMES = (
    "Ahmed Alice Anna Antonio Barbara Bob Carlos Carmen Catherine Charles Daniel David Elizabeth "
    "Emily Emma Hans Isabel James Jane Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda "
    "Luis Maria Marie Mary Michael Mohammed Patricia Paul Peter Pierre Richard Robert Sabine Sarah "
    "Sophie Susan Thomas Wei William"
)
TOP_LEVEL_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in io it jp kr mx net nl org ru uk us"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR"
PLACEHOLDERS = (
    "changeme example false none null password placeholder redacted required string"
)
# Capitalised words that indicate a place, organisation, object or boilerplate phrase.
NON_PERSON_WORDS = (
    "Airport Avenue Bank Bay City College Company Corporation County Customer Department East "
    "Foundation Friend Group Hospital Hotel Inc Institute Island Lake License Ltd Madam Manager "
    "Member Mount Museum National New North Policy Public Reader Republic Reserved Rights River "
    "Road San School Service Sir Software South Square States Street Team United University User "
    "Valley"
)

# Keywords that precede each kind of PII, and negative keywords that precede other identifiers.
CONTEXT_KEYWORDS = {
    "email_address": "contact correo courriel e-mail email mail write",
    "phone_number": "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone",
    "card_number": "amex card carte karte mastercard tarjeta visa",
    "ip_address": "address client host ip ipv6",
    "iban": "account compte cuenta iban konto",
    "national_id": "security ssn tax",
    "secret": "api_key apikey passwd password secret token",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "build doi invoice isbn model order part serial sku tracking version"
)
SPEECH_VERBS = "asked dijo dit replied sagte said says told wrote"


class Labeler(NamedTuple):
    """A labeling function. ``vote`` is 1, -1 or 0 (abstain); ``assumed`` is its prior reliability."""

    name: str
    assumed: float
    vote: Callable[[Column], Column]


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _keyword_context_pattern(keywords: str) -> str:
    """Build a regex for text ending in a keyword, an optional parenthetical and up to two words."""
    return rf"(?iU)\b{_alternation_pattern(keywords)}(?:[^\w(]*+\([^()]*+\))?\W++(?:\w++\W++){{0,2}}$"


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _field_matches(finding: Column, field: str, patterns: Mapping[str, str]) -> Column:
    """Return whether ``field`` matches the pattern for the finding's kind, or null if it has none."""
    return F.coalesce(
        *(
            F.when(finding["kind"] == kind, finding[field].rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _vote_by_shape(finding: Column) -> Column:
    positive_patterns = {
        "email_address": r"@|[\[(]at[\])]",
        "phone_number": r"^(\+1\W?)?\(?[2-9]\d\d\W{1,2}\d{3}[.-]\d{4}$|^0[1-9]([ .]\d\d){4}$",
        "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
        "secret": r"^(?=.*\d)(?=.*[A-Za-z]).{12}",
        "person": r"\p{Ll} \p{Lu}\. \p{Lu}\p{Ll}| (Ma?c|O['’])\p{Lu}\p{Ll}+$",
    }
    negative_patterns = {
        "phone_number": r"^(\D*\d){0,6}$|^\d{4}\W\d\d\W\d\d\b|^\d\d\W\d\d\W\d{4}\b|^\d+(\.\d+){3}$",
        "secret": r"[(){}<>\[\]]",
    }
    return _vote(
        _field_matches(finding, "value", positive_patterns),
        _field_matches(finding, "value", negative_patterns),
    )


def _vote_by_checksum(finding: Column) -> Column:
    return _vote(finding["valid"], ~finding["valid"])


def _vote_by_gazetteer(finding: Column) -> Column:
    positive_patterns = {
        "email_address": rf"(?i)\W{_alternation_pattern(TOP_LEVEL_DOMAINS)}$",
        "secret": "^(AKIA|ghp_)",
        "person": f"(?:^| ){_alternation_pattern(GIVEN_NAMES)}[ -]",
    }
    negative_patterns = {
        "email_address": r"(?i)\.(gif|jpe?g|png|svg)$",
        "card_number": "^[^2-6]",
        "iban": f"^(?!{_alternation_pattern(IBAN_COUNTRIES)})",
    }
    return _vote(
        _field_matches(finding, "value", positive_patterns),
        _field_matches(finding, "value", negative_patterns),
    )


def _vote_by_vocabulary(finding: Column) -> Column:
    """Vote against common words in name or secret candidates, unless the gazetteer matches."""
    negative_patterns = {
        "person": rf"(?U)\b{_alternation_pattern(NON_PERSON_WORDS)}\b",
        "secret": rf"(?i)^{_alternation_pattern(PLACEHOLDERS)}\W*$|^[x*]+$",
    }
    return _vote(
        F.lit(False),
        _field_matches(finding, "value", negative_patterns)
        & (_vote_by_gazetteer(finding) < 1),
    )


def _vote_by_context(finding: Column) -> Column:
    cue_patterns = {
        kind: _keyword_context_pattern(keywords)
        for kind, keywords in CONTEXT_KEYWORDS.items()
    }
    cue_patterns["person"] = (
        rf"(?iU)\b(?:{_alternation_pattern(TITLES)}\.?|name is|name:) $"
    )
    has_speech_verb = _field_matches(
        finding, "after", {"person": rf"^ {_alternation_pattern(SPEECH_VERBS)}\b"}
    )
    has_cue = F.coalesce(
        _field_matches(finding, "before", cue_patterns) | has_speech_verb, F.lit(False)
    )
    return _vote(
        has_cue,
        ~has_cue
        & finding["before"].rlike(_keyword_context_pattern(NEGATIVE_CONTEXT_KEYWORDS)),
    )


def _vote_by_boundary(finding: Column) -> Column:
    """Vote against a span that is part of a longer number."""
    is_partial_number = finding["before"].rlike(r"\d[./-]\z") | finding["after"].rlike(
        r"^[./-]\d"
    )
    return _vote(F.lit(False), is_partial_number)


LABELERS = (
    Labeler("shape", 0.8, _vote_by_shape),
    Labeler("checksum", 0.95, _vote_by_checksum),
    Labeler("gazetteer", 0.8, _vote_by_gazetteer),
    Labeler("vocabulary", 0.99, _vote_by_vocabulary),
    Labeler("context", 0.8, _vote_by_context),
    Labeler("boundary", 0.9, _vote_by_boundary),
)


def votes(finding: Column) -> Column:
    return F.array(*(labeler.vote(finding) for labeler in LABELERS))


def text_features(finding: Column) -> Column:
    """Return two arrays of hashed features: one for a span's spelling and one for its context.

    The first word of a name is excluded to avoid label leakage. The gazetteer votes on that word,
    so a classifier trained on it would only memorise the gazetteer.
    """

    def extract_all(text: Column, pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern))

    def hash_features(**feature_groups: Column) -> Column:
        def to_buckets(group: str) -> Column:
            return F.transform(
                feature_groups[group],
                lambda x: F.pmod(F.hash(F.lit(group), x), F.lit(FEATURE_BUCKETS)),
            )

        return F.array_distinct(F.concat(*map(to_buckets, feature_groups)))

    value, before, after = (
        F.regexp_replace(finding[field], r"\d", "0")
        for field in ("value", "before", "after")
    )
    without_first_word = F.regexp_replace(value, "^[^ ]+ ", "")
    spelling = F.when(finding["kind"] == "person", without_first_word).otherwise(value)
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{Lu}+", "X"), r"\p{Ll}+", "x")
    words_before = F.reverse(extract_all(before, r"(?U)(\w+)"))
    words_after = extract_all(after, r"(?U)(\w+)")
    trigrams = extract_all(F.concat(F.lit("^"), spelling, F.lit("$")), "(?=(...))")
    return F.array(
        hash_features(
            trigram=trigrams, word=F.split(spelling, " "), shape=F.array(shape)
        ),
        hash_features(
            previous=F.slice(words_before, 1, 1),
            following=F.slice(words_after, 1, 1),
            earlier=F.slice(words_before, 1, 3),
            later=F.slice(words_after, 1, 3),
        ),
    )
