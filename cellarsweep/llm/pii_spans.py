"""Extraction of high-confidence and candidate PII spans from text.

This is the only step that needs Python, because Spark's regex functions do not return match
offsets. Every pattern runs in time linear in the text length.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_WORDS = 12

# Honorifics, capitalised stop words that often appear next to a name, and surname particles.
TITLES = "Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
NAME_STOP_WORDS = (
    "An And As Ask At But By Call Contact Das Der Die El For From Hello Hi If In La Le Les Los "
    "Meet Of On Please Thanks That The Then This To Today When With Yesterday"
)
NAME_PARTICLES = "al bin da de del den der di du la le van von"

FINDINGS_SCHEMA = (
    "array<struct<start:int, rank:int, end:int, kind:string, covered:boolean, valid:boolean, "
    "value:string, before:string, after:string>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "rank", "end")]
    + [("kind", pa.string()), ("covered", pa.bool_()), ("valid", pa.bool_())]
    + [(name, pa.string()) for name in ("value", "before", "after")]
)

# Character classes for uppercase and lowercase Latin, Greek and Cyrillic letters.
_CAPITAL, _SMALL = (
    f"[{''.join(filter(has_case, map(chr, range(0x530))))}]"
    for has_case in (str.isupper, str.islower)
)
_TITLE, _OTHER, _PARTICLE = (
    x.replace(" ", "|") for x in (TITLES, NAME_STOP_WORDS, NAME_PARTICLES)
)
_NAME_WORD = (
    rf"(?!(?:{_TITLE}|{_OTHER})\b)(?:{_CAPITAL}['’])?"
    rf"{_CAPITAL}{_SMALL}++(?:-?{_CAPITAL}{_SMALL}++|-{_SMALL}++)*+"
)
_NAME_PART = rf"(?:{_NAME_WORD}|{_CAPITAL}\.(?= {_CAPITAL}))"
_NAME_RUN = re.compile(
    rf"(?={_CAPITAL})\b((?:{_TITLE})\.? )?"
    rf"({_NAME_PART}(?: (?:(?:{_PARTICLE}) ){{0,2}}{_NAME_PART})*+)"
)
_HEX = "[0-9A-Fa-f]{1,4}"
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

Spans = Iterator[tuple[int, int]]


class Pattern(NamedTuple):
    """Matcher and validator for one ``kind``, run only on texts matching the ``trigger`` regex."""

    kind: str
    trigger: str
    find: Callable[[str], Spans]
    is_valid: Callable[[str], bool | None] = lambda value: None


def _matches(pattern: str) -> Callable[[str], Spans]:
    """Build a matcher yielding the span of each leftmost match, or of its capture group if any."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(match.lastindex or 0) for match in compiled.finditer(text)
    )


def _find_emails(text: str) -> Spans:
    """Find emails by scanning back from each domain, to avoid trying every start position."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _find_names(text: str) -> Spans:
    """Find maximal runs of two or more capitalised words or initials, or one word after a title."""
    return (
        match.span(2)
        for match in _NAME_RUN.finditer(text)
        if match[1] or " " in match[2]
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn_check(value: str) -> bool:
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    terms = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def _is_ipv6(value: str) -> bool | None:
    """Validate an IPv6 address. Return None if it could be source code, such as ``1::2``."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return bool(_extract_digits(value) and re.search(r"\w{3}", value)) or None


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


# Valid matches of these patterns are always treated as PII, regardless of labeler votes.
HIGH_CONFIDENCE_PATTERNS = (
    Pattern("email", "@", _find_emails),
    Pattern(
        "ip",
        r"[0-9]\.[0-9]+\.",
        _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
    ),
    Pattern(
        "card",
        r"[0-9](?:[ -]?[0-9]){11}",
        _matches(r"[0-9](?:[ -]?[0-9])++"),
        _passes_luhn_check,
    ),
    Pattern(
        "phone",
        r"\+[0-9]",
        _matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)

# These patterns only generate candidate spans for the labelers to vote on.
CANDIDATE_PATTERNS = (
    Pattern(
        "email_address",
        r"@|[\[(]at[\])]| dot ",
        _matches(
            r"(?<![\w.+-])[\w.+-]{1,64}+(?:@| ?[\[(]at[\])] ?| at (?=[\w-]{1,63} dot ))"
            r"[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,4}"
        ),
    ),
    Pattern(
        "phone_number",
        "[0-9]{2}",
        _matches(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
            r"|(?:\+|\(?\b)[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}\b"
        ),
    ),
    Pattern(
        "card_number",
        "[0-9]{4}",
        _matches(
            r"\b[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})\b"
        ),
        _passes_luhn_check,
    ),
    Pattern(
        "ip_address",
        ":[0-9A-Fa-f]*:",
        _matches(
            rf"(?<!\w)(?:::|{_HEX}::|{_HEX}:{_HEX}::?)(?:{_HEX}::?){{0,6}}"
            rf"(?:[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}|{_HEX}|(?<=::))(?!\w)"
        ),
        _is_ipv6,
    ),
    Pattern(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _matches(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        _is_iban,
    ),
    Pattern("national_id", "-[0-9]{2}-", _matches(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")),
    Pattern(
        "secret",
        "[=:]|AKIA|ghp_",
        _matches(
            r"""(?i:password|passwd|secret|token|key)["']? ?[=:] ?["']?([^\s"',;]{6,}+)"""
            r"|\b(AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36})\b"
        ),
    ),
    Pattern(
        "person",
        rf"(?:\p{{Lu}}[\p{{Ll}}-]+|(?:\PL\p{{Lu}}|^\p{{Lu}}|{_TITLE})\.) "
        rf"(?:(?:{_PARTICLE}) )*\p{{Lu}}",
        _find_names,
    ),
)

_PATTERNS = HIGH_CONFIDENCE_PATTERNS + CANDIDATE_PATTERNS


def _scan_text(text: str, ranks: list[int], context_regex: re.Pattern) -> list[tuple]:
    findings = []
    covered_mask = bytearray(len(text))
    reversed_text = text[::-1]
    for rank in ranks:
        kind, _, find, is_valid = _PATTERNS[rank]
        for start, end in find(text):
            valid = is_valid(text[start:end])
            if rank < len(HIGH_CONFIDENCE_PATTERNS) and valid is not False:
                covered_mask[start:end] = b"\1" * (end - start)
                findings.append((start, rank, end, kind, False, True, None, None, None))
            # Requiring a word in every candidate bounds how many context windows can overlap.
            elif (
                rank >= len(HIGH_CONFIDENCE_PATTERNS)
                and context_regex.match(text, start, end)[0]
            ):
                before = context_regex.match(reversed_text, len(text) - start)[0][::-1]
                text_fields = text[start:end], before, context_regex.match(text, end)[0]
                findings.append(
                    (
                        start,
                        rank,
                        end,
                        kind,
                        all(covered_mask[start:end]),
                        valid,
                        *text_fields,
                    )
                )
    return sorted(findings, key=lambda finding: finding[:2])


def find_spans(texts: pa.Array, context_words: int = CONTEXT_WORDS) -> pa.Array:
    """Return each text's high-confidence and candidate spans, matching ``FINDINGS_SCHEMA``.

    Spans are sorted by start, then by ``rank``, the index of their pattern in ``_PATTERNS``. A
    candidate includes its text and up to ``context_words`` whole words on either side, and is
    marked ``covered`` if it lies entirely within high-confidence spans.
    """
    context_regex = re.compile(rf"(?:\W*+\w++){{0,{max(context_words, 1)}}}")
    any_trigger = "|".join(pattern.trigger for pattern in _PATTERNS)
    triggered_rows = pc.indices_nonzero(pc.match_substring_regex(texts, any_trigger))
    triggered_texts = texts.take(triggered_rows)
    ranks_by_row = defaultdict(list)
    for rank, pattern in enumerate(_PATTERNS):
        is_triggered = pc.match_substring_regex(triggered_texts, pattern.trigger)
        for row in triggered_rows.filter(is_triggered).tolist():
            ranks_by_row[row].append(rank)
    findings_by_row = {
        row: _scan_text(texts[row].as_py(), ranks_by_row[row], context_regex)
        for row in ranks_by_row
    }
    return pa.array(
        (findings_by_row.get(row, []) for row in range(len(texts))),
        pa.list_(_FINDING_ARROW_TYPE),
    )
