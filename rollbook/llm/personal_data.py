"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords. A
deterministic parser then expands each anchor to its boundaries and validates the match. Text without
an anchor is not rescanned, and no shuffle is needed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import map_text_column, temp_column_name

# Strict kinds follow a fixed grammar. The others are detected from context keywords and looser formats.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *STRICT_KINDS,
    "spelled_email",
    "ipv6",
    "account",
    "telephone",
    "street",
    "login",
    "secret",
)

# Context keywords, in lower case except for the street suffixes.
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
ACCOUNT_KEYWORDS = ("account", "acct", "iban", "ssn", "passport")
TELEPHONE_KEYWORDS = ("tel:", "tel.", "phone", "mobile", "fax")
STREET_KEYWORDS = (
    "Street",
    "Avenue",
    "Road",
    "Boulevard",
    "Lane",
    "Drive",
    "St.",
    "Ave.",
    "Rd.",
)
# Well-known prefixes of AWS access keys and GitHub tokens.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_")

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_OR_COLON = frozenset(string.hexdigits + ":")
_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# These patterns are only matched at or next to an anchor.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_SPELLED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)+"
)
_NUMBER_OR_QUAD = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_FORMATTED_CARD_NUMBER = re.compile(
    r"(?<![0-9])(?=([2-6][0-9]{15}|3[47][0-9]{13}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}"
    r"|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5})(?![0-9]))"
)
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP_END = re.compile(r"[0-9](?=[ .]* )")
_COLON_GROUPS = re.compile(r"[0-9A-Fa-f:]*+")
_USER_AND_PASSWORD = re.compile(r"([^\s/:@]++:[^\s/@]++)@")
_ASSIGNED_VALUE = re.compile(
    r"""["']? {0,3}[:=] {0,3}(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"',;&]{6,}))"""
)
_ACCESS_KEY = re.compile(
    r"(?<![A-Za-z0-9])(A[KS]IA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})(?![A-Za-z0-9])"
)
_KEYWORD_SUFFIX = r"(?i: ?(?:number|no\.?|#))?(?: is)?[ :=#]{0,4}"
_IBAN = re.compile(
    _KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT_NUMBER = re.compile(_KEYWORD_SUFFIX + r"([A-Z]{0,2}[0-9](?:-?[0-9]){6,}+)\b")
_LOCAL_NUMBER = re.compile(
    _KEYWORD_SUFFIX + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])"
)
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w.'-]{0,20} ){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 73


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's bounds and its previous stop offset (``floor``), and returns its new stop
# offset and any matched spans. It is not called for anchors before that offset, which keeps the scan linear.
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column locating the personal data in ``text``, and a ``redacted`` copy of the text.

    Spans are ``(kind, start, end)`` with zero-based, end-exclusive code point offsets, sorted in ``KINDS`` order
    and then by start. Spans of different kinds may overlap, in which case a single ``[KIND]`` replaces them. Each
    row is scanned independently and in full. Null or empty text has no spans and is unchanged. Duplicate rows are
    kept, and empty input returns no rows. Existing columns with these two names are overwritten; all others are kept.
    """
    temp_col = temp_column_name()
    result_schema = (
        "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, redacted STRING"
    )
    scanned = docs.withColumn(
        temp_col, map_text_column(docs.sparkSession, "text", _scan, result_schema)
    )
    new_columns = {
        "spans": F.col(temp_col)["spans"],
        "redacted": F.coalesce(F.col(temp_col)["redacted"], "text"),
    }
    return scanned.withColumns(new_columns).drop(temp_col)


def redact(docs: DataFrame) -> DataFrame:
    """Redact personal data in ``text``, preserving all rows and other columns."""
    redacted = map_text_column(
        docs.sparkSession,
        "text",
        lambda texts: _scan(texts).field("redacted"),
        "STRING",
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def find_spans(text: str) -> list[Span]:
    spans: set[Span] = set()
    stop_offsets: dict[Parser, int] = {}
    for last_index, (length, parsers) in _build_anchor_automaton().iter(text):
        start = last_index + 1 - length
        for parser in parsers:
            if start >= (floor := stop_offsets.get(parser, 0)):
                stop_offsets[parser], matches = parser(
                    text, start, last_index + 1, floor
                )
                spans.update(matches)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _scan(texts: pa.Array) -> pa.StructArray:
    """Return the spans and redacted text per row. Unchanged texts are null to avoid sending them back to the JVM."""
    values = texts.to_pylist()
    spans = [find_spans(text or "") for text in values]
    redacted = [
        "".join(_iter_redacted_segments(text, hits)) if hits else None
        for text, hits in zip(values, spans)
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    columns = [pa.array(spans, pa.list_(span_type)), pa.array(redacted, pa.string())]
    return pa.StructArray.from_arrays(columns, ["spans", "redacted"])


def _iter_redacted_segments(text: str, spans: list[Span]) -> Iterator[str]:
    cursor = 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            yield f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    def get_case_variants(keywords: tuple[str, ...]) -> set[str]:
        return {
            variant
            for word in keywords
            for variant in (word, word.capitalize(), word.title(), word.upper())
        }

    automaton = ahocorasick.Automaton()
    for anchors, parsers in (
        ("@", [_parse_email]),
        (string.digits, [_parse_ipv4, _parse_card]),
        ("+", [_parse_phone]),
        (":", [_parse_ipv6]),
        (get_case_variants(("[at]", "(at)")), [_parse_spelled_email]),
        (["://"], [_make_value_parser(_USER_AND_PASSWORD, "login")]),
        (get_case_variants(SECRET_KEYWORDS), [_parse_secret]),
        (KEY_PREFIXES, [_parse_access_key]),
        (
            get_case_variants(ACCOUNT_KEYWORDS),
            [_parse_iban, _make_value_parser(_ACCOUNT_NUMBER, "account")],
        ),
        (
            get_case_variants(TELEPHONE_KEYWORDS),
            [_make_value_parser(_LOCAL_NUMBER, "telephone")],
        ),
        (STREET_KEYWORDS, [_parse_street_address]),
    ):
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_run_start(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    if span_start == start or not domain:
        return floor, []
    return domain.end(), [Span("email", span_start, domain.end())]


def _parse_spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    start -= text.endswith(" ", floor, start)
    span_start = _find_run_start(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _SPELLED_DOMAIN.match(text, end)
    if span_start == start or not domain:
        return floor, []
    return domain.end(), [Span("spelled_email", span_start, domain.end())]


def _parse_ipv4(text: str, start: int, _end: int, _floor: int) -> ParseResult:
    match = _NUMBER_OR_QUAD.match(text, start)
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    is_valid = match[1] and all((len(octet), octet) <= (3, "255") for octet in octets)
    return match.end(), [Span("ip", *match.span())] if is_valid else []


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_run_start(text, start, floor, _HEX_OR_COLON)
    span_end = _COLON_GROUPS.match(text, end).end()
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    ):
        return span_end, []
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_end, []
    return span_end, [Span("ipv6", span_start, span_end)]


def _parse_card(text: str, start: int, _end: int, _floor: int) -> ParseResult:
    digit_run = _DIGIT_RUN.match(text, start)
    if 16 <= len(_extract_digits(digit_run[0])) <= 19 and _passes_luhn(digit_run[0]):
        return digit_run.end(), [Span("card", *digit_run.span())]
    # Adjacent digits, such as an expiry date, invalidate the full run, so search within it for card numbers.
    candidates = _FORMATTED_CARD_NUMBER.finditer(text, *digit_run.span())
    return digit_run.end(), [
        Span("account", *card.span(1)) for card in candidates if _passes_luhn(card[1])
    ]


def _parse_phone(text: str, start: int, end: int, _floor: int) -> ParseResult:
    if not (match := _INTERNATIONAL_PHONE.match(text, start)):
        return end, []
    if 8 <= len(_extract_digits(match[0])) <= 15:
        return match.end(), [Span("phone", *match.span())]
    # If unrelated digits follow, use the longest prefix of digit groups with a valid phone number length.
    spans = []
    for group in _GROUP_END.finditer(text, *match.span()):
        if (n_digits := len(_extract_digits(text[start : group.end()]))) > 15:
            break
        spans = [Span("telephone", start, group.end())] if n_digits >= 8 else []
    return match.end(), spans


def _parse_secret(text: str, _start: int, end: int, _floor: int) -> ParseResult:
    if not (match := _ASSIGNED_VALUE.match(text, end)):
        return end, []
    is_prose = match[3] and match[3].rstrip(".!?").isalpha() and "=" not in match[0]
    return match.end(), (
        [] if is_prose else [Span("secret", *match.span(match.lastindex))]
    )


def _parse_access_key(text: str, start: int, end: int, _floor: int) -> ParseResult:
    match = _ACCESS_KEY.match(text, start)
    return (match.end(), [Span("secret", *match.span())]) if match else (end, [])


def _parse_iban(text: str, _start: int, end: int, _floor: int) -> ParseResult:
    if not (match := _IBAN.match(text, end)):
        return end, []
    iban = match[1].replace(" ", "")
    is_valid = (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    return match.end(), [Span("account", *match.span(1))] if is_valid else []


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    prefix = _STREET_ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    if not prefix or text[end : end + 1].isalpha():
        return floor, []
    return end, [Span("street", prefix.start(), end)]


def _make_value_parser(pattern: re.Pattern, kind: str) -> Parser:
    """Build a parser that matches ``pattern`` immediately after the anchor, with no further validation."""

    def parse(text: str, _start: int, end: int, _floor: int) -> ParseResult:
        match = pattern.match(text, end)
        return (match.end(), [Span(kind, *match.span(1))]) if match else (end, [])

    return parse


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character in string.digits]


def _passes_luhn(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(_DOUBLED_DIGITS[digit] for digit in digits[1::2])
    ) % 10 == 0
