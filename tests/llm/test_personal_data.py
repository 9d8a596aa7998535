"""Test anchor-based PII detection against a full regex scan. All data and credentials are synthetic."""

from __future__ import annotations

import re
import time
from random import Random

import pytest

from rollbook.llm import queries
from rollbook.llm.personal_data import (
    STRICT_KINDS,
    find_spans,
    redact,
    with_personal_data,
)
from tests.llm.corpora import documents
from tests.support import data_dir, sort_rows, sha256, collect_sorted


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        16 <= len(extract_digits(text)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_strict_spans_equal_leftmost_regex_matches():
    rng, seen_kinds = Random(1), set()
    fragments = [
        *"@@..+ -()a_é:1",
        "0",
        "25",
        "256",
        "0001",
        "1.2",
        ".3.4",
        "x.org",
        "4111",
        "1111 ",
        "4111111111111111",
    ]
    for _ in range(30_000):
        text = "".join(
            rng.choices(
                [*fragments, "+1", "🙂", "٣", "token=", "\n"], k=rng.randrange(16)
            )
        )
        assert [
            span for span in find_spans(text) if span.kind in STRICT_KINDS
        ] == find_pii_spans(text), text
        seen_kinds |= {kind for kind, _, _ in find_pii_spans(text)}
    assert seen_kinds == set(STRICT_KINDS)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "write to ana.ro [at] school [dot] example now",
            [("spelled_email", "ana.ro [at] school [dot] example")],
        ),
        ("from 2001:db8::8a2e:370 today", [("ipv6", "2001:db8::8a2e:370")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("SSN is 000-12-3456", [("account", "000-12-3456")]),
        ("4111 1111 1111 1111 12 29", [("account", "4111 1111 1111 1111")]),
        (
            "+1 (555) 555-0100 4111111111111111",
            [("account", "4111111111111111"), ("telephone", "+1 (555) 555-0100")],
        ),
        ("Phone: (555) 555-0100.", [("telephone", "(555) 555-0100")]),
        ("lives at 12 Old Mill Road, Norland", [("street", "12 Old Mill Road")]),
        ("ftp://ana:letmein@host/file", [("login", "ana:letmein")]),
        (
            'password=0000aaaa; token = "not real"',
            [("secret", "0000aaaa"), ("secret", "not real")],
        ),
        (f"key AKIA{'X' * 16} here", [("secret", f"AKIA{'X' * 16}")]),
        (
            "The secret: patience. At 12:30:45 std::vector took Drive C, account 12, version 3.4.1, a @ b",
            [],
        ),
        ("IBAN GB00 WEST 1234 5698 7654 32 and 4111111111111112 and 1.2.3.256", []),
    ],
)
def test_context_cues_add_only_validated_spans(text, found):
    assert [(kind, text[start:end]) for kind, start, end in find_spans(text)] == found


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "1.", "a@", "+1 ", "a:", "token=", "://a:", 'token="', "(at)a"],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_redact_replaces_overlapping_spans_once_and_preserves_other_data(spark):
    padding = "🙂 " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        *[(4, "to a@10.0.0.1!")] * 2,
        (None, f"{padding}+1 555 555 0100"),
    ]
    docs = documents(spark, rows)
    expected = sort_rows(
        [*rows[:3], *[(4, "to [EMAIL]!")] * 2, (None, f"{padding}[PHONE]")]
    )
    assert redact(docs).columns == docs.columns
    assert (
        collect_sorted(redact(docs), "doc_id", "text")
        == collect_sorted(with_personal_data(docs), "doc_id", "redacted")
        == expected
    )
    assert with_personal_data(docs).filter("doc_id IS NULL").first().spans == [
        ("phone", 400_000, 400_015)
    ]
    assert redact(documents(spark, [])).isEmpty()


def test_report_counts_and_hashes_strict_spans_in_sample_data(spark):
    dataset_dir, expected = data_dir("sf0.01"), []
    for doc_id, text in collect_sorted(
        queries.read_table(spark, dataset_dir, "documents"), "doc_id", "text"
    ):
        spans = find_pii_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in STRICT_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert (
        collect_sorted(queries.personal_data_spans(spark, dataset_dir).drop("spans"))
        == expected
    )
