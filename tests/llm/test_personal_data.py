"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.disguises import OBFUSCATION_PATTERN, DeobfuscatedText
from forgelake.llm.personal_data import (
    find_personal_data,
    identifiers,
    redact_personal_data,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column_by_doc_id, documents

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "256",
    "10.0.",
    "0255",
    "4111 1111 1111 1111",
    "5550100",
]
OBFUSCATION_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    " (DOT) ",
    "one ",
    "Two",
    "​",
    "＠",
    "а",
    "٣",
    "ﬁ",
    "plus ",
    "é",
    "[.]",
]

OBFUSCATED_CASES = [
    ("write to ", "jo [at] mail [dot] example", " soon", "email"),
    ("or ", "jo.ann AT mail DOT example DOT org", ", please", "email"),
    ("ﬁrst 😀 ", "jо＠exаmple．org", " ﬂat", "email"),
    ("hidden ​", "j​o@exam­ple.org", "​ end", "email"),
    ("host ", "one nine two dot zero dot two dot seven", " is down", "ip"),
    ("host ", "192[.]0[.]2[.]7", "", "ip"),
    ("card ", "４１１１ １１１１ １１１１ １１１１", ".", "card"),
    ("card ", "four" + " one" * 15, " thanks", "card"),
    ("call ", "plus one two zero two five five five 0143", " now", "phone"),
]


def reference_pii_spans(text: str) -> set[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", candidate)))

    def is_luhn_valid(candidate: str) -> bool:
        return (
            sum(
                int(d)
                for i, n in enumerate(extract_digits(candidate)[::-1])
                for d in str(n * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return {
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    }


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS * 3 + OBFUSCATION_FRAGMENTS), max_size=25
    ).map("".join)
)
def test_plain_spans_match_reference_and_are_always_included(text):
    all_spans, plain_spans = identifiers(text)
    assert set(plain_spans) == reference_pii_spans(text) and set(plain_spans) <= set(
        all_spans
    )
    assert all(0 <= start < end <= len(text) for _, start, end in all_spans)
    assert not all_spans or re.search(f"[0-9@]|{OBFUSCATION_PATTERN}", text, re.ASCII)


@given(
    st.lists(st.sampled_from(["Q", "#", *OBFUSCATION_FRAGMENTS]), max_size=20).map(
        "".join
    )
)
def test_unchanged_characters_map_to_source_offsets(text):
    deobfuscated = DeobfuscatedText(text)
    source_spans = [
        deobfuscated.source_range(*match.span())
        for match in re.finditer("[Q#]", deobfuscated.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("[Q#]", text)]


def test_detects_adjacent_email_addresses():
    assert identifiers("a@b.c_d@e.f")[1] == [("email", 0, 5), ("email", 5, 11)]


def test_detects_obfuscated_identifiers_at_source_offsets(spark):
    result_df = find_personal_data(
        documents(
            spark,
            [
                prefix + obfuscated + suffix
                for prefix, obfuscated, suffix, _ in OBFUSCATED_CASES
            ],
        )
    )
    expected = [
        [(kind, len(prefix), len(prefix + obfuscated))]
        for prefix, obfuscated, _, kind in OBFUSCATED_CASES
    ]
    assert collect_column_by_doc_id(result_df, "identifiers") == expected
    assert not any(collect_column_by_doc_id(result_df, "plain_identifiers"))


@pytest.mark.parametrize(
    "text", ["Look at example.org for one or two hints.", "Meet at five. Привет, мир."]
)
def test_no_false_positives_in_ordinary_prose(text):
    assert identifiers(text) == ([], [])


def test_redaction_replaces_only_identifiers(spark):
    texts = [
        "é jo@example.org and 192.0.2.7.",
        "x" * 10**6 + " jo (at) example (dot) org!",
        *EDGE_CASE_TEXTS,
    ]
    expected = ["é [EMAIL] and [IP].", "x" * 10**6 + " [EMAIL]!", *EDGE_CASE_TEXTS]
    assert (
        collect_column_by_doc_id(redact_personal_data(documents(spark, texts)), "text")
        == expected
    )


def test_redacted_text_has_no_detectable_pii(spark):
    rng = Random(22)
    fragments = [
        *TEXT_FRAGMENTS,
        *OBFUSCATION_FRAGMENTS,
        "4111 1111 1111 1111 ",
        "192.0.2.7",
        "9@example.org",
    ]
    texts = [
        "4111 1111 1111 1111 192.0.2.7",
        *["".join(rng.choices(fragments, k=8)) for _ in range(3000)],
    ]
    redacted_df = redact_personal_data(documents(spark, texts))
    assert collect_column_by_doc_id(redacted_df, "text")[0] == "[CARD] [IP]"
    assert not any(
        collect_column_by_doc_id(find_personal_data(redacted_df), "identifiers")
    )
