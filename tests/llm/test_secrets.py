"""Tests for secret scanning. All credentials in this file are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import queries
from forgelake.llm.automaton import build_match_automaton, build_start_automaton
from forgelake.llm.secrets import RULES, Rule, SecretScanner, find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column_by_doc_id, documents

SCANNER = SecretScanner()
TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "APIKEY",
    "=",
    ":",
    " ",
    " " * 150,
    '"',
    "'",
    "AKIA",
    "Z9" * 8,
    "0af1" * 6,
]
TEXT_FRAGMENTS += [
    "f",
    "x",
    "é",
    "😀",
    "\n",
    "K",
    "ghp_",
    "eyJ",
    ".",
    "Bearer ",
    "://",
    "@",
    "AIza",
    "xoxb-",
    "c0" * 100,
]


def reference_secret_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_automaton_matches_per_rule_regex_search(texts):
    assert SCANNER.scan(pa.array(texts)) == [
        reference_secret_spans(text) for text in texts
    ]


def test_dfa_minimisation_yields_expected_state_count():
    # Eight states encode the last three characters, plus one dead state.
    assert len(build_match_automaton(["[ab]*a[ab][ab]"]).transitions) == 9
    assert len(build_match_automaton(["(ab|ab)+|(ab)(ab)*"]).transitions) == len(
        build_match_automaton(["(ab)+"]).transitions
    )


def test_vectorized_states_match_sequential_scan():
    automaton = build_start_automaton(["x(aa)*y"])
    data = b"y" + b"a" * 1000 + b"xy" + b"a" * 777 + b"x"
    state = 0
    expected_states = [
        state := automaton.transitions[state, automaton.byte_classes[byte]]
        for byte in data
    ]
    assert automaton.states_over(data).tolist() == expected_states


@pytest.mark.parametrize("pattern", [r"(a)\1", r"a(?=b)", r"^a", r"a*", "é"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([Rule("odd", pattern)])


def test_scans_full_text_without_matching_across_documents(spark):
    private_key = (
        "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    )
    texts = [
        "token=",
        "abcdefgh",
        "token=token: abcdefgh",
        f"é {private_key}",
        "ü " * 10**6 + "secret: 'hunter22'",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_column_by_doc_id(
        find_secrets(documents(spark, texts).coalesce(1)), "secrets"
    )
    assert [list(map(tuple, spans)) for spans in actual] == [
        reference_secret_spans(text or "") for text in texts
    ]
    assert (
        actual[:3] == [[], [], []]
        and actual[3] == [("private_key", 2, 2 + len(private_key))]
        and actual[4]
    )


def test_report_counts_and_digest_cover_only_base_rules(spark, tmp_path):
    documents(spark, [f"token = {'ab12' * 6} xoxb-{'Z' * 20}"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:0:32,hex:8:32"
    expected = (
        0,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},chat:33:58",
    )
    assert queries.secret_findings(spark, str(tmp_path)).collect() == [expected]
