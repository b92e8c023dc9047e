"""Detect keys, tokens and passwords by matching all rules in a single pass over the bytes."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgelake.llm.arrays import get_raw_bytes
from forgelake.llm.automaton import (
    SEPARATOR,
    build_match_automaton,
    build_start_automaton,
)
from forgelake.llm.batches import with_computed_columns
from forgelake.llm.columns import sanitize_text
from forgelake.llm.spans import SPANS_SCHEMA, Span, sort_spans


@dataclass(frozen=True)
class Rule:
    """A detection rule: a match of `pattern` is a secret if capture `group` has at least `min_length` bytes.

    Prefer `min_length` to counted repetition in the pattern, which multiplies the number of automaton states.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def confirms(self, matched: bytes) -> bool:
        secret = (
            re.fullmatch(self.pattern.encode(), matched)[self.group]
            if self.group
            else matched
        )
        return len(secret or b"") >= self.min_length


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    Rule("bearer", r"Bearer [\w.~+/-]+=*", 27),
    Rule("url_password", r"://[\w.%-]+:[\w.%!$&*+=~-]+@", 10),
    Rule("code_host", r"(gh[pousr]_|github_pat_|glpat-)[\w-]+", 26),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]+", 28),
    Rule("cloud", r"AIza[\w-]+", 39),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a `secrets` column of matched spans, sorted by start offset and then by the order of `rules`.

    Each rule finds its non-overlapping leftmost-longest matches, then drops those that are too short. Spans from
    different rules may overlap. Null or empty text yields no spans, long text is never truncated, and duplicate
    rows are preserved. Does not shuffle.
    """
    scanner = SecretScanner(rules)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        lambda texts: [scanner.scan(texts)],
        f"secrets {SPANS_SCHEMA}",
    )


class SecretScanner:
    """Finds the match starts of all rules in one backward pass, then scans forward only from those positions."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        patterns = [rule.pattern for rule in rules]
        self.rules = rules
        self.starts = build_start_automaton(patterns)
        self.ends = build_match_automaton(patterns)
        self.moves, self.accepts = (
            self.ends.transitions.tolist(),
            self.ends.accepts.tolist(),
        )
        self.hopeful = [
            self.ends.hopeful_states(rule_index).tolist()
            for rule_index in range(len(rules))
        ]

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        values, offsets = get_raw_bytes(texts)
        joined = np.insert(values, offsets[1:], SEPARATOR[0])
        spans_by_row = [[] for _ in range(len(texts))]
        if matches := list(self._matches(joined.tobytes())):
            kinds, starts, ends = zip(*matches)
            row_starts = offsets + np.arange(len(offsets))
            rows = np.searchsorted(row_starts, starts, "right") - 1
            byte_offsets = np.array([row_starts[rows], starts, ends])
            char_offsets = byte_offsets - np.searchsorted(
                np.flatnonzero(joined & 0xC0 == 0x80), byte_offsets
            )
            for row, *span in zip(
                rows, kinds, *(char_offsets[1:] - char_offsets[0]).tolist()
            ):
                spans_by_row[row].append(Span(*span))
        kind_order = [rule.kind for rule in self.rules]
        return [sort_spans(spans, kind_order) for spans in spans_by_row]

    def _matches(self, data: bytes) -> Iterator[Span]:
        """Yield the matches that meet their rule's minimum length, with byte offsets."""
        states = self.starts.states_over(data[::-1])[::-1]
        positions = np.flatnonzero((self.starts.accepts != 0)[states])
        rule_masks = self.starts.accepts[states[positions]]
        for rule_index, rule in enumerate(self.rules):
            end = 0
            for start in positions[rule_masks >> rule_index & 1 == 1].tolist():
                if start >= end:
                    end = self._longest_end(data, start, rule_index)
                    if rule.confirms(data[start:end]):
                        yield Span(rule.kind, start, end)

    def _longest_end(self, data: bytes, position: int, rule_index: int) -> int:
        state, end = 0, position
        while self.hopeful[rule_index][state]:
            state = self.moves[state][self.ends.byte_classes[data[position]]]
            position += 1
            if self.accepts[state] >> rule_index & 1:
                end = position
        return end
