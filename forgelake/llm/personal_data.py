"""Detect and redact PII: email and IP addresses, card numbers and phone numbers, including obfuscated ones."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.batches import with_computed_columns
from forgelake.llm.columns import temp_column_name, sanitize_text
from forgelake.llm.disguises import OBFUSCATION_PATTERN, DeobfuscatedText
from forgelake.llm.spans import SPANS_SCHEMA, Span, sort_spans, redact_spans


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of `pattern` and keeps those that pass `valid`.

    If the pattern starts with a repeated character class, `run` is that class. Matching is then attempted only at the
    start of such a run or the end of the previous match, which finds the same matches in linear, not quadratic, time.
    """

    kind: str
    pattern: str
    valid: Callable[[str], bool] = bool
    run: str = ""

    def find(self, text: str) -> Iterator[Span]:
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            end = match.end()
            if self.valid(match[0]):
                yield Span(self.kind, match.start(), end)


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

DETECTORS = (
    Detector(
        "email",
        rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        run=_EMAIL_LOCAL_CHAR,
    ),
    Detector("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, run="[0-9]"),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(_digits(text)) <= 15
    ),
)
KINDS = tuple(detector.kind for detector in DETECTORS)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `identifiers` (all PII spans) and `plain_identifiers` (the spans found without deobfuscation).

    The detectors run twice: on the original text, and after normalising homoglyphs, spelled-out digits, "at" and
    "dot". Spans from the second pass are mapped back, so all offsets refer to the original text. Spans are
    sorted by start, then by kind in `KINDS` order, and may overlap. Null or empty text has no spans. Texts are
    never truncated, and duplicate rows are preserved. Does not shuffle.
    """

    def detect_batch(texts: pa.Array) -> tuple[list, list]:
        all_spans = [[]] * len(texts)
        plain_spans = [[]] * len(texts)
        for row, source in _iter_candidate_rows(texts):
            all_spans[row], plain_spans[row] = identifiers(source)
        return all_spans, plain_spans

    return with_computed_columns(
        docs,
        sanitize_text(text),
        detect_batch,
        f"identifiers {SPANS_SCHEMA}, plain_identifiers {SPANS_SCHEMA}",
    )


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each identifier with a placeholder such as `[EMAIL]`. Nulls and texts without PII are unchanged.

    An identifier can mask an adjacent one, for example when its digits extend a card number. Redacted text is
    therefore rescanned until no matches remain.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        redacted = [None] * len(texts)
        for row, source in _iter_candidate_rows(texts):
            while spans := identifiers(source)[0]:
                source = redacted[row] = redact_spans(source, spans)
        return [redacted]

    redacted_col = temp_column_name()
    redacted_docs = with_computed_columns(
        docs, sanitize_text(text), redact_batch, f"{redacted_col} string"
    )
    return redacted_docs.withColumn(text, F.coalesce(redacted_col, text)).drop(
        redacted_col
    )


def identifiers(source: str) -> tuple[list[Span], list[Span]]:
    """Return all PII spans in a text, and the subset found without deobfuscation."""
    plain_spans = set(_detect(source))
    deobfuscated = DeobfuscatedText(source)
    deobfuscated_spans = (
        _detect(deobfuscated.text) if deobfuscated.text != source else []
    )
    all_spans = plain_spans | {
        Span(kind, *deobfuscated.source_range(start, end))
        for kind, start, end in deobfuscated_spans
    }
    return sort_spans(all_spans, KINDS), sort_spans(plain_spans, KINDS)


def _detect(text: str) -> list[Span]:
    return [span for detector in DETECTORS for span in detector.find(text)]


def _iter_candidate_rows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Iterate over rows that may contain PII. Every identifier needs a digit or an at sign, plain or obfuscated."""
    is_candidate = pc.match_substring_regex(texts, f"[0-9@]|{OBFUSCATION_PATTERN}")
    return zip(
        np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)),
        texts.filter(is_candidate).to_pylist(),
    )
