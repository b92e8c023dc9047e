"""Helpers for labelled text spans. Offsets are zero-based code point positions, and the end is exclusive."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the order of `kinds`, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a `[KIND]` placeholder. Spans must be sorted; overlapping ones merge into the first."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))
