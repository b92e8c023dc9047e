"""Transducers that deobfuscate addresses and numbers while tracking character offsets into the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Map Cyrillic and Greek letters and a few symbols to their ASCII lookalikes.
HOMOGLYPHS = str.maketrans(
    "асԁеһіјорѕхуАВСЕНІЈКМОРЅТХαινορΑΒΕΗΙΚΜΝΟΡΤΧΥΖ−。",
    "acdehijopsxyABCEHIJKMOPSTXaivopABEHIKMNOPTXYZ-.",
)

_DIGIT_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_DOT = rf"(?: ?{_OPEN}(?:dot|\.){_CLOSE} ?| dot )"
# Excludes ASCII and the accented Latin-1 letters, which need no deobfuscation.
_NON_LATIN_CHAR = r"[^\x00-\x7f\xc0-\xff]"

# Prefilter: the transducers cannot add a digit or an at sign to text that does not match this pattern.
OBFUSCATION_PATTERN = (
    rf"{_NON_LATIN_CHAR}|(?i:\b(?:{_DIGIT_WORD}|dot)\b|{_OPEN}(?:at|\.){_CLOSE})"
)


class Edit(NamedTuple):
    """A replacement of the source span [`source_start`, `source_end`) by the output span [`start`, `end`)."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            output = self.replacement(match)
            if output != match[0]:
                start = match.start() + edits[-1].end - edits[-1].source_end
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


def normalize_character(char: str) -> str:
    """Normalize `char` to ASCII. Return an empty string if it is invisible, or `char` if it has no equivalent."""
    category = unicodedata.category(char)
    if category == "Nd":
        return str(unicodedata.digit(char))
    normalized = {"Cf": "", "Pd": "-"}.get(
        category, unicodedata.normalize("NFKC", char).translate(HOMOGLYPHS)
    )
    return normalized if normalized.isascii() else char


def _compile_word_pattern(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


TRANSDUCERS = (
    Transducer(
        re.compile(_NON_LATIN_CHAR), lambda match: normalize_character(match[0])
    ),
    # A bare "at" is a common word, so only replace it before a hostname whose dot is also obfuscated.
    Transducer(
        _compile_word_pattern(
            rf" ?{_OPEN}(?:at|@){_CLOSE} ?| @ | at (?=[a-z0-9.-]{{1,253}}{_DOT}[a-z])"
        ),
        lambda _: "@",
    ),
    Transducer(_compile_word_pattern(_DOT), lambda _: "."),
    Transducer(
        _compile_word_pattern(rf"\b({_DIGIT_WORD})\b(?:[ -](?={_DIGIT_WORD}\b))?"),
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    ),
    Transducer(_compile_word_pattern(r"(?:\bplus|\+) (?=[0-9])"), lambda _: "+"),
)


class DeobfuscatedText:
    """Text with all transducers applied, plus the edits needed to map offsets back to the source."""

    def __init__(self, source: str):
        self.text = source
        self.steps: list[list[Edit]] = []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self.steps.append(edits)

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span [`start`, `end`) back to its span in the source text."""
        for edits in reversed(self.steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1
