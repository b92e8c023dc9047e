"""Text quality rules using built-in Spark functions. Rules are evaluated per row, so no shuffle is needed."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm.columns import (
    WORD_PATTERN,
    matches,
    sanitize_text,
    with_struct_fields,
)

MAX_REMOVED_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_PUNCTUATION_RUN = r"[#*$%&|<>!?=~]{2,}"
_MENU_SEPARATOR = r" [|>»›•·/] "
_MENU_ENTRY = (
    r"(?i)^\W*+(?:home|menu|search|next|previous|back to top|skip to (?:main )?content|(?:log|sign) ?(?:in|out|up)"
    r"|read more|about us|contact us|share(?: this)?|page \d+(?: of \d+)?)\W*+$"
)
_NOTICE = (
    r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookie policy|uses? (?:of )?cookies|©"
    r"|enable javascript|lorem ipsum|our newsletter|licensed under|released under the .* license"
)
# Longer lines that mention a notice or a menu entry are treated as prose.
_NOTICE_CHARS, _MENU_ENTRY_CHARS = 160, 30
_CHARS_PER_PUNCTUATION_RUN = 25


def is_navigation(line: Column, chars: Column) -> Column:
    """Check whether the line is a single menu entry or a delimited list of short entries."""
    is_entry = (chars <= _MENU_ENTRY_CHARS) & line.rlike(_MENU_ENTRY)
    return is_entry | (
        matches(line, _MENU_SEPARATOR) > F.greatest(chars / _MENU_ENTRY_CHARS, F.lit(1))
    )


def is_boilerplate(line: Column, chars: Column) -> Column:
    return (chars <= _NOTICE_CHARS) & line.rlike(_NOTICE)


def lacks_punctuation(line: Column, chars: Column) -> Column:
    """Check whether the line has no sentence terminator. The common case, a trailing period, skips the regex."""
    return ~(line.endswith(".") | line.rlike(_SENTENCE_END))


def has_excess_punctuation(line: Column, chars: Column) -> Column:
    return matches(line, _PUNCTUATION_RUN) * _CHARS_PER_PUNCTUATION_RUN > chars


LineRule = Callable[[Column, Column], Column]

# Each rule takes a line and its length. A removal is attributed to the first matching rule.
LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "no_punctuation": lacks_punctuation,
    "excess_punctuation": has_excess_punctuation,
}


def clean_lines(
    docs: DataFrame,
    max_lost_share: float = MAX_REMOVED_SHARE,
    rules: Mapping[str, LineRule] = LINE_RULES,
    text: str = "text",
) -> DataFrame:
    """Remove lines that fail a rule, and flag documents that lose too much text as a result.

    Adds `cleaned_text`, `removed_lines` (the rule name for each removal, in order), `lost_share` (the fraction of
    characters removed from non-blank lines) and `kept`. Blank lines are preserved. Null texts and texts without words
    have a `lost_share` of 1 and are not kept. Texts are never truncated, and duplicate rows are preserved.
    """

    def evaluate_line(line: Column) -> Column:
        def apply_rules(chars: Column) -> Column:
            failure = F.coalesce(
                *[F.when(rule(line, chars), name) for name, rule in rules.items()]
            )
            return F.struct(
                line.alias("text"),
                chars.alias("chars"),
                F.when(chars > 0, failure).alias("failure"),
            )

        return _evaluate_once(
            F.when(line.rlike(WORD_PATTERN), F.length(line)).otherwise(0), apply_rules
        )

    def summarise(lines: Column) -> Column:
        failed = F.filter(lines, lambda line: line.failure.isNotNull())
        lost_share = F.nvl(
            F.try_divide(_array_sum(failed.chars), _array_sum(lines.chars)), F.lit(1.0)
        )
        return F.struct(
            F.array_join(
                F.filter(lines, lambda line: line.failure.isNull()).text, "\n"
            ).alias("cleaned_text"),
            failed.failure.alias("removed_lines"),
            lost_share.alias("lost_share"),
        )

    summary = _evaluate_once(
        F.transform(F.split(sanitize_text(text), "\n"), evaluate_line), summarise
    )
    cleaned = with_struct_fields(
        docs, summary, ["cleaned_text", "removed_lines", "lost_share"]
    )
    return cleaned.withColumn(
        "kept", (F.col("lost_share") <= max_lost_share) & (F.col("lost_share") < 1)
    )


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add text metrics (0 for null or empty text) and `base_failed`, which flags texts that are too short or repetitive.

    `n_words` and `word_chars` count words and their code points. `n_symbols` counts characters matching `SYMBOL`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by
    a word trigram that occurs more than once.
    """

    def compute_metrics(full_text: Column, words: Column) -> Column:
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": matches(full_text, SYMBOL),
            "n_dup_lines": _evaluate_once(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    def tokenize_and_measure(full_text: Column) -> Column:
        normalized = F.regexp_replace(full_text, r"[\x09-\x0D]", " ")
        return _evaluate_once(
            F.array_remove(F.split(normalized, " "), ""),
            lambda words: compute_metrics(full_text, words),
        )

    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    with_metrics = with_struct_fields(
        docs, _evaluate_once(sanitize_text(text), tokenize_and_measure), metric_names
    )
    return with_metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def prose_weight(text: str = "text") -> Column:
    """Return a quality weight for sampling: 1 for plain prose, halved for every 5% of characters that are symbols."""
    full_text = sanitize_text(text)
    return F.pow(
        F.lit(0.5),
        20
        * matches(full_text, r"[#*$%&|<>!]")
        / F.greatest(F.length(full_text), F.lit(1)),
    )


def _repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to find candidates cheaply, then by text to confirm them."""

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def count_covered_words(starts: Column) -> Column:
        """Count each word once: a repeated trigram adds up to three words not covered by an earlier one."""
        return _array_sum(
            F.transform(
                starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
            )
        )

    positions = F.sequence(F.lit(0), F.size(words) - 3)
    packed_keys = F.transform(
        positions, lambda pos: F.shiftleft(F.xxhash64(*trigram_at(pos)), 32) + pos
    )
    hash_matches = _adjacent_duplicates(
        packed_keys, lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    candidates = F.transform(
        hash_matches, lambda key: key.bitwiseAND(2**31 - 1).cast("int")
    )
    trigrams = F.transform(
        candidates,
        lambda pos: F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at")
        ),
    )
    return _evaluate_once(
        F.sort_array(
            _adjacent_duplicates(
                trigrams, lambda left, right: left.words == right.words
            ).at
        ),
        count_covered_words,
    )


def _adjacent_duplicates(
    items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort `items` and return those that match an adjacent item according to `is_equal`."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: is_equal(item, F.get(ordered, i - 1))
            | is_equal(item, F.get(ordered, i + 1)),
        )

    return _evaluate_once(F.sort_array(items), keep_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)
