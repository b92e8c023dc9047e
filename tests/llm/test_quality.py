import re
from collections import Counter
from random import Random

from forgelake.llm import queries
from forgelake.llm.quality import clean_lines, measure_texts
from tests.comparison import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
)

WORD_PATTERN = r"[^ \t-\r]+"


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 50 or 2 * num_repeated_words > len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng, fragments = Random(6), [
        "a",
        "b",
        "é😀",
        "#<",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a a",
        *["".join(rng.choices(fragments, k=size)) for size in range(400)],
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    metrics_df = measure_texts(documents(spark, texts)).orderBy("doc_id")
    assert collect_tuples(metrics_df, *metric_columns) == [
        reference_quality_metrics(text or "") for text in texts
    ]


def test_failing_lines_are_removed_before_document_quality_check(spark):
    body = (
        generate_text(Random(7), 80)
        + ' They read the privacy policy and said "fine." 2024'
    )
    low_quality_lines = [
        "Home | News | Sport | Help",
        "Sign in",
        "© 2024 Example.",
        "a heading",
        "BUY!! NOW!! $$$",
    ]
    cleaned_df = clean_lines(
        documents(
            spark,
            [
                "\n".join([low_quality_lines[0], body, "", *low_quality_lines[1:]]),
                "\n".join([*low_quality_lines, "It ends."]),
            ],
        )
    )
    expected_rules = [
        "navigation",
        "navigation",
        "boilerplate",
        "no_punctuation",
        "excess_punctuation",
    ]
    assert collect_column_by_doc_id(cleaned_df, "removed_lines") == [
        expected_rules,
        expected_rules,
    ]
    assert collect_column_by_doc_id(cleaned_df, "cleaned_text") == [
        body + "\n",
        "It ends.",
    ]
    assert collect_column_by_doc_id(cleaned_df, "kept") == [True, False]


def test_rejects_documents_with_over_half_removed_or_no_words(spark):
    cleaned_df = clean_lines(
        documents(spark, ["abc.\nabcd", "abc.\nabcde", None, " \n"])
    )
    assert collect_column_by_doc_id(cleaned_df, "kept") == [True, False, False, False]


def test_verdicts_match_labels_without_python_udfs_or_shuffle(spark, medium_sample):
    verdicts_df = queries.quality_verdicts(spark, medium_sample)
    assert not re.search(
        "Python|Arrow|Exchange",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
    labeled_df = verdicts_df.filter("NOT base_failed").join(
        queries.read_table(spark, medium_sample, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
