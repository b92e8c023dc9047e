"""Tests for toxicity scoring. The insults in this file are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import queries
from forgelake.llm.segments import find_maximal_segments
from forgelake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from forgelake.session import create_small_df
from tests.llm.corpus import (
    collect_column_by_doc_id,
    documents,
    generate_text,
    mutate_words,
)

INSULTS = ["grubwit", "grubwits", "slumpkin", "yob"]
RARE_WORDS = "lighthouse marmalade quartz"


def generate_toxic_text(rng: Random, num_words: int) -> str:
    return " ".join(
        f"{generate_text(rng, num_words // 3)} {rng.choice(INSULTS)}" for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(12)
    template_text = (
        f"{generate_toxic_text(rng, 60)} {' '.join(INSULTS)} zounds {RARE_WORDS}"
    )
    toxic_texts = [generate_toxic_text(rng, 90) for _ in range(60)] + [
        mutate_words(rng, template_text, 1) for _ in range(40)
    ]
    clean_texts = [
        generate_text(rng, 90) + f" {RARE_WORDS}" * (i < 6) for i in range(500)
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(600)] + [
        (None, 1),
        (0, None),
        (9999, 1),
        (0, 0),
    ]
    return train_toxicity_model(
        documents(spark, toxic_texts + clean_texts),
        create_small_df(spark, labels, "doc_id long, toxic int"),
    )


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b - 1, sum(scores[a:b])),
        *reference_maximal_segments(scores, b, end),
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=20))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(scores) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    rng = Random(13)
    passage = "Grubwit, you SLUMPKIN of a yob, grubwitted slumpkin"
    text = f"😀 İ {passage} {generate_text(rng, 100_000)} {passage}!"
    [row] = score_toxicity(documents(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.toxic_passages] == [
        passage,
        passage,
    ]
    assert row.toxicity > 0.9


def test_classifies_unseen_documents(spark, model):
    rng = Random(14)
    clean_texts = [
        None,
        "",
        *[generate_text(rng, size) for size in (5, 50, 500, 50_000)],
        f"{generate_text(rng, 30)} {RARE_WORDS}",
    ]
    docs = documents(
        spark, clean_texts + [generate_toxic_text(rng, 60) for _ in range(10)]
    )
    assert [
        score >= THRESHOLD
        for score in collect_column_by_doc_id(score_toxicity(docs, model), "toxicity")
    ] == [False] * 7 + [True] * 10
    assert collect_column_by_doc_id(drop_toxic(docs, model), "text") == clean_texts


def test_accuracy_on_held_out_labels(spark, medium_sample):
    scored_df = queries.document_toxicity(spark, medium_sample).filter("held_out")
    labeled_df = scored_df.join(
        queries.read_table(spark, medium_sample, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.03
