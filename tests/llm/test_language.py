from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forgelake.llm import queries
from forgelake.llm.language import identify_languages, subwords, train_language_model
from tests.comparison import collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    collect_column_by_doc_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(8)
    langs = ["north"] * 900 + ["south"] * 100 + ["east"] * 30
    texts = [generate_text(rng, 40, lang) for lang in langs]
    return documents(
        spark, [*texts, None, "123", "unlabelled"], [*langs, "north", "digits", None]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_examples=400)


def test_subwords_do_not_cross_word_or_document_boundaries():
    counts = [
        np.diff(offsets).tolist()
        for _, offsets in subwords(pa.array(["abc, d", "", "7", "É"]))
    ]
    assert counts == [[4, 0, 0, 1], [6, 0, 0, 2], [4, 0, 0, 1], [2, 0, 0, 0]]


def test_identifies_rare_and_common_languages_in_unseen_texts(spark, model):
    rng, langs = Random(9), list(SYLLABLES) * 50
    predictions = identify_languages(
        documents(spark, [generate_text(rng, 6, lang).upper() for lang in langs]), model
    )
    assert model.languages == ("east", "north", "south")
    assert collect_column_by_doc_id(predictions, "lang_pred") == langs and all(
        collect_column_by_doc_id(predictions, "accepted")
    )


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(Random(10), 50_000)
        + " "
        + generate_text(Random(11), 200_000, "south")
    )
    assert collect_column_by_doc_id(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == ["south"]


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, model):
    predictions = identify_languages(
        documents(spark, [None, "", "42 ́!", "ελληνικό κείμενο"]), model
    ).orderBy("doc_id")
    *no_letter_rows, (_, score, accepted) = collect_tuples(
        predictions, "lang_pred", "score", "accepted"
    )
    assert no_letter_rows == [("und", 0.0, False)] * 3 and score < 0.5 and not accepted


def test_training_does_not_depend_on_partitioning(training, model):
    assert np.array_equal(
        train_language_model(training.repartition(3), max_examples=400).weights,
        model.weights,
    )


def test_predicts_held_out_documents_without_label_leakage(
    spark, medium_sample, tmp_path
):
    docs = queries.read_table(spark, medium_sample)
    masked = docs.withColumn(
        "lang", F.when(queries.is_held_out(), "hidden").otherwise(F.col("lang"))
    )
    masked.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    accuracy, confidence = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.98 and abs(accuracy - confidence) < 0.02
