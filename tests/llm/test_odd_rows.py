"""Every operator returns its documented result for nulls, duplicates, empty tables and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from forgelake.llm import (
    bpe,
    jaccard,
    language,
    mixing,
    personal_data,
    quality,
    queries,
    secrets,
    toxicity,
)
from forgelake.llm.fingerprints import edit_clusters
from tests.comparison import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

CONFLICTING_COLUMNS = [
    "size",
    "key",
    "count",
    "words",
    "digest",
    "cluster",
    "copies",
    "weight",
    "toxic",
    "example",
    "a.b",
]
OUTPUT_COLUMNS = [
    "secrets",
    "identifiers",
    "token_ids",
    "kept",
    "n_words",
    "score",
    "toxicity",
]

ANNOTATORS = {
    "secrets": secrets.find_secrets,
    "identifiers": personal_data.find_personal_data,
    "token_ids": lambda docs: bpe.encode_documents(
        docs, queries.load_multilingual_vocabulary()
    ),
    "kept": quality.clean_lines,
    "n_words": quality.measure_texts,
    "score": lambda docs: language.identify_languages(
        docs, language.train_language_model(docs)
    ),
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs,
        toxicity.train_toxicity_model(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
        ),
    ),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    num_texts = len(EDGE_CASE_TEXTS)
    base_df = documents(
        spark,
        EDGE_CASE_TEXTS,
        langs=["aa", None] * num_texts,
        sources=[None, "web", ""] * num_texts,
    )
    null_id_df = base_df.filter("doc_id < 4").withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    # The invalid UTF-8 byte is synthetic test data.
    invalid_utf8_df = base_df.filter("doc_id = 0").withColumns(
        {"doc_id": F.lit(99), "text": F.lit(b"a\xffb").cast("string")}
    )
    df = base_df.union(base_df).union(null_id_df).union(invalid_utf8_df).coalesce(2)
    df = df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS}
    )
    return df if request.param == "odd" else df.filter("false")


@pytest.mark.parametrize("result", ANNOTATORS)
def test_annotators_preserve_rows_and_overwrite_only_output_column(docs, result):
    annotated_df = ANNOTATORS[result](docs)
    other_columns = [f"`{name}`" for name in docs.columns if name != result]
    rows = collect_tuples(annotated_df, result, *other_columns)
    assert annotated_df.columns[: len(docs.columns)] == docs.columns
    assert Counter(row[1:] for row in rows) == Counter(
        collect_tuples(docs, *other_columns)
    )
    assert not [row for row in rows if row[0] in (None, "mine")]


@pytest.mark.parametrize("cluster", [jaccard.jaccard_components, edit_clusters])
def test_clustering_returns_one_row_per_doc_id(docs, cluster):
    assert sorted(collect_tuples(cluster(docs), "doc_id")) == sorted(
        set(collect_tuples(docs.filter("doc_id IS NOT NULL"), "doc_id"))
    )


def test_mix_contains_only_unmodified_input_rows(docs):
    mixed_df = mixing.build_mix(docs, queries.default_mix_config())
    input_counts = Counter(collect_tuples(docs))
    assert mixed_df.columns == docs.columns and mixed_df.isEmpty() == docs.isEmpty()
    assert (
        Counter(collect_tuples(mixed_df)) <= input_counts + input_counts + input_counts
    )
