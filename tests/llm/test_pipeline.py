"""Tests for the corpus pipeline. The insults and the email address in this file are synthetic."""

from collections import Counter
from random import Random

import corpus_pipeline
from forgelake.llm import bpe, queries
from forgelake.session import create_small_df
from forgelake.storage.scratch import materialize
from tests.llm.corpus import documents, generate_text, mutate_words


def write_tables(data_dir, docs, labels) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(
        docs.sparkSession, labels, queries.TABLE_SCHEMAS["labels"]
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(20)
    toxic_texts = [
        f"{generate_text(rng, 30)} grubwit {generate_text(rng, 20)} slumpkin"
        for _ in range(50)
    ]
    clean_texts = [generate_text(rng, 80) for _ in range(250)]
    texts = [
        *toxic_texts,
        *clean_texts,
        clean_texts[0],
        mutate_words(rng, clean_texts[1], 1),
        "Write to jo [at] example [dot] org.",
        None,
        "",
    ]
    docs = documents(spark, texts, sources=["a", "b", None] * len(texts))
    data_dir = write_tables(
        tmp_path, docs, [(doc_id, 1, int(doc_id < 50)) for doc_id in range(10, 280)]
    )
    docs = docs.union(docs.filter("doc_id = 60")).selectExpr("*", "'mine' AS size")

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize(
                stage(spark, stage_outputs[-1] if stage_outputs else docs, data_dir)
            )
        )
    non_toxic, deduplicated, redacted, mixed = (
        df.collect() for df in stage_outputs[:-1]
    )

    assert all(df.columns == docs.columns for df in stage_outputs[:-1])
    assert sorted(row.doc_id for row in non_toxic) == sorted([*range(50, 305), 60])
    assert sorted(row.doc_id for row in deduplicated) == [
        *range(50, 300),
        302,
        303,
        304,
    ]
    assert [
        (row.text, row.n_chars) for row in set(redacted) - set(deduplicated) if row.text
    ] == [("Write to [EMAIL].", 17)]
    source_counts = Counter(row.source for row in mixed)
    assert (
        set(mixed) < set(redacted)
        and source_counts["a"] > 2 * source_counts["b"] > 3 * source_counts[None]
    )
    decoded = bpe.decode_documents(
        stage_outputs[-1], queries.load_multilingual_vocabulary()
    ).collect()
    assert Counter((row.doc_id, row.decoded.decode()) for row in decoded) == Counter(
        (row.doc_id, row.text or "") for row in mixed
    )


def test_unlabeled_batch_is_filtered_by_model_trained_on_stored_tables(spark, tmp_path):
    rng = Random(21)
    toxic_texts = [
        f"{generate_text(rng, 30)} grubwit {generate_text(rng, 20)} slumpkin"
        for _ in range(51)
    ]
    clean_texts = [generate_text(rng, 80) for _ in range(251)]
    labels = [(doc_id, 1, int(doc_id < 50)) for doc_id in range(300)]
    data_dir = write_tables(
        tmp_path, documents(spark, [*toxic_texts[1:], *clean_texts[1:]]), labels
    )
    filtered_df = corpus_pipeline.drop_toxic(
        spark, documents(spark, [clean_texts[0], toxic_texts[0]]), data_dir
    )
    assert [row.text for row in filtered_df.collect()] == [clean_texts[0]]


def test_empty_corpus_returns_empty_table(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents(spark, []), [])
    )
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
