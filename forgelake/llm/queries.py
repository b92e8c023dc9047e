"""Queries that run the corpus operators with production settings on a data directory's full `documents` table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm import (
    bpe,
    jaccard,
    language,
    mixing,
    personal_data,
    quality,
    secrets,
    spans,
    toxicity,
)
from forgelake.llm.token_shards import TokenStore
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import new_folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
}
END_OF_DOCUMENT_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return (Folder(spark, data_dir) / f"{name}.parquet").read_table(TABLE_SCHEMAS[name])


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set, which is excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def default_mix_config() -> mixing.MixConfig:
    """Return the default mix: a corpus-sized word budget, source weights cycling 5, 2, 1, and at most three epochs."""
    return mixing.MixConfig(
        weights=(5, 2, 1),
        budget_share=1.0,
        max_epochs=3,
        quality=quality.prose_weight(),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and whether it passes the acceptance threshold."""
    docs = read_table(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passages."""
    docs = read_table(spark, data_dir)
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out(),
        F.col("toxicity").alias("score"),
        predicted,
        "toxic_passages",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document, with counts and a digest of those found by the three base rules."""
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    findings = secrets.find_secrets(read_table(spark, data_dir))
    return findings.select(
        *_span_report_columns(
            spans.filter_spans_by_kind(F.col("secrets"), *kinds),
            F.col("secrets"),
            kinds,
        )
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""
    findings = personal_data.find_personal_data(read_table(spark, data_dir))
    return findings.select(
        *_span_report_columns(
            F.col("plain_identifiers"), F.col("identifiers"), personal_data.KINDS
        )
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to the shared folder, and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, new_folder(spark).path)
    store.write(
        read_table(spark, data_dir),
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    encoded = bpe.encode_documents(
        read_table(spark, data_dir), vocabulary, packed=True, round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, data_dir), default_mix_config())
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the length, repetition and line cleaning checks."""
    evaluated = quality.clean_lines(quality.measure_texts(read_table(spark, data_dir)))
    metric_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    passes_checks = (~F.col("base_failed") & F.col("kept")).alias("kept")
    return evaluated.select(
        "doc_id", *metric_names, "base_failed", passes_checks, "lost_share"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.jaccard_components(read_table(spark, data_dir))


def _span_report_columns(base_spans: Column, all_spans: Column, kinds) -> list[Column]:
    counts = [
        F.size(spans.filter_spans_by_kind(base_spans, kind))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in kinds
    ]
    digest = F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256")
    return [
        F.col("doc_id"),
        *counts,
        digest,
        spans.format_spans(all_spans).alias("spans"),
    ]
