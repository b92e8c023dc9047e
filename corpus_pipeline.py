"""Convert raw documents to training tokens: filter toxicity, deduplicate, redact PII, mix sources and tokenize.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized as
Parquet, so losing an executor never recomputes more than one stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm import bpe, jaccard, mixing, personal_data, queries, toxicity
from forgelake.session import build_session
from forgelake.storage.scratch import materialize, new_folder, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labelled `documents` in `sf_dir`. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, queries.fit_toxicity_model(queries.read_table(spark, sf_dir), sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents with no words or no id are kept."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null texts stay null."""
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the default mix config. Each appears up to three times, with its original id."""
    return mixing.build_mix(docs, queries.default_mix_config())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing `text` with `token_ids` and `n_tokens`. Null or empty texts yield no tokens."""
    return bpe.encode_documents(docs, queries.load_multilingual_vocabulary()).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Write to the new directory `output`, or else the shared directory."""
    docs = queries.read_table(spark, sf_dir)
    output = output or new_folder(spark).path
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)
