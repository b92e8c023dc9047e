"""Detect truncated, corrupt or otherwise invalid archives before loading them.

Spark's text reader fails the whole job on one bad gzip file, or with `ignoreCorruptFiles` keeps the lines
before the corruption. Neither is acceptable for a load, so files are validated first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null
from forgelake.session import create_small_df
from forgelake.sources.file_tasks import (
    SOUND,
    UNFINISHED,
    inspect_gzip,
    map_records,
    read_blocks,
    validated_text_size,
)
from forgelake.storage.folders import Folder
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import materialize, scratch_folder
from forgelake.storage.versions import SnapshotTable

_PART_SCHEMA = (
    "file_name string, chunk_id bigint, state string, text_bytes bigint, line_feeds bigint, "
    "ends_mid_line boolean, size_bytes bigint"
)


def valid_archive_sizes(raw: Folder, file_names: Collection[str]) -> dict[str, int]:
    """Return the uncompressed size of each named file in the raw folder that is valid gzipped UTF-8 text."""
    raw_uri = raw.uri

    def filter_valid_files(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            if (
                text_bytes := validated_text_size(f"{raw_uri}/{file['file_name']}")
            ) is not None:
                yield file | {"text_bytes": text_bytes}

    files_df = create_small_df(
        raw.spark, [(name,) for name in file_names], "file_name string"
    )
    return dict(
        map_records(
            files_df, filter_valid_files, "file_name string, text_bytes bigint"
        ).collect()
    )


def archive_digests(raw: Folder, file_names: Collection[str]) -> DataFrame:
    """Compute the `sha256` checksum of each named file in the raw folder."""
    raw_uri = raw.uri

    def compute_digests(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            digest = hashlib.sha256()
            for block in read_blocks(f"{raw_uri}/{file['file_name']}"):
                digest.update(block)
            yield file | {"sha256": digest.hexdigest()}

    files_df = create_small_df(
        raw.spark, [(name,) for name in file_names], "file_name string"
    )
    return map_records(files_df, compute_digests, "file_name string, sha256 string")


def check_chunked_archives(chunks_df: DataFrame) -> DataFrame:
    """Validate archives stored as rows of `file_name`, `chunk_id` and `content`, returning one row per file.

    A chunk is normally a complete gzip member, so chunks are validated independently and only their statistics
    are shuffled. If a file's first invalid chunk is only truncated, later chunks might complete it, so the
    rest of the file is streamed in order from that chunk.
    """
    with scratch_folder(chunks_df.sparkSession) as scratch:
        chunk_stats_df = materialize(_inspect_chunks_independently(chunks_df), scratch)
        first_invalid_df = (
            chunk_stats_df.filter(F.col("state") != SOUND)
            .groupBy("file_name")
            .agg(
                F.min("chunk_id").alias("resume_at"),
                F.min_by("state", "chunk_id").alias("doubt"),
            )
        )
        truncated_df = materialize(
            first_invalid_df.filter(F.col("doubt") == UNFINISHED).drop("doubt"), scratch
        )
        needs_recheck = F.col("chunk_id") >= F.col("resume_at")
        rechecked_df = _inspect_chunks_in_order(
            chunks_df.join(truncated_df, "file_name").filter(needs_recheck)
        )
        resolved_df = chunk_stats_df.join(truncated_df, "file_name", "left").filter(
            F.isnull("resume_at") | ~needs_recheck
        )
        return materialize(
            _aggregate_file_results(
                resolved_df.drop("resume_at").unionByName(rechecked_df)
            )
        )


def refetch_table(lake: Lake) -> SnapshotTable:
    """Return the control table of archives known to be damaged."""
    return SnapshotTable(lake.control / "refetch", "file_name string")


def mark_for_refetch(validation_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the refetch table with the names of the files that failed validation."""
    refetch_table(lake).replace(
        validation_df.filter(~F.col("is_sound")).select("file_name")
    )
    return refetch_table(lake).read()


def _inspect_chunks_independently(chunks_df: DataFrame) -> DataFrame:
    def inspect_partition(records: Iterator[dict]) -> Iterator[dict]:
        for chunk in records:
            content = chunk.pop("content")
            yield chunk | inspect_gzip([content])._asdict() | {
                "size_bytes": len(content)
            }

    return map_records(
        chunks_df.select("file_name", "chunk_id", "content"),
        inspect_partition,
        _PART_SCHEMA,
    )


def _inspect_chunks_in_order(chunks_df: DataFrame) -> DataFrame:
    def inspect_file(records: Iterator[dict]) -> dict:
        size = 0

        def iter_contents() -> Iterator[bytes]:
            nonlocal size
            for chunk in records:
                size += len(chunk["content"])
                yield chunk["content"]

        stats = inspect_gzip(iter_contents())
        return stats._asdict() | {
            "size_bytes": size + sum(len(chunk["content"]) for chunk in records)
        }

    def inspect_partition(records: Iterator[dict]) -> Iterator[dict]:
        for (file_name, resume_at), file_chunks in groupby(
            records, itemgetter("file_name", "resume_at")
        ):
            yield {"file_name": file_name, "chunk_id": resume_at} | inspect_file(
                file_chunks
            )

    sorted_df = chunks_df.repartition("file_name").sortWithinPartitions(
        "file_name", "chunk_id"
    )
    return map_records(sorted_df, inspect_partition, _PART_SCHEMA)


def _aggregate_file_results(chunk_stats_df: DataFrame) -> DataFrame:
    is_valid = F.bool_and(F.col("state") == SOUND) & (F.sum("size_bytes") > 0)
    ends_mid_line = F.max_by(
        "ends_mid_line", F.when(F.col("text_bytes") > 0, F.col("chunk_id"))
    )
    return chunk_stats_df.groupBy("file_name").agg(
        F.sum("size_bytes").alias("size_bytes"),
        is_valid.alias("is_sound"),
        F.when(is_valid, F.sum("text_bytes")).alias("text_bytes"),
        F.when(
            is_valid, F.sum("line_feeds") + zero_if_null(ends_mid_line.cast("int"))
        ).alias("line_count"),
    )
