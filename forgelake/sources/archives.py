"""Read hourly archives of gzipped JSON lines and flatten the lines into event records.

Gzip is not splittable, so each hourly file is decompressed by one task and parallelism depends on the file count.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from forgelake import schemas
from forgelake.functions.strict_json import (
    is_json,
    starts_with_object,
    typed_value,
    with_parsed_document,
)
from forgelake.functions.times import is_invalid_time
from forgelake.hours import ARCHIVE_GLOB, ArchiveHour, describe_hours
from forgelake.session import backlog_options, create_small_df
from forgelake.sources.fetch import ArchiveSource, fetch_hours, landed_archives
from forgelake.sources.integrity import valid_archive_sizes
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Below this size, shuffling the text costs more than parsing it.
MIN_TASK_TEXT_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ArchiveInventory:
    """Requested hours, grouped by whether their file in the raw folder is readable, damaged or missing."""

    raw: Folder
    text_bytes: dict[ArchiveHour, int]
    damaged: list[ArchiveHour]
    missing: list[ArchiveHour]

    @property
    def readable(self) -> list[ArchiveHour]:
        return list(self.text_bytes)

    def lines(self, min_task_bytes: int = MIN_TASK_TEXT_BYTES) -> DataFrame:
        """Run `scan_archives` on the readable hours, repartitioning large files to avoid skew.

        Parsing costs far more than decompression. A file with over twice the per-core share of the text,
        such as a traffic spike or the only hour of a run, is therefore repartitioned before parsing.
        """
        target_bytes = max(
            sum(self.text_bytes.values())
            // self.raw.spark.sparkContext.defaultParallelism,
            min_task_bytes,
        )
        large_hours = {
            hour: size
            for hour, size in self.text_bytes.items()
            if size > 2 * target_bytes
        }
        regular_df = scan_archives(
            self.raw, [hour for hour in self.text_bytes if hour not in large_hours]
        )
        if not large_hours:
            return regular_df
        num_partitions = ceil(sum(large_hours.values()) / target_bytes)
        return regular_df.unionByName(
            scan_archives(self.raw, large_hours).repartition(
                num_partitions, F.monotonically_increasing_id()
            )
        )


def check_archives(raw: Folder, hours: Collection[ArchiveHour]) -> ArchiveInventory:
    """Validate the archives for `hours` and log warnings for damaged or missing files."""
    landed_names = landed_archives(raw).intersection(hour.file_name for hour in hours)
    valid_sizes = valid_archive_sizes(raw, sorted(landed_names))
    inventory = ArchiveInventory(
        raw,
        text_bytes={
            hour: valid_sizes[hour.file_name]
            for hour in hours
            if hour.file_name in valid_sizes
        },
        damaged=[
            hour
            for hour in hours
            if hour.file_name in landed_names and hour.file_name not in valid_sizes
        ],
        missing=[hour for hour in hours if hour.file_name not in landed_names],
    )
    if inventory.damaged:
        log.warning("damaged archives: %s", describe_hours(inventory.damaged))
    if inventory.missing:
        log.warning("missing archives: %s", describe_hours(inventory.missing))
    return inventory


def scan_archives(raw: Folder, hours: Collection[ArchiveHour]) -> DataFrame:
    """Read the archives for `hours` as `file_name` and `line` rows. All archives must be readable."""
    if not hours:
        return create_small_df(raw.spark, [], "file_name string, line string")
    text_df = raw.spark.read.text([(raw / hour.file_name).path for hour in hours])
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def list_archives(raw: Folder) -> DataFrame:
    """Return `file_name` and `size_bytes` for each raw archive, ignoring empty and non-archive files."""
    return _archive_files(raw.spark.read, raw)


def stream_archives(raw: Folder) -> DataFrame:
    """Stream `list_archives`, emitting each file once when it appears, even if it is still being written."""
    return _archive_files(
        raw.spark.readStream.options(**backlog_options(raw.spark)), raw
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into the seven event fields plus `problem`, which is null for valid events.

    A valid event is exactly one JSON object whose actor, repo and org are objects and whose public is a boolean;
    each may be null or absent. For other lines, `problem` is blank, not_json, not_object or wrong_shape.
    `public` defaults to true when the key is absent, and `created_at` remains a string.
    """
    public = F.col("document.public")
    is_public_valid = public.isNull() | F.schema_of_variant(public).isin(
        "BOOLEAN", "VOID"
    )
    problem = (
        F.when(F.col("conforms") & is_public_valid, F.lit(None))
        .when(F.col("line").rlike(r"\A[ \t]*\z"), "blank")
        .when(~is_json("line"), "not_json")
        .when(~starts_with_object("line"), "not_object")
        .otherwise("wrong_shape")
    )
    return with_parsed_document(lines_df, schemas.RAW_EVENT_SCHEMA).select(
        *lines_df.columns,
        problem.alias("problem"),
        "document.id",
        "document.type",
        F.col("document.actor.login").alias("actor_login"),
        F.col("document.repo.name").alias("repo_name"),
        "document.created_at",
        (public.isNull() | typed_value(public, "boolean")).alias("public"),
        F.col("document.org.login").alias("org"),
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return `file_name` and the flattened event columns for the valid parsed lines."""
    return parsed_df.filter(F.isnull("problem")).select(
        "file_name", *schemas.EVENT_COLUMNS
    )


def count_lines(parsed_df: DataFrame) -> DataFrame:
    """Count events, skipped lines and events with malformed timestamps per file."""
    return parsed_df.groupBy("file_name").agg(
        F.count_if(F.isnull("problem")).alias("events"),
        F.count("problem").alias("skipped_lines"),
        F.count_if(F.isnull("problem") & is_invalid_time("created_at")).alias(
            "bad_times"
        ),
    )


def ingest_archives(
    hours: Collection[ArchiveHour], source: ArchiveSource, raw: Folder
) -> DataFrame:
    """Download any missing archives for `hours` and return the events from all valid ones."""
    fetch_hours(hours, source, raw)
    lines_df = check_archives(raw, hours).lines()
    parsed_df, metrics = materialize_with_metrics(
        parse_lines(lines_df).drop("line"),
        lines=F.count("*"),
        skipped=F.count("problem"),
    )
    log.info("read %(lines)d lines and skipped %(skipped)d malformed ones", metrics)
    return select_valid_events(parsed_df)


def _archive_files(
    reader: DataFrameReader | DataStreamReader, raw: Folder
) -> DataFrame:
    raw.create()
    reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    files_df = reader.option("pathGlobFilter", ARCHIVE_GLOB).load(raw.path)
    return files_df.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
    )
