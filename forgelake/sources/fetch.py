"""Download archives into the raw folder in parallel on the executors."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterator
from dataclasses import astuple, dataclass
from http.client import HTTPException

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.hours import ARCHIVE_GLOB, ArchiveHour, parse_file_hours
from forgelake.session import create_small_df
from forgelake.sources.file_tasks import map_records, read_blocks, write_blocks
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

FETCH_REPORT_SCHEMA = "file_name string, status string, attempts int, size_bytes bigint, sha256 string, error string"


@dataclass(frozen=True)
class ArchiveSource:
    """An archive location (URL or folder) with its retry, timeout and concurrency settings."""

    address: str
    attempts: int = 3
    wait_seconds: float = 2
    timeout_seconds: float = 60
    max_connections: int = 64


def landed_archives(raw: Folder) -> set[str]:
    """Return the archive names in the raw folder, ignoring non-archive files and in-progress downloads."""
    return set(raw.glob(ARCHIVE_GLOB))


def fetch_hours(
    hours: Collection[ArchiveHour],
    source: ArchiveSource,
    raw: Folder,
    landed_df: DataFrame | None = None,
) -> DataFrame:
    """Run `fetch_archives` for `hours`, listing the raw folder if `landed_df` is not provided."""
    requested_df = create_small_df(
        raw.spark, [(hour.file_name,) for hour in hours], "file_name string"
    )
    if landed_df is None:
        landed_df = create_small_df(
            raw.spark, [(name,) for name in landed_archives(raw)], "file_name string"
        )
    return fetch_archives(requested_df, landed_df, source, raw)


def fetch_archives(
    requested_df: DataFrame, landed_df: DataFrame, source: ArchiveSource, raw: Folder
) -> DataFrame:
    """Download each requested `file_name` not in `landed_df` and return a status row for every requested file.

    The status is skipped, fetched or failed; a failure is logged and does not stop the other files. The
    report is materialized, so reading it never repeats the downloads. Task retries are idempotent: they
    only replace a complete file with an identical copy.
    """
    requested_df = requested_df.select("file_name").distinct()
    skipped_df = requested_df.join(landed_df, "file_name", "left_semi")
    skipped_df = skipped_df.withColumns(
        {"status": F.lit("skipped"), "attempts": F.lit(0)}
    )
    pending_df = requested_df.join(landed_df, "file_name", "left_anti")
    results_df = _download(pending_df, source, raw).unionByName(
        skipped_df, allowMissingColumns=True
    )
    failure_message = F.when(
        F.col("status") == "failed", F.concat_ws(": ", "file_name", "error")
    )
    report_df, metrics = materialize_with_metrics(
        results_df, failures=F.collect_list(failure_message)
    )
    for message in sorted(metrics["failures"]):
        log.warning("could not fetch %s", message)
    return report_df


def refetch_hours(
    hours: Collection[ArchiveHour], source: ArchiveSource, raw: Folder
) -> list[ArchiveHour]:
    """Re-download `hours` and return those replaced. Only a complete, valid copy overwrites an existing file."""
    if not hours:
        return []
    requested_df = create_small_df(
        raw.spark, [(hour.file_name,) for hour in hours], "file_name string"
    )
    fetched_df = _download(requested_df, source, raw, only_sound=True).filter(
        "status = 'fetched'"
    )
    return parse_file_hours(row.file_name for row in fetched_df.collect())


def _download(
    pending_df: DataFrame, source: ArchiveSource, raw: Folder, only_sound: bool = False
) -> DataFrame:
    source_uri, max_attempts, wait_seconds, timeout_seconds, _ = astuple(source)
    if not source_uri.startswith(("http://", "https://")):
        source_uri = Folder(raw.spark, source_uri).uri
    base_uri = source_uri.rstrip("/")
    raw_uri = raw.uri

    def fetch_with_retries(name: str) -> dict:
        error = None
        for attempt in range(1, max_attempts + 1):
            if error:
                time.sleep(wait_seconds)
            try:
                blocks = read_blocks(f"{base_uri}/{name}", timeout_seconds)
                size, digest = write_blocks(blocks, raw_uri, name, only_sound)
                return {
                    "status": "fetched",
                    "attempts": attempt,
                    "size_bytes": size,
                    "sha256": digest,
                }
            except (OSError, HTTPException) as exc:
                error = repr(exc)
        return {"status": "failed", "attempts": max_attempts, "error": error}

    def fetch_partition(files: Iterator[dict]) -> Iterator[dict]:
        return (file | fetch_with_retries(file["file_name"]) for file in files)

    num_connections = min(
        source.max_connections, raw.spark.sparkContext.defaultParallelism
    )
    return map_records(
        pending_df.repartition(num_connections), fetch_partition, FETCH_REPORT_SCHEMA
    )
