"""Bronze layer: raw archive events, typed and tagged with their archive hour, but not cleaned."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.times import file_hour_columns, parse_event_time
from forgelake.hours import ArchiveHour
from forgelake.sources.archives import (
    count_lines,
    select_valid_events,
    parse_lines,
    check_archives,
)
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import cached
from forgelake.storage.tables import partition_filter

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
DAMAGED = "damaged"
MISSING = "missing"


class HourLoadResult(NamedTuple):
    """The result of loading one archive hour. The table is modified only when the status is `LOADED`."""

    hour: ArchiveHour
    status: str
    bronze_rows: int = 0
    skipped_lines: int = 0
    bad_times: int = 0


def to_bronze(events: DataFrame) -> DataFrame:
    """Convert flat event records to the bronze schema.

    `date` and `hour` are derived from `file_name`, never from the event timestamp. Malformed timestamps
    become null, so callers should filter out the affected rows or hours first.
    """
    typed = events.withColumn("created_at", parse_event_time("created_at"))
    return typed.select(*schemas.EVENT_COLUMNS, *file_hour_columns())


def filter_hours(events: DataFrame, hours: Collection[ArchiveHour] | None) -> DataFrame:
    """Filter to the given archive hours, or return all rows if `hours` is None."""
    return (
        events
        if hours is None
        else events.filter(partition_filter(schemas.HOUR_COLUMNS, hours))
    )


def rows_per_hour(events: DataFrame) -> dict[ArchiveHour, int]:
    """Return the row count of each non-empty archive hour."""
    counts = events.groupBy(*schemas.HOUR_COLUMNS).count().collect()
    return {ArchiveHour(date, hour): count for date, hour, count in counts}


def hour_checksums(events: DataFrame) -> dict[ArchiveHour, str]:
    """Return an order-independent checksum of each non-empty archive hour. Only partial aggregates are shuffled."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        *schemas.EVENT_COLUMNS, *map(F.isnull, schemas.EVENT_COLUMNS)
    ).cast("decimal(38, 0)")
    sums = (
        events.groupBy(*schemas.HOUR_COLUMNS)
        .agg(F.count("*"), F.sum(row_hash))
        .collect()
    )
    return {
        ArchiveHour(date, hour): f"{count}:{total}" for date, hour, count, total in sums
    }


def batch_hours(
    spark: SparkSession, hours: Collection[ArchiveHour], batch_size: int | None = None
) -> Iterator[list[ArchiveHour]]:
    """Split `hours` into sorted batches that fit on the executors.

    The default batch size is one week or four files per core, whichever is larger.
    """
    sorted_hours = sorted(hours)
    size = batch_size or max(7 * 24, 4 * spark.sparkContext.defaultParallelism)
    return (
        sorted_hours[start : start + size]
        for start in range(0, len(sorted_hours), size)
    )


def load_bronze(lake: Lake, hours: Collection[ArchiveHour]) -> list[HourLoadResult]:
    """Overwrite `hours` in bronze with the events from their archives in the raw folder.

    Malformed lines are skipped and counted. A single malformed timestamp rejects the whole hour, because it
    suggests a source format change. Rejected, damaged and missing hours keep their existing data.
    Each line is parsed once and written by the same task, and only one batch is cached at a time.
    """
    return [
        result
        for batch in batch_hours(lake.spark, hours)
        for result in _load_batch(lake, batch)
    ]


def _load_batch(lake: Lake, hours: Collection[ArchiveHour]) -> list[HourLoadResult]:
    archives = check_archives(lake.raw, hours)
    with cached(parse_lines(archives.lines()).drop("line")) as parsed:
        counts = {
            file_name: file_counts
            for file_name, *file_counts in count_lines(parsed).collect()
        }
        results = [
            _validate_hour(hour, *counts.get(hour.file_name, ()))
            for hour in archives.readable
        ]
        accepted = loaded_hours(results)
        lake.bronze.replace(
            filter_hours(to_bronze(select_valid_events(parsed)), accepted),
            accepted,
            clustered=True,
        )
    results += [HourLoadResult(hour, DAMAGED) for hour in archives.damaged]
    results += [HourLoadResult(hour, MISSING) for hour in archives.missing]
    log.info(
        "bronze: stored %d rows of %d hours and skipped %d malformed lines",
        sum(result.bronze_rows for result in results),
        len(accepted),
        sum(result.skipped_lines for result in results),
    )
    return sorted(results)


def loaded_hours(results: Collection[HourLoadResult]) -> list[ArchiveHour]:
    return [result.hour for result in results if result.status == LOADED]


def import_history(lake: Lake, history: DataFrame) -> list[ArchiveHour]:
    """Import externally loaded bronze rows, overwriting the hours they cover, and return those hours."""
    hours = sorted(rows_per_hour(history))
    lake.bronze.replace(history, hours)
    return hours


def _validate_hour(
    hour: ArchiveHour, event_count: int = 0, skipped_lines: int = 0, bad_times: int = 0
) -> HourLoadResult:
    if bad_times:
        log.warning(
            "rejected hour %s: %d events have a malformed time", hour, bad_times
        )
        return HourLoadResult(hour, REJECTED, 0, skipped_lines, bad_times)
    return HourLoadResult(hour, LOADED, event_count, skipped_lines)
