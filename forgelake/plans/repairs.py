"""Lake repairs: refetch corrupt archives and rebuild stale layers from their upstream layer."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.hours import ArchiveHour, describe_hours, parse_file_hours
from forgelake.plans.bronze import hour_checksums, rows_per_hour
from forgelake.plans.etl import process_hours
from forgelake.plans.gold import build_gold
from forgelake.plans.silver import build_silver, to_silver
from forgelake.session import create_small_df
from forgelake.sources.archives import check_archives
from forgelake.sources.fetch import ArchiveSource, landed_archives, refetch_hours
from forgelake.sources.integrity import archive_digests, refetch_table
from forgelake.storage.lake import Lake
from forgelake.storage.tables import EventTable

log = logging.getLogger(__name__)

ALREADY_SOUND = "already_sound"
REPAIRED = "repaired"
STILL_DAMAGED = "still_damaged"


class LayerNotStored(ValueError):
    """Raised when the upstream layer of a rebuild is missing or has none of the requested hours."""


def record_damaged_archives(lake: Lake, hours: Collection[ArchiveHour]) -> None:
    """Validate the landed archives for `hours` and add the corrupt ones to the refetch table."""
    _write_refetch_hours(
        lake, {*_read_refetch_hours(lake), *check_archives(lake.raw, hours).damaged}
    )


def repair_archives(lake: Lake, source: ArchiveSource) -> dict[ArchiveHour, str]:
    """Refetch the archives in the refetch table and load the valid ones. Other files and hours are unchanged.

    A file is removed from the table only after its hour is loaded, so a rerun resumes an interrupted repair.
    """
    pending = _read_refetch_hours(lake)
    repaired = refetch_hours(pending, source, lake.raw)
    process_hours(lake, repaired)
    damaged = set(pending) - set(repaired)
    _write_refetch_hours(lake, damaged)
    if damaged:
        log.warning("still damaged: %s", describe_hours(damaged))
    return dict.fromkeys(repaired, REPAIRED) | dict.fromkeys(damaged, STILL_DAMAGED)


def repair_report(
    lake: Lake, statuses: dict[ArchiveHour, str], hours: Collection[ArchiveHour]
) -> DataFrame:
    """Return the `repair_archives` status, digest and stored row counts for each landed archive in `hours`."""
    bronze_counts = rows_per_hour(lake.bronze.read(hours))
    silver_counts = rows_per_hour(lake.silver.read(hours))
    rows = [
        (
            h.file_name,
            statuses.get(h, ALREADY_SOUND),
            bronze_counts.get(h, 0),
            silver_counts.get(h, 0),
        )
        for h in hours
    ]
    report = create_small_df(
        lake.spark,
        rows,
        "file_name string, status string, bronze_rows bigint, silver_rows bigint",
    )
    digests = archive_digests(
        lake.raw, landed_archives(lake.raw).intersection(h.file_name for h in hours)
    )
    return report.join(digests, "file_name").select(
        "file_name", "status", "sha256", "bronze_rows", "silver_rows"
    )


def rerun_silver(lake: Lake, hours: Collection[ArchiveHour]) -> None:
    """Rebuild the silver partitions for `hours` from the bronze table."""
    _require_stored(lake.bronze, "bronze", hours)
    build_silver(lake, hours)


def rerun_gold(lake: Lake, hours: Collection[ArchiveHour]) -> None:
    """Rebuild gold from the silver partitions for `hours`."""
    _require_stored(lake.silver, "silver", hours)
    build_gold(lake, hours)


def find_stale_hours(lake: Lake) -> dict[ArchiveHour, tuple[int, int]]:
    """Return the missing and surplus row counts for each hour where silver differs from cleaned bronze.

    Checksums identify those hours without shuffling event rows. Only mismatched hours are compared row by row.
    """
    expected = hour_checksums(to_silver(lake.bronze.read()))
    actual = hour_checksums(lake.silver.read())
    mismatched_hours = {hour for hour, _ in expected.items() ^ actual.items()}
    expected_rows = to_silver(lake.bronze.read(mismatched_hours)).withColumn(
        "copies", F.lit(1)
    )
    signed_rows = expected_rows.unionByName(
        lake.silver.read(mismatched_hours).withColumn("copies", F.lit(-1))
    )
    row_diffs = signed_rows.groupBy(*schemas.BRONZE_COLUMNS).agg(
        F.sum("copies").alias("lacking")
    )
    diff_aggs = [
        F.sum(F.greatest(sign * F.col("lacking"), F.lit(0))) for sign in (1, -1)
    ]
    totals = row_diffs.groupBy(*schemas.HOUR_COLUMNS).agg(*diff_aggs).collect()
    return {
        ArchiveHour(date, hour): (missing, surplus)
        for date, hour, missing, surplus in totals
    }


def rebuild_stale_layers(lake: Lake) -> DataFrame:
    """Rebuild stale silver partitions, rebuild gold from all of silver, and return a per-hour report.

    Bronze and the raw folder are unchanged. Gold is rebuilt even if no hour is stale, because an earlier run may
    have been interrupted between the two layers.
    """
    _require_stored(lake.bronze, "bronze")
    stale = find_stale_hours(lake)
    build_silver(lake, list(stale))
    build_gold(lake)
    silver_counts = rows_per_hour(lake.silver.read())
    gold_events = (
        lake.gold.read("event_distribution").agg(F.sum("count")).first()[0] or 0
    )
    rows = [
        (
            *hour,
            *stale.get(hour, (0, 0)),
            hour in stale,
            silver_counts.get(hour, 0),
            gold_events,
        )
        for hour in sorted({*lake.bronze.hours(), *stale})
    ]
    measures = "missing_rows bigint, surplus_rows bigint, rebuilt boolean, silver_rows bigint, gold_events bigint"
    return create_small_df(lake.spark, rows, f"date string, hour int, {measures}")


def _require_stored(
    table: EventTable, layer: str, hours: Collection[ArchiveHour] | None = None
) -> None:
    if not table.folder.exists():
        raise LayerNotStored(f"the lake has no {layer} table; nothing was changed")
    if hours is not None and set(hours).isdisjoint(table.hours()):
        raise LayerNotStored(
            f"{layer} holds nothing of {describe_hours(hours)}; nothing was changed"
        )


def _read_refetch_hours(lake: Lake) -> list[ArchiveHour]:
    return parse_file_hours(name for (name,) in refetch_table(lake).read().collect())


def _write_refetch_hours(lake: Lake, hours: Collection[ArchiveHour]) -> None:
    refetch_table(lake).replace(
        create_small_df(
            lake.spark, [(hour.file_name,) for hour in hours], "file_name string"
        )
    )
