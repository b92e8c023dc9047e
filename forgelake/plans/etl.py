"""ETL jobs: scheduled hourly loads, backfills and resumable backfills.

Each job loads archives through bronze and silver into gold. The warehouse is rebuilt separately, so a load
never changes the data being served.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.hours import ArchiveHour, hours_between
from forgelake.plans.bronze import (
    DAMAGED,
    LOADED,
    MISSING,
    REJECTED,
    HourLoadResult,
    filter_hours,
    batch_hours,
    load_bronze,
    loaded_hours,
    rows_per_hour,
)
from forgelake.plans.gold import build_gold, table_sizes
from forgelake.plans.silver import build_silver
from forgelake.session import create_small_df
from forgelake.sources.fetch import (
    ArchiveSource,
    fetch_hours,
    landed_archives,
    refetch_hours,
)
from forgelake.storage.lake import Lake
from forgelake.storage.tables import PartitionedTable

log = logging.getLogger(__name__)

Result = TypeVar("Result")

DEFAULT_HOUR = ArchiveHour("2024-01-01", 1)


class ArchiveUnavailable(OSError):
    """Raised when an hour's archive cannot be fetched from the source."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay for a failing step. Steps overwrite their output, so retries are idempotent."""

    retries: int
    wait_seconds: float

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        for attempt in range(1, self.retries + 1):
            try:
                return step()
            except Exception as error:
                log.warning(
                    "%s failed, retry %d of %d follows: %s",
                    name,
                    attempt,
                    self.retries,
                    error,
                )
                sleep(self.wait_seconds)
        return step()


BRONZE_RETRY = RetryPolicy(retries=3, wait_seconds=10)
SILVER_RETRY = RetryPolicy(retries=2, wait_seconds=5)


class HourStatusLog:
    """Persistent log of each hour's load status. An hour is recorded only after bronze and silver are written."""

    SCHEMA = "date string, hour int, run int, status string, bronze_rows bigint, silver_rows bigint"

    def __init__(self, lake: Lake):
        self._entries = PartitionedTable(
            lake.control / "hour_outcomes", self.SCHEMA, ["run"]
        )

    def next_run(self) -> int:
        return max(map(int, self._entries.leading_values()), default=0) + 1

    def outcomes(self) -> DataFrame:
        """Return the latest entry for each hour."""
        latest = F.max(F.struct("run", "status", "bronze_rows", "silver_rows")).alias(
            "latest"
        )
        return (
            self._entries.read()
            .groupBy(*schemas.HOUR_COLUMNS)
            .agg(latest)
            .select(*schemas.HOUR_COLUMNS, "latest.*")
        )

    def finished(self) -> DataFrame:
        """Return the loaded and rejected hours. Missing and damaged hours are left for a later run to retry."""
        return (
            self.outcomes()
            .filter(F.col("status").isin(LOADED, REJECTED))
            .withColumnRenamed("run", "finished_by")
        )

    def record(
        self,
        run: int,
        results: Collection[HourLoadResult],
        silver_rows: dict[ArchiveHour, int],
    ) -> None:
        entries = [
            (
                *result.hour,
                run,
                result.status,
                result.bronze_rows,
                silver_rows.get(result.hour, 0),
            )
            for result in results
        ]
        folder = self._entries.folder / self._entries.subfolder((run,))
        create_small_df(folder.spark, entries, self.SCHEMA).drop("run").coalesce(
            1
        ).write.parquet(folder.path, "append")


def run_hour(
    lake: Lake,
    year: int = DEFAULT_HOUR.start.year,
    month: int = DEFAULT_HOUR.start.month,
    day: int = DEFAULT_HOUR.start.day,
    hour: int = DEFAULT_HOUR.hour,
    source: ArchiveSource | None = None,
    bronze_retry: RetryPolicy = BRONZE_RETRY,
    silver_retry: RetryPolicy = SILVER_RETRY,
) -> DataFrame:
    """Load one hour, rebuild gold from it, and return the `row_count` per `layer` and `table_name`.

    If the hour is missing, damaged or rejected, no table is written and all counts are null. If a step
    exhausts its retries, the error is raised and downstream layers do not run.
    """
    hours = [ArchiveHour.of(year, month, day, hour)]

    def fetch_and_load() -> str:
        [result] = _fetch_into_bronze(lake, hours, source)
        if source and result.status == MISSING:
            raise ArchiveUnavailable(result.hour.file_name)
        return result.status

    try:
        status = bronze_retry.run("bronze", fetch_and_load)
    except ArchiveUnavailable:
        status = MISSING
    if status != LOADED:
        tables = [
            ("bronze", "events"),
            ("silver", "events"),
            *[("gold", name) for name in schemas.GOLD_SCHEMAS],
        ]
        placeholder_rows = [(*table, None) for table in tables]
        return create_small_df(
            lake.spark,
            placeholder_rows,
            "layer string, table_name string, row_count bigint",
        )
    silver_retry.run("silver", lambda: build_silver(lake, hours))
    build_gold(lake, hours)
    return layer_sizes(lake, hours).drop("event_count")


def load_range(
    lake: Lake,
    hours: Sequence[ArchiveHour],
    source: ArchiveSource | None = None,
    resume: bool = False,
    wave_hours: int | None = None,
) -> DataFrame:
    """Load `hours`, record their statuses, and rebuild gold from them if at least one was loaded.

    With `resume`, hours finished by earlier runs are skipped. Returns each hour's `status` and row counts,
    plus `run_failed`, which is true in every row if any hour is not loaded.
    """
    statuses = process_hours(lake, hours, source, wave_hours, resume)
    if LOADED in statuses.values():
        build_gold(lake, hours)
    outcomes = filter_hours(HourStatusLog(lake).outcomes(), hours).drop("run")
    return outcomes.withColumn(
        "run_failed", F.lit(any(status != LOADED for status in statuses.values()))
    )


def backfill(
    lake: Lake,
    first: ArchiveHour,
    last: ArchiveHour,
    source: ArchiveSource | None = None,
) -> DataFrame:
    """Run `load_range` from `first` to `last` and return `layer_sizes`. Statuses are recorded in `HourStatusLog`."""
    hours = hours_between(first, last)
    load_range(lake, hours, source)
    return layer_sizes(lake, hours)


def resume_backfill(
    lake: Lake,
    first: ArchiveHour,
    last: ArchiveHour,
    source: ArchiveSource | None = None,
    wave_hours: int | None = None,
) -> DataFrame:
    """Backfill a range, skipping hours finished by earlier runs, and return all finished hours in the status log."""
    load_range(
        lake, hours_between(first, last), source, resume=True, wave_hours=wave_hours
    )
    return HourStatusLog(lake).finished()


def process_hours(
    lake: Lake,
    hours: Collection[ArchiveHour],
    source: ArchiveSource | None = None,
    wave_hours: int | None = None,
    resume: bool = False,
) -> dict[ArchiveHour, str]:
    """Load `hours` into bronze and silver in batches of `wave_hours`, and return each hour's status.

    The status log is updated after each batch, so an interruption loses at most one batch of work.
    """
    status_log = HourStatusLog(lake)
    run = status_log.next_run()
    finished = filter_hours(status_log.finished(), hours).collect() if resume else []
    statuses = {ArchiveHour(entry.date, entry.hour): entry.status for entry in finished}
    for batch in batch_hours(lake.spark, set(hours) - set(statuses), wave_hours):
        results = _fetch_into_bronze(lake, batch, source)
        build_silver(lake, loaded_hours(results))
        status_log.record(
            run, results, rows_per_hour(lake.silver.read(loaded_hours(results)))
        )
        statuses |= {result.hour: result.status for result in results}
    return statuses


def layer_sizes(
    lake: Lake,
    hours: Collection[ArchiveHour] | None = None,
    bronze: DataFrame | None = None,
) -> DataFrame:
    """Return `row_count` and `event_count` for bronze and silver within `hours`, and for each gold table.

    `bronze` overrides the lake's bronze table when the history is stored externally.
    """
    tables = {
        ("bronze", "events"): (
            lake.bronze.read(hours) if bronze is None else filter_hours(bronze, hours)
        ),
        ("silver", "events"): lake.silver.read(hours),
        **{("gold", name): lake.gold.read(name) for name in schemas.GOLD_TABLES},
    }
    return table_sizes(tables, ("layer", "table_name"))


def _fetch_into_bronze(
    lake: Lake, hours: Collection[ArchiveHour], source: ArchiveSource | None
) -> list[HourLoadResult]:
    """Run `load_bronze`, fetching missing archives from `source` and refetching existing ones that are damaged."""
    if not source:
        return load_bronze(lake, hours)
    existing = landed_archives(lake.raw)
    fetch_hours(hours, source, lake.raw)
    results = load_bronze(lake, hours)
    damaged = [
        result.hour
        for result in results
        if result.status == DAMAGED and result.hour.file_name in existing
    ]
    results += load_bronze(lake, refetch_hours(damaged, source, lake.raw))
    return list({result.hour: result for result in results}.values())
