"""Silver layer: complete events, enriched with owner, time parts, category and organization flag."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.events import (
    event_category,
    is_complete,
    repo_owner,
    repo_short_name,
)
from forgelake.functions.times import iso_weekday
from forgelake.hours import ArchiveHour, describe_hours, hours_spanning
from forgelake.plans.bronze import filter_hours, rows_per_hour
from forgelake.sources.datasets import read_dataset
from forgelake.storage.lake import Lake

log = logging.getLogger(__name__)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Drop rows missing a type, account or repository and enrich the rest. Does not deduplicate."""
    is_valid, silver_columns = _silver_expressions()
    return bronze.filter(is_valid).select(*silver_columns)


def drop_null_timestamps(silver: DataFrame) -> DataFrame:
    """Drop events with a null `created_at`."""
    return silver.filter(F.isnotnull("created_at"))


def read_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `bronze_events` input table and apply the silver transformation."""
    return to_silver(read_dataset(spark, data_dir, "bronze_events"))


def build_silver(
    lake: Lake,
    hours: Collection[ArchiveHour] | None = None,
    bronze: DataFrame | None = None,
) -> list[ArchiveHour]:
    """Overwrite the silver partitions for `hours` (default: all). Return the hours in range with no bronze rows.

    An hour with no complete rows is left empty. Pass `bronze` to use an external history instead of the
    lake's bronze table; only that case needs a shuffle to cluster rows by hour.
    """
    source = lake.bronze.read(hours) if bronze is None else filter_hours(bronze, hours)
    hourly_counts = rows_per_hour(source)
    missing_hours = sorted(
        set(hours_spanning(hourly_counts) if hours is None else hours)
        - set(hourly_counts)
    )
    if missing_hours:
        log.warning("no bronze rows for %s", describe_hours(missing_hours))
    if hours is None:
        hours = {*hourly_counts, *lake.silver.hours()}
    if bronze is not None:
        source = source.hint("rebalance", *schemas.HOUR_COLUMNS)
    lake.silver.replace(to_silver(source), hours, clustered=True)
    return missing_hours


@cache
def _silver_expressions() -> tuple[Column, tuple[Column, ...]]:
    """Return the silver filter and columns. Cached: most jobs use them and building takes hundreds of JVM calls."""
    return is_complete(), (
        *map(F.col, schemas.BRONZE_COLUMNS),
        repo_owner().alias("repo_owner"),
        repo_short_name().alias("repo_short_name"),
        F.hour("created_at").alias("hour_of_day"),
        iso_weekday("created_at").alias("day_of_week"),
        event_category().alias("event_category"),
        F.isnotnull("org").alias("is_org_event"),
    )
