"""History of repository rankings per archive hour. Gold stores only the latest ranking."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.events import COUNTED_TYPES, type_counts
from forgelake.hours import ArchiveHour
from forgelake.operators.ranking import top_per_group
from forgelake.plans.bronze import filter_hours, rows_per_hour
from forgelake.plans.gold import RANKING_SIZE, ranking_order
from forgelake.storage.lake import Lake
from forgelake.storage.tables import DailyTable

HOURLY_RANKING_SCHEMA = f"date string, hour int, position int, repo_name string, {schemas.REPO_MEASURES_SCHEMA}"


def hourly_rankings(silver: DataFrame) -> DataFrame:
    """Return the top 100 repositories by event count for each archive hour, with their rank in `position`."""
    totals = silver.groupBy(*schemas.HOUR_COLUMNS, "repo_name").agg(
        F.count("*").alias("total_events"),
        *type_counts(*COUNTED_TYPES),
        F.count_distinct("actor_login").alias("unique_contributors"),
    )
    return top_per_group(
        totals, schemas.HOUR_COLUMNS, ranking_order("repo_name"), RANKING_SIZE
    )


def update_ranking_history(
    lake: Lake, silver: DataFrame, hours: Collection[ArchiveHour] | None = None
) -> DataFrame:
    """Overwrite the rankings for `hours` (default: all hours in `silver`) and return the full history."""
    history = DailyTable(lake.marts / "hourly_rankings", HOURLY_RANKING_SCHEMA)
    rankings = hourly_rankings(filter_hours(silver, hours))
    history.replace_hours(
        rankings, list(rows_per_hour(silver)) if hours is None else hours
    )
    return history.read()
