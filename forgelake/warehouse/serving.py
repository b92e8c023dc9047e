"""Predefined serving queries over the warehouse tables.

A warehouse table has at most 100 rows, or one per event type. Coalescing it to a single partition lets Spark
sort and aggregate it in one task, without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import leader, zero_if_null, sum_columns
from forgelake.operators.frames import union_by_name
from forgelake.plans.gold import RANKING_SIZE, ranking_order
from forgelake.warehouse.catalog import Warehouse

DEFAULT_LIMIT = 10


def top_repos(warehouse: Warehouse, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the most active repositories in rank order; `limit` must be between 1 and 100."""
    require_between("limit", limit, 1, RANKING_SIZE)
    return warehouse.table("top_repos").orderBy(ranking_order("repo_name")).limit(limit)


def top_contributors(warehouse: Warehouse, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the most active accounts in rank order; `limit` must be between 1 and 100."""
    require_between("limit", limit, 1, RANKING_SIZE)
    return (
        warehouse.table("top_contributors")
        .orderBy(ranking_order("actor_login"))
        .limit(limit)
    )


def event_distribution(warehouse: Warehouse) -> DataFrame:
    """Return event counts per type in descending order."""
    return (
        warehouse.table("event_distribution")
        .coalesce(1)
        .orderBy(ranking_order("type", "count"))
    )


def hourly_activity(warehouse: Warehouse) -> DataFrame:
    """Return activity ordered by hour of day, with the null hour (events without a timestamp) last."""
    return (
        warehouse.table("hourly_activity")
        .coalesce(1)
        .orderBy(F.asc_nulls_last("hour_of_day"))
    )


def category_totals(warehouse: Warehouse) -> DataFrame:
    """Return event counts per category in descending order."""
    totals = (
        warehouse.table("event_distribution")
        .coalesce(1)
        .groupBy("event_category")
        .agg(*sum_columns("count"))
    )
    return totals.orderBy(ranking_order("event_category", "count"))


def most_common_event(warehouse: Warehouse) -> DataFrame:
    """Return the most frequent event `type` and its `count`, or an empty DataFrame if there are no events."""
    return event_distribution(warehouse).select("type", "count").limit(1)


def summary_stats(warehouse: Warehouse) -> DataFrame:
    """Return one row of summary metrics. The tracked totals count ranking table rows, so they are capped at 100."""
    dfs = [
        warehouse.table("event_distribution").select("type", "count"),
        warehouse.table("top_repos").select("repo_name"),
        warehouse.table("top_contributors").select("actor_login"),
    ]
    return (
        union_by_name(dfs)
        .coalesce(1)
        .agg(
            zero_if_null(F.sum("count")).alias("total_events"),
            F.count("repo_name").alias("total_repos_tracked"),
            F.count("actor_login").alias("total_contributors_tracked"),
            leader("type", "count").alias("most_common_event"),
        )
    )


def require_between(name: str, value: int, low: int, high: int) -> None:
    if type(value) is not int or not low <= value <= high:
        raise ValueError(
            f"{name} must be a whole number from {low} to {high}, got {value!r}"
        )
