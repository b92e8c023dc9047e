"""Gold layer: five small aggregate tables computed over a range of silver.

Distinct counts and rankings are not additive across hours, so gold is always recomputed over the whole range.
To limit skew, every table is aggregated in two stages, first by a fine-grained key such as repository and
account. This spreads a hot key across all tasks, so the final stage only merges partial counts.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.columns import sum_columns
from forgelake.functions.events import COUNTED_TYPES, type_counts
from forgelake.hours import ArchiveHour
from forgelake.operators.frames import union_by_name
from forgelake.plans.bronze import filter_hours
from forgelake.session import run_concurrently, create_small_df
from forgelake.storage.lake import GoldStore, Lake
from forgelake.storage.scratch import cached

RANKING_SIZE = 100


class TableReplaceError(RuntimeError):
    """Raised when table writes fail. Failed tables keep their previous data; `errors` maps each to its exception."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "\n".join(
                f"{name} was not replaced: {error}" for name, error in errors.items()
            )
        )
        self.errors = errors


def ranking_order(name_column: str, count_column: str = "total_events") -> list[Column]:
    """Return the sort order for rankings: event count descending, with ties broken by name in code point order."""
    return [F.desc(count_column), F.asc(name_column)]


def actor_repo_counts(silver: DataFrame) -> DataFrame:
    """Count events per repository and account. Both rankings roll up from this aggregate."""
    return silver.groupBy("repo_name", "actor_login").agg(
        F.count("*").alias("total_events"),
        *type_counts(*COUNTED_TYPES),
        F.count_if("is_org_event").alias("org_events"),
    )


def top_repos(silver: DataFrame) -> DataFrame:
    """Return the top 100 repositories by event count. Any account with an event in a repository is a contributor."""
    totals = actor_repo_counts(silver).groupBy("repo_name")
    totals = totals.agg(
        *sum_columns("total_events", *COUNTED_TYPES),
        F.count("*").alias("unique_contributors"),
    )
    return totals.orderBy(ranking_order("repo_name")).limit(RANKING_SIZE)


def top_contributors(silver: DataFrame) -> DataFrame:
    """Return the top 100 accounts by event count, including bots."""
    totals = actor_repo_counts(silver).groupBy("actor_login")
    totals = totals.agg(
        *sum_columns("total_events"),
        F.count("*").alias("unique_repos"),
        *sum_columns("push_count", "org_events"),
    )
    return totals.orderBy(ranking_order("actor_login")).limit(RANKING_SIZE)


def event_distribution(silver: DataFrame) -> DataFrame:
    """Count events by type and category."""
    return silver.groupBy("type", "event_category").count()


def hourly_activity(silver: DataFrame) -> DataFrame:
    """Count events, pushes and distinct accounts per hour of day. Null timestamps form their own group."""
    return silver.groupBy("hour_of_day").agg(
        F.count("*").alias("total_events"),
        *type_counts("push_count"),
        F.count_distinct("actor_login").alias("unique_actors"),
    )


def org_summary(silver: DataFrame) -> DataFrame:
    """Count events, distinct accounts and distinct repositories for organization versus personal activity.

    An account or repository can be counted in both groups.
    """
    return silver.groupBy("is_org_event").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("repo_name").alias("unique_repos"),
    )


AGGREGATES = {
    "top_repos": top_repos,
    "event_distribution": event_distribution,
    "hourly_activity": hourly_activity,
    "top_contributors": top_contributors,
    "org_summary": org_summary,
}


def build_gold(
    lake: Lake,
    hours: Collection[ArchiveHour] | None = None,
    silver: DataFrame | None = None,
    tables: Sequence[str] = schemas.GOLD_TABLES,
) -> None:
    """Overwrite the gold `tables` with aggregates over `hours` of silver (default: all hours).

    `silver` overrides the lake's silver table when the history is stored externally.
    """
    events = lake.silver.read(hours) if silver is None else filter_hours(silver, hours)
    should_cache = "top_repos" in tables and "top_contributors" in tables
    # Spark reuses the cached counts in any plan built on them, so both rankings share one shuffle.
    with cached(actor_repo_counts(events)) if should_cache else nullcontext():
        replace_tables(lake.gold, lambda name: AGGREGATES[name](events), tables)


def replace_tables(
    store: GoldStore, build_table: Callable[[str], DataFrame], names: Sequence[str]
) -> None:
    """Overwrite the named tables concurrently. Writes are independent, and all failures are raised together."""

    def try_write(name: str) -> Exception | None:
        try:
            store.write(name, build_table(name))
        except Exception as error:
            return error

    outcomes = zip(names, run_concurrently(store.folder.spark, try_write, names))
    if errors := {name: error for name, error in outcomes if error is not None}:
        raise TableReplaceError(errors) from next(iter(errors.values()))


def table_sizes(
    tables: Mapping[tuple[str, str], DataFrame], key_columns: tuple[str, str]
) -> DataFrame:
    """Return one row per table, in input order, with its key in `key_columns`, `row_count` and `event_count`.

    For gold tables, `event_count` is the sum of the aggregated counts. For other tables, each row is one event.
    """

    def select_event_counts(index: int, table: DataFrame) -> DataFrame:
        count_expr = next(
            (name for name in ("total_events", "count") if name in table.columns), "1L"
        )
        return table.selectExpr(f"{index} AS place", f"{count_expr} AS events")

    sizes = union_by_name(
        select_event_counts(*entry) for entry in enumerate(tables.values())
    ).groupBy("place")
    sizes = sizes.agg(
        F.count("*").alias("row_count"), F.sum("events").alias("event_count")
    )
    keys = [(index, *key) for index, key in enumerate(tables)]
    keys_df = create_small_df(
        sizes.sparkSession,
        keys,
        f"place int, {key_columns[0]} string, {key_columns[1]} string",
    )
    return (
        keys_df.join(F.broadcast(sizes), "place", "left")
        .fillna(0)
        .coalesce(1)
        .orderBy("place")
        .drop("place")
    )


def gold_measures(gold: GoldStore) -> DataFrame:
    """Unpivot all gold tables into long format: `table_name`, `row_key`, `measure` and `value`."""

    def unpivot_table(name: str) -> DataFrame:
        table = gold.read(name)
        keys = [
            F.lit(name).alias("table_name"),
            F.col(table.columns[0]).cast("string").alias("row_key"),
        ]
        measures = [column for column, dtype in table.dtypes if dtype == "bigint"]
        return table.unpivot(keys, measures, "measure", "value")

    return union_by_name(map(unpivot_table, schemas.GOLD_TABLES))
