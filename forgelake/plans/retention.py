"""Delete events from bronze and silver for account erasure requests and the retention policy."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null
from forgelake.operators.joins import lookup_join
from forgelake.plans.compaction import record_obsolete_folders
from forgelake.schemas import HOUR_COLUMNS
from forgelake.session import create_small_df
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import materialize_with_metrics, scratch_folder
from forgelake.storage.tables import Partition, PartitionedTable, Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 14
DAILY_SUMMARY_SCHEMA = "date string, repo_name string, type string, events bigint"

# Broadcast account lists up to this in-memory size (about a million accounts) to avoid shuffling the events.
MAX_BROADCAST_BYTES = 64 * 2**20
_ENTRY_BYTES = 48


def erase_accounts(
    lake: Lake, requests: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Delete bronze and silver rows whose `actor_login` is in `requests` by rewriting the affected partitions.

    Logins must match exactly, and nulls never match. Retired copies of those partitions are also rewritten. Each
    rewrite is a single revision, so an interrupted run loses no other events and a rerun completes the erasure.
    Raw archives and tables derived from silver are unchanged. Returns a report covering every hour.
    """
    hours = lake.bronze.hours()
    with scratch_folder(lake.spark) as scratch:
        logins = requests.select("actor_login").dropna().distinct()
        estimated_bytes = zero_if_null(
            F.sum(F.octet_length("actor_login") + _ENTRY_BYTES)
        )
        accounts, metrics = materialize_with_metrics(
            logins, scratch, size=estimated_bytes
        )
        broadcast = metrics["size"] <= broadcast_bytes
        _delete_account_rows(lake.silver, accounts, broadcast)
        erased_counts = _delete_account_rows(lake.bronze, accounts, broadcast)
        for table in (lake.bronze, lake.silver):
            for layout, days in table.retired_days().items():
                _delete_account_rows(layout, accounts, broadcast, days)
            if orphaned := table.abandoned_folders():
                log.warning(
                    "stopped runs left copies that may hold erased rows; delete %s",
                    ", ".join(orphaned),
                )

    keys = list(HOUR_COLUMNS)
    rows = [
        (*hour, hour in erased_counts, erased_counts.get(hour, 0))
        for hour in {*hours, *erased_counts}
    ]
    report = create_small_df(
        lake.spark, rows, "date string, hour int, rewritten boolean, erased_rows bigint"
    )
    bronze = _count_rows_by(
        lake.bronze,
        keys,
        "bronze_rows",
        F.count_distinct("actor_login").alias("unique_actors"),
    )
    joined = report.join(bronze, keys, "left").join(
        _count_rows_by(lake.silver, keys, "silver_rows"), keys, "left"
    )
    return joined.select(
        *report.columns, "bronze_rows", "silver_rows", "unique_actors"
    ).fillna(0)


def daily_summary_table(lake: Lake) -> PartitionedTable:
    """Return the table of event counts per repository and type for expired days."""
    return PartitionedTable(lake.marts / "expired_days", DAILY_SUMMARY_SCHEMA, ["date"])


def expire_days(
    lake: Lake, today: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire bronze and silver days before the `retention_days` window ending `today`. Return a per-day report.

    Each day is summarized before it expires from silver, so rerunning after an interruption neither loses nor
    double-counts events. Files are not deleted here: their folders are marked obsolete for storage lifecycle cleanup.
    """
    if retention_days < 1:
        raise ValueError(
            f"the retention period must be at least one day, got {retention_days}"
        )
    cutoff_date = str(today - timedelta(days=retention_days - 1))
    stored = {*lake.bronze.dates(), *lake.silver.dates()}
    days_to_expire = {day for day in stored if day < cutoff_date}
    deleted = dict(
        lake.bronze.read([(day,) for day in days_to_expire])
        .groupBy("date")
        .count()
        .collect()
    )

    to_summarize = [(day,) for day in days_to_expire - lake.silver.expired_dates()]
    counts = (
        lake.silver.read(to_summarize)
        .groupBy("date", "repo_name", "type")
        .agg(F.count("*").alias("events"))
    )
    daily_summary_table(lake).replace(counts, to_summarize)
    for table in (lake.silver, lake.bronze):
        table.expire(days_to_expire)
        record_obsolete_folders(table)

    expired = lake.bronze.expired_dates()
    rows = [
        (day, "expired" if day in expired else "kept", deleted.get(day, 0))
        for day in sorted(stored | expired)
    ]
    report = create_small_df(
        lake.spark, rows, "date string, status string, deleted_rows bigint"
    )
    summary = _count_rows_by(
        daily_summary_table(lake),
        ["date"],
        "summary_rows",
        F.sum("events").alias("summary_events"),
    )
    layers = _count_rows_by(lake.bronze, ["date"], "bronze_rows"), _count_rows_by(
        lake.silver, ["date"], "silver_rows"
    )
    for row_counts in (*layers, summary):
        report = report.join(row_counts, "date", "left")
    return report.fillna(0)


def _delete_account_rows(
    table: Table,
    accounts: DataFrame,
    broadcast: bool,
    partitions: Collection[Partition] | None = None,
) -> dict[Partition, int]:
    """Delete the rows for `accounts` and return the count per partition. The lookup scans only the login column."""
    table.recover()
    if broadcast:
        accounts = F.broadcast(accounts)
    counts = (
        lookup_join(table.read(partitions), accounts, "actor_login", how="semi")
        .groupBy(*table.partition_by)
        .count()
    )
    deleted = {tuple(partition): count for *partition, count in counts.collect()}
    table.revise(
        lookup_join(table.read(deleted), accounts, "actor_login", how="anti"),
        deleted,
        clustered=broadcast,
    )
    return deleted


def _count_rows_by(
    table: Table, keys: list[str], count_alias: str, *measures
) -> DataFrame:
    return table.read().groupBy(keys).agg(F.count("*").alias(count_alias), *measures)
