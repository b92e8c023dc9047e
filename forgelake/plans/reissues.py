"""Apply archives reissued by the source, either by overwriting whole hours or by upserting individual events.

Reissued rows are flat event records with a `file_name` and an unparsed `created_at` string.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.columns import nulls_last_key, zero_if_null
from forgelake.functions.times import (
    archive_hour_number,
    file_hour_columns,
    is_invalid_time,
)
from forgelake.hours import ArchiveHour, describe_hours
from forgelake.operators.joins import lookup_join
from forgelake.plans.bronze import filter_hours, rows_per_hour, to_bronze
from forgelake.plans.deduplication import TIEBREAK_COLUMNS
from forgelake.plans.silver import build_silver
from forgelake.quality.timestamps import validate_timestamps
from forgelake.session import create_small_df
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import materialize, scratch_folder
from forgelake.storage.tables import PartitionedTable

log = logging.getLogger(__name__)

REJECTED_SCHEMA = f"{schemas.PARSED_EVENT_SCHEMA}, reason string, date string, hour int"
_CHANGE_KINDS = ("unchanged", "changed", "added", "withdrawn")


def preview_changes(bronze: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count the event ids per reissued hour that would be `unchanged`, `changed`, `added` or `withdrawn` by a reload.

    An id is unchanged if both sides have the same rows for it, ignoring duplicates. Malformed timestamps are
    treated as null. Only the reissued hours are read from bronze.
    """
    incoming = to_bronze(reissued)
    existing = filter_hours(bronze, list(rows_per_hour(incoming)))
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    before, after = F.col("before"), F.col("after")
    outcome = (
        F.when(~F.bool_or(before), "added")
        .when(~F.bool_or(after), "withdrawn")
        .when(F.bool_and(before & after), "unchanged")
        .otherwise("changed")
    )
    counts = [
        F.count_if(F.col("outcome") == name).alias(name) for name in _CHANGE_KINDS
    ]
    return (
        combined.filter(F.isnotnull("id"))
        .groupBy(*schemas.BRONZE_COLUMNS)
        .agg(
            F.bool_or(~F.col("is_new")).alias("before"),
            F.bool_or("is_new").alias("after"),
        )
        .groupBy(*schemas.HOUR_COLUMNS, "id")
        .agg(outcome.alias("outcome"))
        .groupBy(*schemas.HOUR_COLUMNS)
        .agg(*counts)
    )


def reload_hours(lake: Lake, reissued: DataFrame) -> dict[ArchiveHour, str]:
    """Overwrite each reissued hour in bronze and silver, and return its status.

    The status is `replaced`, `added` if bronze had no rows for the hour, or `rejected` if the hour contains a
    malformed timestamp. Rejected hours keep their existing rows. No other hours are read or written.
    """
    validation_results = (
        validate_timestamps(reissued).select("file_name", "accepted").collect()
    )
    accepted = [
        ArchiveHour.parse(name)
        for name, is_accepted in validation_results
        if is_accepted
    ]
    rejected = [
        ArchiveHour.parse(name)
        for name, is_accepted in validation_results
        if not is_accepted
    ]
    if rejected:
        log.warning(
            "reissued hours rejected for malformed times: %s", describe_hours(rejected)
        )
    existing_counts = rows_per_hour(lake.bronze.read(accepted))
    lake.bronze.replace(filter_hours(to_bronze(reissued), accepted), accepted)
    build_silver(lake, accepted)
    outcomes = {
        hour: "replaced" if hour in existing_counts else "added" for hour in accepted
    }
    return outcomes | dict.fromkeys(rejected, "rejected")


def reload_report(lake: Lake, outcomes: Mapping[ArchiveHour, str]) -> DataFrame:
    """Return each hour's status and counts after `reload_hours`. Hours that were not reissued have status `kept`."""
    keys = list(schemas.HOUR_COLUMNS)
    entries = [(*hour, status) for hour, status in outcomes.items()]
    statuses = create_small_df(
        lake.spark, entries, "date string, hour int, status string"
    )
    bronze = lake.bronze.read().groupBy(keys)
    bronze = bronze.agg(
        F.count("*").alias("bronze_rows"), F.count_distinct("id").alias("distinct_ids")
    )
    silver = lake.silver.read().groupBy(keys).agg(F.count("*").alias("silver_rows"))
    counts = [
        zero_if_null(name).alias(name)
        for name in ("bronze_rows", "silver_rows", "distinct_ids")
    ]
    joined = bronze.join(silver, keys, "left").join(statuses, keys, "full")
    return joined.select(
        *keys, F.coalesce("status", F.lit("kept")).alias("status"), *counts
    )


def rejected_events_table(lake: Lake) -> PartitionedTable:
    """Return the quarantine table of reissued rows rejected by `merge_events`, each with its `reason`."""
    return PartitionedTable(
        lake.quarantine / "reissued_events", REJECTED_SCHEMA, schemas.HOUR_COLUMNS
    )


def merge_events(
    lake: Lake, reissued: DataFrame
) -> tuple[DataFrame, list[ArchiveHour]]:
    """Upsert reissued events into bronze by id.

    Returns each merged `id` with its `action` (updated or inserted), and the changed hours, which must be
    rebuilt in silver. Rows with a null id or a malformed timestamp are quarantined. The full-table scan reads
    only the id column. Only the changed hours are rewritten, in a single revision that an interruption cannot
    leave partially applied.
    """
    reason = F.when(F.isnull("id"), "no_id").when(
        is_invalid_time("created_at"), "bad_time"
    )
    validated = reissued.select("*", reason.alias("reason"), *file_hour_columns())
    quarantine = rejected_events_table(lake)
    quarantine.replace(
        validated.filter(F.isnotnull("reason")), quarantine.partitions_of(validated)
    )

    lake.bronze.recover()
    with scratch_folder(lake.spark) as scratch:
        upserts = materialize(
            _latest_versions(to_bronze(reissued.filter(reason.isNull()))), scratch
        )
        id_partitions = lake.bronze.read().select("id", *schemas.HOUR_COLUMNS)
        matches = materialize(
            lookup_join(id_partitions, upserts, "id", how="semi").distinct(), scratch
        )
        changed_hours = sorted(
            rows_per_hour(matches.unionByName(upserts.select(matches.columns)))
        )
        updated_ids = matches.select("id", F.lit("updated").alias("action")).distinct()
        actions = materialize(
            upserts.select("id")
            .join(updated_ids, "id", "left")
            .fillna({"action": "inserted"})
        )
        lake.bronze.revise(
            _join_on_id(lake.bronze.read(changed_hours), upserts, "anti").unionByName(
                upserts
            ),
            changed_hours,
        )
    return actions, changed_hours


def with_actions(bronze: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each row's merge `action` to the merged table: updated, inserted or kept."""
    return _join_on_id(bronze, actions, "left").fillna({"action": "kept"})


def _join_on_id(events: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Perform a left or anti join on `id`. Rows with a null join key cannot match, so they bypass the shuffle."""
    joined = lookup_join(events.filter(F.isnotnull("id")), lookup, "id", how=how)
    return joined.unionByName(events.filter(F.isnull("id")), allowMissingColumns=True)


def _latest_versions(events: DataFrame) -> DataFrame:
    with_age = events.withColumn("age", -archive_hour_number())
    latest = F.min(
        nulls_last_key("age", *TIEBREAK_COLUMNS, *schemas.HOUR_COLUMNS)
    ).alias("latest")
    return (
        with_age.groupBy("id")
        .agg(latest)
        .select("id", "latest.*")
        .select(*schemas.BRONZE_COLUMNS)
    )
