"""Compact an event table's small hourly files into a few files per day."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.session import scoped_settings, create_small_df
from forgelake.storage.tables import EventTable, PartitionedTable
from forgelake.storage.versions import SnapshotTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20


class CompactionMismatch(RuntimeError):
    """Raised when the compacted data does not match the hourly source data."""


def compact_days(
    table: EventTable,
    dates: Collection[str] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact `dates` (default: all uncompacted dates) into the daily layout and return the dates compacted.

    Daily partitions are staged and validated against the originals by row count and checksum. Each is then
    committed with a single rename, so an interrupted run leaves every day entirely in one layout. The
    superseded hourly folders are no longer read and are recorded in `obsolete_folders_table`.
    """
    table.recover()
    pending_dates = set(table.hourly.leading_values()) - set(
        table.daily.leading_values()
    )
    partitions = [
        (date,) for date in sorted(pending_dates) if dates is None or date in dates
    ]
    original = table.hourly.read(partitions)
    with table.compaction_folder.temporary() as staging_folder:
        staged = PartitionedTable(staging_folder, table.schema, ["date"])
        _write_days(original, staged, target_file_bytes)
        mismatched_dates = {
            date
            for date, *_ in _daily_checksums(original) ^ _daily_checksums(staged.read())
        }
        if mismatched_dates:
            raise CompactionMismatch(
                f"rows differ on {', '.join(sorted(mismatched_dates))}; nothing was replaced"
            )
        compacted_dates = staged.leading_values()
        for date in compacted_dates:
            subfolder = staged.subfolder((date,))
            (staging_folder / subfolder).move_to(table.daily.folder / subfolder)
    record_obsolete_folders(table)
    log.info("compacted %d days of %s", len(compacted_dates), table.folder.path)
    return compacted_dates


def obsolete_folders_table(table: EventTable) -> SnapshotTable:
    """Return the table that lists the folders of `table` that are no longer read and are safe to delete."""
    return SnapshotTable(table.folder / "retired", "path string")


def record_obsolete_folders(table: EventTable) -> None:
    folders = [
        layout.folder / layout.subfolder(day)
        for layout, days in table.retired_days().items()
        for day in days
    ]
    paths = [folder.path for folder in folders] + table.abandoned_folders()
    obsolete_folders_table(table).replace(
        create_small_df(table.folder.spark, [(path,) for path in paths], "path string")
    )


def daily_report(table: EventTable) -> DataFrame:
    """Return the row, hour, distinct id and file counts and the time range of each compacted day."""
    listing = [
        (folder.partition("=")[2], len(names))
        for folder, names in table.daily.data_files().items()
    ]
    file_counts = create_small_df(
        table.folder.spark, listing, "date string, file_count bigint"
    )
    by_date = table.daily.read().groupBy("date")
    return by_date.agg(
        F.count("*").alias("row_count"),
        F.array_size(F.collect_set("hour")).cast("long").alias("hours"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("created_at").alias("earliest"),
        F.max("created_at").alias("latest"),
    ).join(file_counts, "date")


def _write_days(
    rows: DataFrame, target: PartitionedTable, target_file_bytes: int
) -> None:
    """Write `rows` rebalanced by date, splitting days that exceed the target size in compressed shuffle bytes."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes)
    }
    with scoped_settings(rows.sparkSession, settings, override=True):
        rebalanced = rows.hint("rebalance", "date").sortWithinPartitions("date", "hour")
        rebalanced.write.mode("append").partitionBy("date").parquet(target.folder.path)


def _daily_checksums(rows: DataFrame) -> set[tuple]:
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    return {
        tuple(row) for row in rows.groupBy("date").agg(F.count("*"), checksum).collect()
    }
