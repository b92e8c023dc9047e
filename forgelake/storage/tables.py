"""Partitioned Parquet tables with safe partition overwrites. Each table supports one writer at a time."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.hours import ArchiveHour, hours_spanning
from forgelake.schemas import HOUR_COLUMNS
from forgelake.session import scoped_settings, create_small_df, struct_type
from forgelake.storage.folders import Folder

# Partition column values: non-null numbers, or strings that are safe in a folder name.
Partition = tuple[str | int, ...]

# Opening a small file costs more than writing its rows, so spread small partitions across all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Keep splits small: tasks sort their input before a partitioned write, and rows are 10x larger in memory than on disk.
_CLUSTERED_SETTINGS = {**_WRITE_SETTINGS, "spark.sql.files.maxPartitionBytes": "32m"}

# A staged revision is a second copy of its partitions, so use stronger compression.
_STAGING_SETTINGS = {
    **_CLUSTERED_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
}


def partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate matching the given partitions, which may all omit the same trailing columns.

    It enables partition pruning or, in an unpartitioned table, row group skipping on the first column.
    """
    if not partitions:
        return F.lit(False)
    [depth] = {len(partition) for partition in partitions}
    leading_values = [partition[0] for partition in partitions]
    if tuple(columns[:depth]) == HOUR_COLUMNS and _is_hour_range(partitions):
        (first_date, first_hour), (last_date, last_hour) = min(partitions), max(
            partitions
        )
        date, hour = map(F.col, HOUR_COLUMNS)
        exact_match = ((date > first_date) | (hour >= first_hour)) & (
            (date < last_date) | (hour <= last_hour)
        )
    else:
        in_list = ", ".join(
            "'" + "/".join(map(str, partition)) + "'" for partition in partitions
        )
        exact_match = F.expr(
            f"concat_ws('/', {', '.join(columns[:depth])}) IN ({in_list})"
        )
    return (
        F.col(columns[0]).between(min(leading_values), max(leading_values))
        & exact_match
    )


def _is_hour_range(partitions: Collection[Partition]) -> bool:
    hours = {ArchiveHour(*partition) for partition in partitions}
    return 1 < len(hours) == len(hours_spanning(hours))


class Table(ABC):
    """Base class for tables that are read and written by partition.

    Use `replace` for data that can be recomputed by rerunning a failed job. Use `revise` for data derived
    from the table itself: Spark deletes a partition just before moving the new one into place, so a failure
    at that point would lose the only copy.
    """

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str]):
        self.folder = folder
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._changes = folder / "_changes"

    @property
    def columns(self) -> list[str]:
        return struct_type(self.schema).fieldNames()

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions in `df`, sorted."""
        return sorted(
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default), with any pending revisions applied."""
        df = self._scan(partitions)
        for name in self._pending_changes():
            staged_df, staged_partitions = self._staged_change(name)
            df = df.filter(
                ~partition_filter(self.partition_by, staged_partitions)
            ).unionByName(staged_df)
        return (
            df
            if partitions is None
            else df.filter(partition_filter(self.partition_by, partitions))
        )

    def replace(
        self, df: DataFrame, partitions: Collection[Partition], clustered: bool = False
    ) -> None:
        """Overwrite `partitions` with `df`, whose rows must all belong to them. Other partitions are unchanged.

        A listed partition with no new rows is truncated. Set `clustered` to skip the shuffle when each
        partition's rows are already colocated, e.g. after reading hourly files.
        """
        self._prepare(partitions)
        self._overwrite(df, partitions, clustered)

    def revise(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        change_id: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Like `replace`, but atomic. Use `has_change` to check whether `change_id` was committed."""
        self._prepare(partitions)
        if not partitions:
            return
        manifest_name = f"{change_id or uuid4().hex}.pending"
        df = df.select(*self.columns)
        with self._changes.temporary() as staging:
            with scoped_settings(df.sparkSession, _STAGING_SETTINGS):
                staging.write_table(
                    df if clustered else df.hint("rebalance", *self.partition_by)
                )
            manifest = {
                "rows": staging.path.rpartition("/")[2],
                "partitions": sorted(partitions),
            }
            self._changes.write_json(manifest_name, manifest)
            self._publish(manifest_name)

    def has_change(self, change_id: str) -> bool:
        return (self._changes / f"{change_id}.pending").exists() or (
            self._changes / "done" / change_id
        ).exists()

    def recover(self) -> None:
        """Publish any revisions left pending by a previous run."""
        for name in self._pending_changes():
            self._publish(name)

    def _prepare(self, partitions: Collection[Partition]) -> None:
        """Hook called before `partitions` are modified."""
        self.recover()

    def _pending_changes(self) -> list[str]:
        return self._changes.glob("*.pending")

    def _staged_change(self, manifest_name: str) -> tuple[DataFrame, list[Partition]]:
        manifest = self._changes.read_json(manifest_name)
        df = (self._changes / manifest["rows"]).read_table(self.schema)
        return df, [tuple(partition) for partition in manifest["partitions"]]

    def _publish(self, manifest_name: str) -> None:
        self._overwrite(*self._staged_change(manifest_name), clustered=True)
        (self._changes / manifest_name).move_to(
            self._changes / "done" / manifest_name.removesuffix(".pending")
        )

    @abstractmethod
    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        """Read the stored rows of the given partitions. The result may include other partitions."""

    @abstractmethod
    def _overwrite(
        self, df: DataFrame, partitions: Collection[Partition], clustered: bool
    ) -> None:
        """Overwrite `partitions` with `df`."""


class PartitionedTable(Table):
    """A Parquet table with Hive-style `column=value` partition folders."""

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`. A key must not move between partitions."""
        self._combine(
            df,
            self.partitions_of(df),
            lambda existing_df: existing_df.join(df, list(keys), "left_anti"),
        )

    def data_files(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[str, list[str]]:
        """Return file names by partition folder, covering at least the given partitions (all by default)."""
        pattern = "/".join(
            [self._leading_glob(partitions), *["*=*"] * (len(self.partition_by) - 1)]
        )
        files = defaultdict(list)
        for path in self.folder.glob(f"{pattern}/*.parquet"):
            subfolder, _, name = path.rpartition("/")
            files[subfolder].append(name)
        return dict(files)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. Not atomic: a failure may leave a partial write."""
        with scoped_settings(df.sparkSession, _WRITE_SETTINGS):
            output_df = df.select(*self.columns).hint("rebalance", *self.partition_by)
            output_df.write.mode("append").partitionBy(*self.partition_by).parquet(
                self.folder.path
            )

    def leading_values(self) -> list[str]:
        """Return the values of the first partition column, including those in pending revisions."""
        stored = {
            name.partition("=")[2]
            for name in self.folder.glob(self._leading_glob(None))
        }
        staged = {
            str(first)
            for name in self._pending_changes()
            for first, *_ in self._staged_change(name)[1]
        }
        return sorted(stored | staged)

    def subfolder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )

    def _combine(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        filter_existing: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write `df` plus the rows retained by `filter_existing`. Writes to only new partitions need no staging."""
        self.recover()
        if self.data_files(partitions):
            self.revise(
                filter_existing(self.read(partitions)).unionByName(
                    df.select(*self.columns)
                ),
                partitions,
            )
        else:
            self.replace(df, partitions)

    def _leading_glob(self, partitions: Collection[Partition] | None) -> str:
        if partitions is None:
            return f"{self.partition_by[0]}=*"
        values = sorted({str(partition[0]) for partition in partitions})
        return f"{self.partition_by[0]}={{{','.join(values)}}}"

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        spark = self.folder.spark
        # Pass explicit paths so Spark does not list years of partitions to read one hour.
        paths = [
            (self.folder / name).path
            for name in self.folder.glob(self._leading_glob(partitions))
        ]
        if not paths:
            return create_small_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*self.columns)

    def _overwrite(
        self, df: DataFrame, partitions: Collection[Partition], clustered: bool
    ) -> None:
        if not partitions:
            return
        files_before = self.data_files(partitions)
        df = df.select(*self.columns)
        output_df = df if clustered else df.hint("rebalance", *self.partition_by)
        with scoped_settings(
            df.sparkSession, _CLUSTERED_SETTINGS if clustered else _WRITE_SETTINGS
        ):
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*self.partition_by).parquet(self.folder.path)
        # File names are unique per write, so unchanged names mean the partition got no rows and must be truncated.
        files_after = self.data_files(partitions) if files_before else {}
        for subfolder in map(self.subfolder, partitions):
            if subfolder in files_before and files_before[subfolder] == files_after.get(
                subfolder
            ):
                (self.folder / subfolder).write_table(
                    df.drop(*self.partition_by).limit(0)
                )


class DailyTable(PartitionedTable):
    """A table of hourly data partitioned by date only, to avoid small files."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema, ["date"])

    def replace_hours(self, df: DataFrame, hours: Collection[Partition]) -> None:
        """Overwrite `hours` with `df`, preserving the other hours in the same date partitions."""
        days = {(date,) for date, _ in hours}
        self._combine(
            df,
            days,
            lambda existing_df: existing_df.filter(
                ~partition_filter(HOUR_COLUMNS, hours)
            ),
        )


class HourlyTable(PartitionedTable):
    """A table partitioned by archive hour."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema, HOUR_COLUMNS)

    def hours(self) -> list[ArchiveHour]:
        """List the hours that have a partition folder, including truncated ones."""
        values = (
            path.removeprefix("date=").split("/hour=")
            for path in self.folder.glob("date=*/hour=*")
        )
        return sorted(ArchiveHour(date, int(hour)) for date, hour in values)


class EventTable(Table):
    """Events by archive hour. Each day is stored in `hourly` partitions until compaction moves it to `daily`.

    Files made obsolete by compaction or expiration are retired: they remain in storage but are never read.
    """

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema, HOUR_COLUMNS)
        self.hourly = HourlyTable(folder / "hourly", schema)
        self.daily = DailyTable(folder / "daily", schema)
        self.compaction_folder = folder / "_compaction"
        self._expired = folder / "_expired"

    def dates(self) -> list[str]:
        """List the stored dates from folder names, without reading data. May include truncated dates."""
        return sorted(
            {*self.hourly.leading_values(), *self.daily.leading_values()}
            - self.expired_dates()
        )

    def hours(self) -> list[ArchiveHour]:
        """List the stored hours, which may include truncated ones. Only compacted days are scanned."""
        compacted = set(self.daily.leading_values())
        expired = self.expired_dates()
        hours = [
            hour
            for hour in self.hourly.hours()
            if hour.date not in compacted and hour.date not in expired
        ]
        if days := [(date,) for date in compacted - expired]:
            hours += [
                ArchiveHour(*partition)
                for partition in self.partitions_of(self.daily.read(days))
            ]
        return sorted(hours)

    def expired_dates(self) -> set[str]:
        return set(self._expired.glob("[0-9]*"))

    def expire(self, dates: Collection[str]) -> None:
        """Mark `dates` as expired, permanently excluding them from the table."""
        self.recover()
        for date in sorted(set(dates) - self.expired_dates()):
            self._expired.write_json(date, date)

    def retired_days(self) -> dict[PartitionedTable, list[Partition]]:
        """Return the date partitions whose files are no longer read, for each layout."""
        compacted = set(self.daily.leading_values())
        expired = self.expired_dates()
        retired_hourly = (compacted | expired).intersection(
            self.hourly.leading_values()
        )
        retired = {self.hourly: retired_hourly, self.daily: compacted & expired}
        return {
            layout: [(date,) for date in sorted(dates)]
            for layout, dates in retired.items()
        }

    def abandoned_folders(self) -> list[str]:
        """Publish pending revisions, then return the paths of staging folders orphaned by interrupted runs."""
        for table in (self, self.hourly, self.daily):
            table.recover()
        parents = (
            self._changes,
            self.hourly._changes,
            self.daily._changes,
            self.compaction_folder,
        )
        return [
            (parent / name).path
            for parent in parents
            for name in parent.glob("[0-9a-f]" * 32)
        ]

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        compacted = set(self.daily.leading_values())
        expired = self.expired_dates()
        if not compacted and not expired:
            return self.hourly._scan(partitions)
        dates = (
            set(self.dates())
            if partitions is None
            else {date for date, *_ in partitions} - expired
        )
        hourly_df = self.hourly._scan([(date,) for date in dates - compacted])
        return hourly_df.unionByName(
            self.daily.read([(date,) for date in dates & compacted])
        )

    def _overwrite(
        self, df: DataFrame, partitions: Collection[Partition], clustered: bool
    ) -> None:
        compacted = set(self.daily.leading_values())
        compacted_hours = [hour for hour in partitions if hour[0] in compacted]
        uncompacted_hours = [hour for hour in partitions if hour[0] not in compacted]
        is_compacted = partition_filter(HOUR_COLUMNS, compacted_hours)
        self.hourly.replace(df.filter(~is_compacted), uncompacted_hours, clustered)
        if compacted_hours:
            self.daily.replace_hours(df.filter(is_compacted), compacted_hours)

    def _prepare(self, partitions: Collection[Partition]) -> None:
        if expired := self.expired_dates().intersection(
            date for date, *_ in partitions
        ):
            raise ValueError(
                f"{self.folder.path} takes no more rows for the expired {', '.join(sorted(expired))}"
            )
        super()._prepare(partitions)
