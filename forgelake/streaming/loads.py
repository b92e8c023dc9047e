"""Streaming jobs that ingest archives into bronze and silver, and deduplicate events."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake import schemas
from forgelake.functions.times import is_invalid_time
from forgelake.hours import ArchiveHour, parse_file_hours
from forgelake.plans.bronze import batch_hours, to_bronze
from forgelake.plans.silver import to_silver
from forgelake.quality.quarantine import bad_line_table, bad_lines, rejection_reason
from forgelake.session import create_small_df
from forgelake.sources.archives import (
    list_archives,
    select_valid_events,
    parse_lines,
    check_archives,
)
from forgelake.storage.scratch import cached
from forgelake.storage.versions import SnapshotTable
from forgelake.streaming.jobs import DeduplicatedTable, StreamJob

_LOADED_FILE_SCHEMA = "file_name string, size_bytes bigint"


class ArchiveLoader(StreamJob):
    """Loads the files discovered by `stream_archives` into bronze and silver.

    Each file is loaded in full or not at all, then recorded in `receipts` with its size. A file with no matching
    record (corrupt, still being written or since replaced) is retried with each later hour and on every start.
    Unlike the batch load, this quarantines individual events with malformed timestamps and keeps the rest of the hour.
    """

    name = "archive_loader"
    is_stateful = False

    @property
    def receipts(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "receipts", _LOADED_FILE_SCHEMA)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if self.folder.exists():
            self._load_due(through=None)
        return super().start(stream_df, interval)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_name")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._load_due(
            through=max(
                parse_file_hours(name for (name,) in batch_df.collect()), default=None
            )
        )

    def read(self) -> DataFrame:
        return self.lake.silver.read()

    def _load_due(self, through: ArchiveHour | None) -> None:
        sizes = dict(
            list_archives(self.lake.raw).subtract(self.receipts.read()).collect()
        )
        expired = self.lake.silver.expired_dates()
        pending = [
            hour
            for hour in parse_file_hours(sizes)
            if hour <= (through or hour) and hour.date not in expired
        ]
        for hour_batch in batch_hours(self.lake.spark, pending):
            loaded_files = [
                (hour.file_name, sizes[hour.file_name])
                for hour in self._load(hour_batch)
            ]
            new_df = create_small_df(self.lake.spark, loaded_files, _LOADED_FILE_SCHEMA)
            self.receipts.replace(
                self.receipts.read()
                .join(new_df, "file_name", "anti")
                .union(new_df)
                .coalesce(1)
            )

    def _load(self, hours: Collection[ArchiveHour]) -> list[ArchiveHour]:
        """Overwrite the hours whose archives are readable, and return those hours."""
        archives = check_archives(self.lake.raw, hours)
        # Only quarantined lines need their raw text after parsing.
        parsed = parse_lines(archives.lines()).withColumn(
            "line", F.when(rejection_reason().isNotNull(), F.col("line"))
        )
        with cached(parsed):
            bronze_df = to_bronze(
                select_valid_events(parsed).filter(~is_invalid_time("created_at"))
            )
            self.lake.bronze.replace(bronze_df, archives.readable, clustered=True)
            self.lake.silver.replace(
                to_silver(bronze_df), archives.readable, clustered=True
            )
            bad_line_table(self.lake).replace(
                bad_lines(parsed), archives.readable, clustered=True
            )
        return archives.readable


class EventDeduplicator(StreamJob):
    """Deduplicates bronze events, regardless of how late a duplicate arrives."""

    name = "distinct_events"
    is_stateful = False

    @property
    def events(self) -> DeduplicatedTable:
        return DeduplicatedTable(
            self.folder / "table", schemas.EVENT_SCHEMA, "created_at"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*schemas.EVENT_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.add(batch_df)

    def read(self) -> DataFrame:
        return self.events.read()
