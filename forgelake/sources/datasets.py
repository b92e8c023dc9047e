"""Input tables for the named queries, each stored as a Parquet file or folder in one data directory.

A lake root can also serve as the data directory. It supplies `bronze_events`, `archive_lines` and
`landed_files` from its own layers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.hours import parse_file_hours
from forgelake.session import backlog_options, create_small_df
from forgelake.sources.archives import check_archives
from forgelake.sources.fetch import landed_archives
from forgelake.storage.folders import Folder
from forgelake.storage.lake import Lake
from forgelake.storage.tables import HourlyTable

DATASET_SCHEMAS = {
    "bronze_events": schemas.BRONZE_SCHEMA,
    "reissued_events": schemas.PARSED_EVENT_SCHEMA,
    "archive_lines": "line_id bigint, file_name string, line string",
    "archive_chunks": "chunk_id bigint, file_name string, content binary",
    "resent_chunks": "chunk_id bigint, file_name string, content binary",
    "landed_files": "file_name string",
    "backfill_requests": "request_id bigint, first_hour timestamp_ntz, last_hour timestamp_ntz",
    "actor_labels": "actor_login string, is_automated boolean, held_out boolean",
    "erasure_requests": "request_id bigint, actor_login string, requested_at timestamp_ntz",
}


class MissingDataset(ValueError):
    def __init__(self, data_dir: str, name: str):
        super().__init__(f"{data_dir} has no table {name}.parquet")


def has_dataset(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as a Parquet file or folder in `data_dir`."""
    return (Folder(spark, data_dir) / f"{name}.parquet").exists()


def is_lake(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the event history in `data_dir` comes from a lake's bronze layer."""
    return (
        not has_dataset(spark, data_dir, "bronze_events")
        and Lake(spark, data_dir).bronze.folder.exists()
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    if has_dataset(spark, data_dir, name):
        return (lake.root / f"{name}.parquet").read_table(DATASET_SCHEMAS[name])
    if name in _LAKE_READERS and (lake.raw.exists() or lake.bronze.folder.exists()):
        return _LAKE_READERS[name](lake)
    raise MissingDataset(data_dir, name)


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `bronze_events` from its Parquet files or, for a lake, from the hours present at call time."""
    reader = spark.readStream.schema(schemas.BRONZE_SCHEMA).options(
        **backlog_options(spark)
    )
    if is_lake(spark, data_dir):
        return reader.parquet(_sync_bronze_feed(Lake(spark, data_dir)).path)
    if not has_dataset(spark, data_dir, "bronze_events"):
        raise MissingDataset(data_dir, "bronze_events")
    # A streaming source needs a folder or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{bronze_events.parquet}}")


def history_dates(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted archive dates in the event history. For a lake, use the partition folder names."""
    if is_lake(spark, data_dir):
        return Lake(spark, data_dir).bronze.dates()
    return sorted(
        day
        for (day,) in read_dataset(spark, data_dir, "bronze_events")
        .select("date")
        .distinct()
        .collect()
    )


def latest_date(spark: SparkSession, data_dir: str) -> date:
    """Return the latest non-empty archive date (the as-of date for reports), or 1970-01-01 if there is none."""
    if is_lake(spark, data_dir):
        bronze = Lake(spark, data_dir).bronze
        latest = next(
            (
                day
                for day in reversed(bronze.dates())
                if not bronze.read([(day,)]).isEmpty()
            ),
            None,
        )
    else:
        [(latest,)] = (
            read_dataset(spark, data_dir, "bronze_events").agg(F.max("date")).collect()
        )
    return date.fromisoformat(latest or "1970-01-01")


def _sync_bronze_feed(lake: Lake) -> Folder:
    """Copy each hourly bronze partition once into the source folder shared by the lake's streams.

    Streaming from bronze directly would reprocess an hour whenever a rerun or compaction rewrites its files.
    """
    feed = HourlyTable(lake.live / "bronze_feed", schemas.BRONZE_SCHEMA)
    feed.folder.create()
    new_hours = set(lake.bronze.hours()) - set(feed.hours())
    feed.replace(lake.bronze.read(new_hours), new_hours, clustered=True)
    return feed.folder


def _landed_files(lake: Lake) -> DataFrame:
    return create_small_df(
        lake.spark,
        [(name,) for name in landed_archives(lake.raw)],
        DATASET_SCHEMAS["landed_files"],
    )


def _archive_lines(lake: Lake) -> DataFrame:
    hours = parse_file_hours(landed_archives(lake.raw))
    return check_archives(lake.raw, hours).lines()


_LAKE_READERS = {
    "bronze_events": lambda lake: lake.bronze.read(),
    "archive_lines": _archive_lines,
    "landed_files": _landed_files,
}
