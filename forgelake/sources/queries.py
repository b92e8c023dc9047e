"""Named archive queries over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.sources import archives, integrity, manifest
from forgelake.sources.datasets import read_dataset
from forgelake.storage.lake import Lake

EXAMPLE_BASE_URL = "https://archive.example/"


def hour_manifest(
    spark: SparkSession, data_dir: str, base_url: str = EXAMPLE_BASE_URL
) -> DataFrame:
    """Return each requested archive hour with its file name and URL."""
    requests_df = read_dataset(spark, data_dir, "backfill_requests")
    manifest.report_invalid_requests(requests_df)
    return manifest.hour_manifest(requests_df, base_url)


def pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested hours that have not been downloaded yet."""
    requests_df = read_dataset(spark, data_dir, "backfill_requests")
    return manifest.pending_hours(
        requests_df, read_dataset(spark, data_dir, "landed_files")
    )


def archive_integrity_check(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the validation result for each archive and record the invalid ones in the refetch table."""
    validation_df = integrity.check_chunked_archives(
        read_dataset(spark, data_dir, "archive_chunks")
    )
    integrity.mark_for_refetch(validation_df, lake or Lake.fresh(spark))
    return validation_df


def flatten_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened record for each valid raw event, before type casting."""
    return archives.select_valid_events(
        archives.parse_lines(read_dataset(spark, data_dir, "archive_lines"))
    )


def skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, skipped lines and events with malformed timestamps per archive."""
    return archives.count_lines(
        archives.parse_lines(read_dataset(spark, data_dir, "archive_lines"))
    )
