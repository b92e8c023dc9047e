"""Entry points for streaming jobs over the `bronze_events` input files in `data_dir`, or a lake's bronze layer.

Each function processes all available files and returns the stored result. Subsequent calls with the same
`lake` process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from forgelake.sources.datasets import stream_history
from forgelake.storage.lake import Lake
from forgelake.streaming.jobs import StreamJob
from forgelake.streaming.loads import EventDeduplicator
from forgelake.streaming.signals import ForksAfterStars, RepoBursts, StarSurges
from forgelake.streaming.totals import (
    ContributionRegister,
    HourlyActivity,
    TopContributors,
)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count events, pushes and distinct accounts per clock hour."""
    return _run_streaming_job(HourlyActivity, spark, data_dir, lake)


def stream_deduplicate_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the deduplicated events."""
    return _run_streaming_job(EventDeduplicator, spark, data_dir, lake)


def stream_top_contributors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the 100 most active accounts."""
    return _run_streaming_job(TopContributors, spark, data_dir, lake)


def stream_repo_bursts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Detect bursts of continuous activity in each repository."""
    return _run_streaming_job(RepoBursts, spark, data_dir, lake)


def stream_star_surges(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Detect one-hour sliding windows in which a repository gained many stargazers."""
    return _run_streaming_job(StarSurges, spark, data_dir, lake)


def stream_fork_after_star(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Match forks to stars from the preceding hour by account and repository."""
    return _run_streaming_job(ForksAfterStars, spark, data_dir, lake)


def stream_first_contributions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the first and last contribution per account and repository."""
    return _run_streaming_job(ContributionRegister, spark, data_dir, lake)


def _run_streaming_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    return job_class(lake or Lake.fresh(spark)).catch_up(
        stream_history(spark, data_dir)
    )
