"""Expand requested hour ranges into a manifest of archives to download."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.times import (
    archive_file_name,
    hour_columns,
    hour_number,
    hour_start,
)

log = logging.getLogger(__name__)


def request_ranges(requests_df: DataFrame) -> DataFrame:
    """Return each request's `first` and `last` hour number and its `requested_hours` count.

    Bounds are truncated to the hour. A request with a missing bound or reversed bounds covers no hours.
    """
    first = hour_number("first_hour")
    last = hour_number("last_hour")
    hour_count = F.greatest(last - first + 1, F.lit(0))
    return requests_df.select(
        "request_id",
        first.alias("first"),
        last.alias("last"),
        hour_count.alias("requested_hours"),
    )


def invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that cover no hours, each with a `reason`."""
    reason = F.when(F.isnull("first") | F.isnull("last"), "missing_bound").otherwise(
        "reversed"
    )
    return (
        request_ranges(requests_df)
        .filter("requested_hours = 0")
        .select("request_id", reason.alias("reason"))
    )


def report_invalid_requests(requests_df: DataFrame) -> None:
    """Log a warning for each request that covers no hours, so the requester can correct it."""
    for request in invalid_requests(requests_df).toLocalIterator():
        log.warning("request %d covers no hour: %s", request.request_id, request.reason)


def explode_hours(ranges_df: DataFrame) -> DataFrame:
    """Explode each range into one row per `hour_number` from `first` to `last`, dropping invalid ranges."""
    hours = F.explode(F.sequence("first", "last"))
    return ranges_df.filter(F.col("first") <= F.col("last")).withColumn(
        "hour_number", hours
    )


def hour_manifest(requests_df: DataFrame, base_url: str) -> DataFrame:
    """Return each requested hour with its file name, URL and the number of requests that cover it."""
    hours_df = (
        explode_hours(request_ranges(requests_df))
        .groupBy("hour_number")
        .agg(F.count("*").alias("request_count"))
    )
    file_name = archive_file_name("hour_number")
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), file_name)
    return hours_df.select(
        *hour_columns("hour_number"),
        file_name.alias("file_name"),
        url.alias("url"),
        "request_count"
    )


def pending_hours(requests_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the requested hours with no exact `file_name` match in `landed_df`."""
    hours_df = (
        explode_hours(request_ranges(requests_df)).select("hour_number").distinct()
    )
    requested_files_df = hours_df.select(
        archive_file_name("hour_number").alias("file_name"),
        hour_start("hour_number").alias("hour_start"),
    )
    return requested_files_df.join(landed_df, "file_name", "left_anti")
