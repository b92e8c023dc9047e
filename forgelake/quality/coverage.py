"""Coverage and volume checks for the archive hours in bronze.

Events are first aggregated to one row per hour, so windows over them scale with the time range, not event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import sum_columns
from forgelake.functions.times import (
    archive_file_name,
    archive_hour_number,
    hour_columns,
    hour_start,
    iso_weekday,
)
from forgelake.operators.frames import union_by_name
from forgelake.schemas import HOUR_COLUMNS
from forgelake.sources.manifest import explode_hours, request_ranges
from forgelake.storage.tables import partition_filter

ANOMALY_THRESHOLD = 5


def hourly_volume(bronze: DataFrame) -> DataFrame:
    """Count `events` per `hour_number`. Hours with no events are omitted."""
    counts = bronze.groupBy(*HOUR_COLUMNS).agg(F.count("*").alias("events"))
    return counts.select(archive_hour_number().alias("hour_number"), "events")


def coverage_gaps(bronze: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return each gap in bronze's time range, with its counts of missing hours and downloaded files."""
    missing = explode_hours(_gaps(hourly_volume(bronze))).withColumn(
        "file_name", archive_file_name("hour_number")
    )
    downloads = landed_files.select("file_name", F.lit(True).alias("landed"))
    return (
        missing.join(downloads, "file_name", "left")
        .groupBy(
            hour_start("first").alias("first_hour"),
            hour_start("last").alias("last_hour"),
        )
        .agg(
            F.count("*").alias("missing_hours"), F.count("landed").alias("landed_hours")
        )
    )


def volume_anomalies(
    bronze: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each hour in bronze's time range against the same hour of day, separately for weekdays and weekends.

    The score is the deviation from the group median in median absolute deviations (MAD), which is robust to
    occasional spikes and outages. Hours beyond `threshold` are labeled surge or drop.
    """
    volume = hourly_volume(bronze)
    missing_hours = explode_hours(_gaps(volume)).select(
        "hour_number", F.lit(0).alias("events")
    )
    hours = volume.unionByName(missing_hours).select(
        *hour_columns("hour_number"), "events"
    )
    baseline_window = Window.partitionBy("hour", "weekend")
    deviation = F.col("events") - F.col("expected")
    anomaly_label = F.when(F.col("score") > threshold, "surge").when(
        F.col("score") < -threshold, "drop"
    )
    return (
        hours.withColumn("weekend", iso_weekday("date") > 5)
        .withColumn("expected", F.median("events").over(baseline_window))
        .withColumn(
            "score",
            deviation
            / F.greatest(F.median(F.abs(deviation)).over(baseline_window), F.lit(1.0)),
        )
        .withColumn("verdict", anomaly_label.otherwise("normal"))
        .drop("weekend")
    )


def request_coverage(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the requested hours, missing hours, bronze rows and distinct accounts for each request."""
    ranges = request_ranges(requests)
    requested_hours = explode_hours(ranges)
    days = (
        requested_hours.select(hour_columns("hour_number"))
        .select("date")
        .distinct()
        .collect()
    )
    bronze = bronze.filter(partition_filter(["date"], days))
    loaded = requested_hours.join(hourly_volume(bronze), "hour_number").select(
        "request_id",
        F.lit(-1).alias("missing_hours"),
        F.col("events").alias("bronze_rows"),
    )
    expected = ranges.select(
        "request_id", "requested_hours", F.col("requested_hours").alias("missing_hours")
    )
    grouped = union_by_name(
        [expected, loaded, _partial_distinct_actor_counts(requested_hours, bronze)]
    ).groupBy("request_id")
    return grouped.agg(
        *sum_columns("requested_hours", "missing_hours", "bronze_rows", "unique_actors")
    ).fillna(0)


def _partial_distinct_actor_counts(
    requested_hours: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return partial counts that sum to each request's distinct accounts, without duplicating events per request.

    Request boundaries split the timeline into intervals. An account is counted once per request, in the interval
    where it is active and its previous activity, if any, precedes the start of the request.
    """
    bounds = requested_hours.groupBy("hour_number").agg(
        F.bool_or(F.col("hour_number") == F.col("first")).alias("opens"),
        F.bool_or(F.col("hour_number") == F.col("last")).alias("closes"),
    )
    time_window = Window.orderBy("hour_number")
    intervals = bounds.withColumn(
        "cut", F.col("opens") | F.lag("closes").over(time_window)
    ).select(
        *hour_columns("hour_number"),
        F.max(F.when(F.col("cut"), F.col("hour_number")))
        .over(time_window)
        .alias("stretch"),
    )
    actor_events = bronze.filter(F.isnotnull("actor_login")).join(
        intervals, list(HOUR_COLUMNS)
    )
    counts = (
        actor_events.select("actor_login", "stretch")
        .distinct()
        .withColumn(
            "previous",
            F.lag("stretch").over(Window.partitionBy("actor_login").orderBy("stretch")),
        )
        .groupBy(F.col("stretch").alias("hour_number"), "previous")
        .agg(F.count("*").alias("unique_actors"))
    )
    is_first_in_request = F.isnull("previous") | (F.col("previous") < F.col("first"))
    return (
        requested_hours.join(counts, "hour_number")
        .filter(is_first_in_request)
        .select("request_id", "unique_actors")
    )


def _gaps(volume: DataFrame) -> DataFrame:
    """Return the `first` and `last` hour number between consecutive loaded hours. Most ranges are empty."""
    next_hour = F.lead("hour_number").over(Window.orderBy("hour_number"))
    return volume.select(
        (F.col("hour_number") + 1).alias("first"), (next_hour - 1).alias("last")
    )
