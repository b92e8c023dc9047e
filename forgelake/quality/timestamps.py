"""Event timestamp checks: format validation and lag relative to the archive hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.times import archive_hour_number, hour_number, parse_event_time


def validate_timestamps(events: DataFrame) -> DataFrame:
    """Count null and malformed timestamp strings per `file_name`. A file is `accepted` if none are malformed."""
    malformed_time = F.when(F.isnull("time"), F.col("created_at"))
    return (
        events.withColumn("time", parse_event_time("created_at"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("created_at")).alias("null_times"),
            F.count(malformed_time).alias("bad_times"),
            (F.count(malformed_time) == 0).alias("accepted"),
            F.min(malformed_time).alias("first_bad"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def late_event_audit(bronze: DataFrame) -> DataFrame:
    """Count events per archive date and lateness bucket, based on the lag from event time to archive hour."""
    lag = F.col("lag")
    lateness = (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "early")
        .when(lag == 0, "on_time")
        .when(lag == 1, "next_hour")
        .when(lag < 24, "hours_late")
        .otherwise("days_late")
    )
    lateness_counts = (
        bronze.withColumn("lag", archive_hour_number() - hour_number("created_at"))
        .groupBy("date", lateness.alias("lateness"))
        .agg(F.count("*").alias("events"), F.max(lag).alias("max_lag_hours"))
    )
    share = F.col("events") / F.sum("events").over(Window.partitionBy("date"))
    return lateness_counts.select(
        "date", "lateness", "events", share.alias("share"), "max_lag_hours"
    )
