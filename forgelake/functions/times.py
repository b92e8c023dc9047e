"""Column expressions for event timestamps and archive hours.

Timestamps are timezone-naive UTC. Spark's `date_trunc`, `date_format` and `timestampdiff` convert such values
through the session time zone and shift them at DST transitions, so these helpers count whole seconds, hours
and days since the Unix epoch instead.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName, to_column
from forgelake.hours import ARCHIVE_SUFFIX

# The only accepted event timestamp format, YYYY-MM-DDTHH:MM:SSZ. The calendar has no year 0.
EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse `text` as a timestamp. Return null unless it is valid and exactly matches the accepted format."""
    well_formed = to_column(text).rlike(EVENT_TIME_PATTERN)
    return F.when(
        well_formed, F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    )


def is_invalid_time(text: ColumnOrName) -> Column:
    """Return true if `text` is present but not a valid event timestamp. Nulls do not count as invalid."""
    return to_column(text).isNotNull() & parse_event_time(text).isNull()


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (to_column(end) - to_column(start)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(F.expr(_EPOCH), timestamp)


def time_slot(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the tumbling window of length `window_seconds` that contains `timestamp`."""
    return F.floor(epoch_seconds(timestamp) / window_seconds)


def calendar_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp or a `YYYY-MM-DD` string to a date."""
    return to_column(timestamp).cast("date")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(calendar_day(timestamp)) + 1


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before `timestamp`."""
    return F.date_sub(calendar_day(timestamp), iso_weekday(timestamp) - 1)


def is_within_lookback(as_of_date: datetime.date, days: int) -> Column:
    """Return true for archive dates on or after `as_of_date` minus `days`. A plain comparison allows predicate pushdown."""
    return F.col("date") >= (as_of_date - datetime.timedelta(days=days)).isoformat()


def hour_number(timestamp: ColumnOrName) -> Column:
    """Convert `timestamp` to whole hours since the Unix epoch."""
    return archive_hour_number(timestamp, F.hour(timestamp))


def archive_hour_number(
    date: ColumnOrName = "date", hour: ColumnOrName = "hour"
) -> Column:
    """Convert an archive's `date` and `hour` to whole hours since the Unix epoch."""
    return F.unix_date(calendar_day(date)).cast("long") * 24 + to_column(hour)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Return the start timestamp of `epoch_hour`."""
    return F.expr(_EPOCH) + to_column(epoch_hour) * F.expr("INTERVAL 1 HOUR")


def hour_columns(epoch_hour: ColumnOrName) -> list[Column]:
    """Return the `date` and `hour` columns for `epoch_hour`."""
    start = hour_start(epoch_hour)
    return [
        calendar_day(start).cast("string").alias("date"),
        F.hour(start).alias("hour"),
    ]


def archive_file_name(epoch_hour: ColumnOrName) -> Column:
    """Return the archive file name for `epoch_hour`. The source does not zero-pad the hour."""
    date, hour = hour_columns(epoch_hour)
    return F.concat(date, F.lit("-"), hour.cast("string"), F.lit(ARCHIVE_SUFFIX))


def file_hour_columns(file_name: ColumnOrName = "file_name") -> list[Column]:
    """Parse the `date` and `hour` columns from an archive file name."""
    hour = F.substring_index(F.substring_index(file_name, ".", 1), "-", -1)
    return [
        F.substring_index(file_name, "-", 3).alias("date"),
        hour.cast("int").alias("hour"),
    ]
