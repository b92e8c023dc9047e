"""Quarantine raw lines that cannot be loaded into silver, with a rejection reason, to prevent silent data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.events import is_complete
from forgelake.functions.times import file_hour_columns, is_invalid_time
from forgelake.schemas import HOUR_COLUMNS
from forgelake.sources.archives import parse_lines
from forgelake.storage.lake import Lake
from forgelake.storage.tables import PartitionedTable

BAD_LINE_SCHEMA = "line_id bigint, file_name string, reason string, line string, date string, hour int"


def bad_line_table(lake: Lake) -> PartitionedTable:
    return PartitionedTable(lake.quarantine / "lines", BAD_LINE_SCHEMA, HOUR_COLUMNS)


def rejection_reason() -> Column:
    """Return a parsed line's first failed check: its parse error, bad_time or incomplete. Null if valid."""
    validation_error = F.when(is_invalid_time("created_at"), "bad_time").when(
        ~is_complete(), "incomplete"
    )
    return F.coalesce("problem", validation_error)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines as quarantine rows. `line_id` is null for unnumbered lines."""
    line_id = (
        F.col("line_id")
        if "line_id" in parsed.columns
        else F.lit(None).cast("long").alias("line_id")
    )
    labeled = parsed.select(
        line_id,
        "file_name",
        rejection_reason().alias("reason"),
        "line",
        *file_hour_columns()
    )
    return labeled.filter(F.isnotnull("reason"))


def quarantine_lines(lines: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the quarantine partitions for the hours in `lines` and return the table. Reruns are idempotent."""
    table = bad_line_table(lake)
    files = lines.select("file_name").distinct()
    table.replace(
        bad_lines(parse_lines(lines)),
        table.partitions_of(files.select(file_hour_columns())),
    )
    return table.read().drop(*HOUR_COLUMNS)
