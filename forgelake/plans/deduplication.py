"""Deduplicate events, keeping the first delivery. The source redelivers events, sometimes days later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.columns import nulls_last_key
from forgelake.functions.times import archive_hour_number, hour_columns
from forgelake.storage.lake import Lake
from forgelake.storage.tables import PartitionedTable

DEDUPLICATED_SCHEMA = f"{schemas.BRONZE_SCHEMA}, deliveries bigint, versions bigint"

# Ties between rows with the same id and hour are broken by these columns, in ascending order.
TIEBREAK_COLUMNS = ("created_at", "type", "actor_login", "repo_name", "org", "public")


def first_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the earliest row for each id, with its counts of `deliveries` and distinct `versions`.

    Rows with a null id cannot be deduplicated and are all kept. Both stages use aggregations rather than a
    window, so an event with millions of duplicates is reduced map-side before the shuffle.
    """
    versions = (
        bronze.filter(F.isnotnull("id"))
        .groupBy(*schemas.EVENT_COLUMNS)
        .agg(
            F.min(archive_hour_number()).alias("hour_number"),
            F.count("*").alias("deliveries"),
        )
    )
    earliest = versions.groupBy("id").agg(
        F.min(nulls_last_key("hour_number", *TIEBREAK_COLUMNS)).alias("first"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
    )
    deduplicated = earliest.select("*", "first.*").select(
        *schemas.EVENT_COLUMNS, *hour_columns("hour_number"), "deliveries", "versions"
    )
    one = F.lit(1).cast("long")
    return deduplicated.unionByName(
        bronze.filter(F.isnull("id")).withColumns({"deliveries": one, "versions": one})
    )


def write_deduplicated_events(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the date-partitioned table of deduplicated events and return its contents."""
    table = PartitionedTable(
        lake.marts / "first_deliveries", DEDUPLICATED_SCHEMA, ["date"]
    )
    partitions = {
        *table.partitions_of(bronze),
        *[(date,) for date in table.leading_values()],
    }
    table.replace(first_deliveries(bronze), partitions)
    return table.read()
