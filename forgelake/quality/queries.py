"""Named data quality queries over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.plans.gold import build_gold
from forgelake.plans.silver import read_silver_history
from forgelake.quality import coverage, reconciliation, timestamps
from forgelake.quality.profiling import column_profile
from forgelake.quality.quarantine import quarantine_lines
from forgelake.quality.schema_drift import field_inventory
from forgelake.sources.datasets import read_dataset
from forgelake.storage.lake import Lake


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine and return the raw lines that cannot be loaded into silver."""
    return quarantine_lines(
        read_dataset(spark, data_dir, "archive_lines"), lake or Lake.fresh(spark)
    )


def validate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reissued hour's timestamps are valid for loading into bronze."""
    return timestamps.validate_timestamps(
        read_dataset(spark, data_dir, "reissued_events")
    )


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields in the raw events and when each was first and last seen."""
    return field_inventory(read_dataset(spark, data_dir, "archive_lines"))


def raw_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type before cleaning."""
    return reconciliation.raw_type_counts(
        read_dataset(spark, data_dir, "bronze_events")
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events per category."""
    return reconciliation.category_counts(read_silver_history(spark, data_dir))


def category_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the gold event distribution and reconcile its category totals with silver."""
    lake = lake or Lake.fresh(spark)
    silver = read_silver_history(spark, data_dir)
    build_gold(lake, silver=silver, tables=["event_distribution"])
    return reconciliation.reconcile_categories(lake.gold, silver)


def org_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of cleaned events that belong to organizations."""
    return reconciliation.org_share(read_silver_history(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped between bronze and silver per hour."""
    return reconciliation.count_dropped_rows(
        read_dataset(spark, data_dir, "bronze_events")
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive hours missing from bronze."""
    history = read_dataset(spark, data_dir, "bronze_events")
    return coverage.coverage_gaps(
        history, read_dataset(spark, data_dir, "landed_files")
    )


def scan_requested_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze coverage for each backfill request."""
    requests = read_dataset(spark, data_dir, "backfill_requests")
    return coverage.request_coverage(
        requests, read_dataset(spark, data_dir, "bronze_events")
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and archive hour."""
    return timestamps.late_event_audit(read_dataset(spark, data_dir, "bronze_events"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty values, cardinality and length for each event column per day."""
    return column_profile(read_dataset(spark, data_dir, "bronze_events"))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event volume per archive hour, with surges and drops flagged."""
    return coverage.volume_anomalies(read_dataset(spark, data_dir, "bronze_events"))
