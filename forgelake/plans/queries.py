"""Named queries that build the lake's layers from the input tables in `data_dir`.

Queries that write tables use `lake`, which defaults to a new lake in the shared folder.
"""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.functions.times import is_invalid_time
from forgelake.hours import ArchiveHour
from forgelake.plans import bronze, compaction, details, etl, gold, reissues, retention
from forgelake.plans.deduplication import write_deduplicated_events
from forgelake.plans.ranking_history import update_ranking_history
from forgelake.plans.repo_totals import RepoTotals
from forgelake.plans.silver import build_silver, read_silver_history
from forgelake.sources.datasets import has_dataset, is_lake, latest_date, read_dataset
from forgelake.storage.lake import Lake


def typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reissued records with a valid or null timestamp to the bronze schema, tagged with their archive hour."""
    return bronze.to_bronze(
        read_dataset(spark, data_dir, "reissued_events").filter(
            ~is_invalid_time("created_at")
        )
    )


def silver_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean and enrich the full history, write it to silver, and return the silver table."""
    lake = lake or Lake.fresh(spark)
    build_silver(lake, bronze=read_dataset(spark, data_dir, "bronze_events"))
    return lake.silver.read()


def gold_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the five gold tables from the full history and return all their measures."""
    lake = lake or Lake.fresh(spark)
    gold.build_gold(lake, silver=read_silver_history(spark, data_dir))
    return gold.gold_measures(lake.gold)


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 repositories by event count."""
    return gold.top_repos(read_silver_history(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by event count."""
    return gold.top_contributors(read_silver_history(spark, data_dir))


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per type, in descending order."""
    return gold.event_distribution(read_silver_history(spark, data_dir)).orderBy(
        gold.ranking_order("type", "count")
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity per hour of day, sorted by hour."""
    return gold.hourly_activity(read_silver_history(spark, data_dir)).orderBy(
        F.asc_nulls_last("hour_of_day")
    )


def org_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare organization and personal activity."""
    return gold.org_summary(read_silver_history(spark, data_dir))


def layer_row_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return row counts for bronze, silver and each gold table, building them first unless `data_dir` is a lake."""
    if is_lake(spark, data_dir):
        return etl.layer_sizes(Lake(spark, data_dir))
    lake = lake or Lake.fresh(spark)
    history = read_dataset(spark, data_dir, "bronze_events")
    build_silver(lake, bronze=history)
    gold.build_gold(lake)
    return etl.layer_sizes(lake, bronze=history)


def payload_tables_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the pull request, review, issue and comment tables and return their union."""
    lake = lake or Lake.fresh(spark)
    details.build_detail_tables(lake, read_dataset(spark, data_dir, "archive_lines"))
    return details.read_all_details(lake)


def reissue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes a reload would make to each reissued hour."""
    history = read_dataset(spark, data_dir, "bronze_events")
    return reissues.preview_changes(
        history, read_dataset(spark, data_dir, "reissued_events")
    )


def reload_reissued_hours(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Import the history, overwrite the reissued hours, and return a per-hour report."""
    lake = lake or Lake.fresh(spark)
    build_silver(lake, _import_history(lake, data_dir))
    outcomes = reissues.reload_hours(
        lake, read_dataset(spark, data_dir, "reissued_events")
    )
    return reissues.reload_report(lake, outcomes)


def merge_reissued_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Import the history, upsert the reissued events by id, and return the merged table."""
    lake = lake or Lake.fresh(spark)
    _import_history(lake, data_dir)
    actions, changed_hours = reissues.merge_events(
        lake, read_dataset(spark, data_dir, "reissued_events")
    )
    if lake.silver.folder.exists():
        build_silver(lake, changed_hours)
    return reissues.with_actions(lake.bronze.read(), actions)


def deduplicate_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the deduplicated events, keeping the first delivery of each."""
    return write_deduplicated_events(
        read_dataset(spark, data_dir, "bronze_events"), lake or Lake.fresh(spark)
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally refresh the all-time repository totals through the latest hour.

    The first run seeds the totals from earlier days. The refresh is repeated as an idempotency check, to
    confirm that the new hours were recorded as applied.
    """
    totals = RepoTotals(lake or Lake.fresh(spark))
    silver = read_silver_history(spark, data_dir)
    end_date = latest_date(spark, data_dir)
    if not totals.applied_batches():
        totals.refresh(silver, str(end_date - timedelta(days=1)))
    if totals.refresh(silver, str(end_date)) and totals.refresh(silver, str(end_date)):
        raise RuntimeError(f"the receipt for {end_date} was not kept")
    return totals.read()


def top_repos_per_hour(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the repository ranking for each archive hour."""
    return update_ranking_history(
        lake or Lake.fresh(spark), read_silver_history(spark, data_dir)
    )


def compact_bronze_days(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Import the history as hourly partitions, compact them into daily files, and return a per-day report."""
    lake = lake or Lake.fresh(spark)
    _import_history(lake, data_dir)
    compaction.compact_days(lake.bronze)
    return compaction.daily_report(lake.bronze)


def erase_accounts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Import the history, erase the accounts listed in `erasure_requests`, and return a per-hour report."""
    requests = read_dataset(spark, data_dir, "erasure_requests")
    return retention.erase_accounts(
        _ensure_layers(lake or Lake.fresh(spark), data_dir), requests
    )


def expire_old_events(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    retention_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Import the history, replace events past the retention period with daily counts, and return a per-day report."""
    lake = _ensure_layers(lake or Lake.fresh(spark), data_dir)
    return retention.expire_days(lake, latest_date(spark, data_dir), retention_days)


def _ensure_layers(lake: Lake, data_dir: str) -> Lake:
    """Bootstrap bronze and silver from the input history if the lake has no bronze table yet.

    A populated lake is not reloaded, because that would restore deleted events. Silver is built from the stored
    bronze table, which is already partitioned by hour. A marker file tracks the pending layer, so a rerun
    resumes an interrupted bootstrap.
    """
    markers = lake.control / "filling"
    if not lake.bronze.folder.exists() and not markers.glob("bronze/*.json"):
        (markers / "bronze").write_json(f"{uuid4().hex}.json", data_dir)
    for name in (markers / "bronze").glob("*.json"):
        bronze.import_history(lake, read_dataset(lake.spark, data_dir, "bronze_events"))
        (markers / "bronze" / name).move_to(markers / "silver" / name)
    for name in (markers / "silver").glob("*.json"):
        build_silver(lake)
        (markers / "silver" / name).move_to(markers / "done" / name)
    return lake


def _import_history(lake: Lake, data_dir: str) -> list[ArchiveHour]:
    """Import the input history into bronze and return its hours. No-op if the input is the lake's own bronze table."""
    if data_dir == lake.root.path and not has_dataset(
        lake.spark, data_dir, "bronze_events"
    ):
        return []
    return bronze.import_history(
        lake, read_dataset(lake.spark, data_dir, "bronze_events")
    )
