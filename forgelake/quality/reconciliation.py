"""Reconciliation counts for rows dropped during cleaning and consistency between layers."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null
from forgelake.functions.events import is_complete
from forgelake.operators.frames import union_by_name
from forgelake.schemas import HOUR_COLUMNS
from forgelake.storage.lake import GoldStore
from forgelake.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


def raw_type_counts(bronze: DataFrame) -> DataFrame:
    """Count events per type before cleaning. Null types form their own group."""
    return bronze.groupBy("type").count()


def category_counts(silver: DataFrame) -> DataFrame:
    """Count cleaned events per category."""
    return silver.groupBy("event_category").count()


def org_share(silver: DataFrame) -> DataFrame:
    """Return one row with the organization and total event counts and their ratio (null for empty input)."""
    counts = silver.agg(
        F.count_if("is_org_event").alias("org_events"),
        F.count("*").alias("total_events"),
    )
    return counts.withColumn("org_share", F.try_divide("org_events", "total_events"))


def count_dropped_rows(bronze: DataFrame) -> DataFrame:
    """Count the rows dropped by cleaning and the nulls in each required column, per archive hour."""
    return bronze.groupBy(*HOUR_COLUMNS).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(F.isnull("type")).alias("null_type"),
        F.count_if(F.isnull("actor_login")).alias("null_actor"),
        F.count_if(F.isnull("repo_name")).alias("null_repo"),
        F.count_if(~is_complete()).alias("dropped_rows"),
        F.count_if(is_complete()).alias("silver_rows"),
    )


def reconcile_categories(gold: GoldStore, silver: DataFrame) -> DataFrame:
    """Compare event counts per category between stored gold and silver. Log a warning on mismatches."""
    gold_counts = gold.read("event_distribution").select(
        "event_category", F.col("count").alias("gold_count")
    )
    silver_counts = category_counts(silver).withColumnRenamed("count", "silver_count")
    by_category = union_by_name([gold_counts, silver_counts]).groupBy("event_category")
    totals = by_category.agg(
        *[
            zero_if_null(F.sum(name)).alias(name)
            for name in ("gold_count", "silver_count")
        ]
    )
    share = F.try_divide(
        "silver_count", F.sum("silver_count").over(Window.partitionBy())
    )
    mismatch = F.when(
        F.col("gold_count") != F.col("silver_count"), F.col("event_category")
    )
    report, metrics = materialize_with_metrics(
        totals.withColumn("share", share), differing=F.collect_list(mismatch)
    )
    if metrics["differing"]:
        log.warning(
            "gold and silver disagree on the categories %s",
            ", ".join(sorted(metrics["differing"])),
        )
    return report
