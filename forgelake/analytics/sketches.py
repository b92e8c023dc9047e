"""Approximate aggregations using fixed-size, mergeable sketches to avoid the shuffle an exact result needs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.analytics.activity import DIMENSIONS
from forgelake.functions.columns import sum_columns
from forgelake.functions.times import (
    archive_hour_number,
    calendar_day,
    hour_start,
    seconds_between,
    week_start,
)
from forgelake.hours import ArchiveHour
from forgelake.operators.frames import melt_names
from forgelake.operators.sequences import with_previous
from forgelake.plans.bronze import filter_hours, rows_per_hour
from forgelake.plans.silver import drop_null_timestamps
from forgelake.schemas import HOUR_COLUMNS
from forgelake.storage.lake import Lake
from forgelake.storage.tables import DailyTable

HOURLY_SKETCH_SCHEMA = (
    "date string, hour int, total_events bigint, actors binary, repos binary"
)

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# Tracking 10,000 items bounds the count error at 0.03% of the rows, so a 0.15% threshold reports every item
# with at least 0.2% and none below 0.1%. At most 1,000 items can reach even the lower share.
MAX_TRACKED_ITEMS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
MAX_HEAVY_HITTERS = 1_000

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
GAP_PERCENTILES = (50, 90, 99)


def store_hourly_sketches(
    lake: Lake, silver: DataFrame, hours: Collection[ArchiveHour] | None = None
) -> DataFrame:
    """Overwrite the sketches for `hours` (default: all hours in `silver`) and return the full sketch table."""
    table = DailyTable(lake.marts / "hourly_sketches", HOURLY_SKETCH_SCHEMA)
    # Hash the names first because the sketch ignores empty strings.
    sketches = filter_hours(silver, hours).groupBy(*HOUR_COLUMNS)
    sketches = sketches.agg(
        F.count("*").alias("total_events"),
        F.hll_sketch_agg(F.xxhash64("actor_login"), SKETCH_BITS).alias("actors"),
        F.hll_sketch_agg(F.xxhash64("repo_name"), SKETCH_BITS).alias("repos"),
    )
    table.replace_hours(
        sketches, list(rows_per_hour(silver)) if hours is None else hours
    )
    return table.read()


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct accounts and repositories per hour, day, week and overall."""
    period_starts = {
        "hour": hour_start(archive_hour_number()),
        "day": calendar_day("date").cast("timestamp_ntz"),
        "week": week_start("date").cast("timestamp_ntz"),
        "all": F.lit(None).cast("timestamp_ntz"),
    }
    periods = melt_names(
        sketches, "level", period_starts, "total_events", "actors", "repos"
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("actors", "repos")
    ]
    return periods.groupBy("level", F.col("name").alias("period_start")).agg(
        *sum_columns("total_events"), *estimates
    )


def find_heavy_hitters(silver: DataFrame) -> DataFrame:
    """Find the most frequent accounts, repositories and organizations in a single pass with bounded memory."""
    top_k_aggs = [
        F.call_function(
            "approx_top_k",
            F.col(source),
            F.lit(MAX_HEAVY_HITTERS),
            F.lit(MAX_TRACKED_ITEMS),
        ).alias(source)
        for source in DIMENSIONS.values()
    ]
    summary = silver.agg(F.count("*").alias("total_events"), *top_k_aggs)
    return (
        melt_names(summary, "dimension", DIMENSIONS, "total_events")
        .select(
            "dimension", F.inline("name").alias("name", "approx_events"), "total_events"
        )
        .filter(
            F.isnotnull("name")
            & (F.col("approx_events") >= HEAVY_HITTER_MIN_SHARE * F.col("total_events"))
        )
    )


def gap_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate percentiles of the time between an account's consecutive events, per event type."""
    keys = ["actor_login", "type"]
    events_with_previous = with_previous(
        drop_null_timestamps(silver), keys, ["created_at"]
    )
    gaps = events_with_previous.select(
        "type", seconds_between("previous.created_at", "created_at").alias("seconds")
    ).dropna()
    probabilities = [percentile / 100 for percentile in GAP_PERCENTILES]
    summary = gaps.groupBy("type").agg(
        F.count("*").alias("gaps"),
        F.percentile_approx("seconds", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    percentile_cols = [
        F.col("quantiles")[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(GAP_PERCENTILES)
    ]
    return summary.select("type", "gaps", *percentile_cols)
