"""Aggregate activity reports: weekly heatmap, drill-down cube, concentration and bot share."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import leader, zero_if_null
from forgelake.functions.events import CATEGORIES, is_declared_bot
from forgelake.operators.frames import melt_names
from forgelake.operators.ranking import size_histogram
from forgelake.plans.gold import RANKING_SIZE
from forgelake.plans.silver import drop_null_timestamps
from forgelake.session import create_small_df

DIMENSIONS = {"actor": "actor_login", "repo": "repo_name", "org": "org"}

# Each (category, organization flag) combination is a cube cell; its index is its position in the bitmask.
_CATEGORY_ORG_COMBINATIONS = list(product(CATEGORIES, (False, True)))


def build_weekday_hour_heatmap(silver: DataFrame) -> DataFrame:
    """Count events, organization events and distinct accounts for all 168 hours of the week, including empty ones."""
    keys = ["day_of_week", "hour_of_day"]
    grid = create_small_df(
        silver.sparkSession,
        product(range(1, 8), range(24)),
        "day_of_week int, hour_of_day int",
    )
    hourly_counts = drop_null_timestamps(silver).groupBy(keys)
    hourly_counts = hourly_counts.agg(
        F.count("*").alias("total_events"),
        F.count_if("is_org_event").alias("org_events"),
        F.count_distinct("actor_login").alias("unique_actors"),
    )
    share = F.try_divide(
        "total_events", F.sum("total_events").over(Window.partitionBy())
    )
    return (
        grid.join(F.broadcast(hourly_counts), keys, "left")
        .fillna(0)
        .withColumn("share", share)
    )


def activity_cube(silver: DataFrame) -> DataFrame:
    """Count events and exact distinct accounts and repositories by date, category and org flag; null means all.

    A plain cube with two distinct counts would expand each event to 24 rows before the shuffle. Instead, each
    account and repository is aggregated to a bitmask of the cells it was active in, per date and overall, and
    counts towards every drill-down whose bitmask overlaps its own.
    """
    entities = melt_names(
        silver.withColumn("cell", _combination_bit()),
        "kind",
        {"actor": "actor_login", "repo": "repo_name"},
        "date",
        "cell",
    )
    daily_masks = entities.groupBy("kind", "name", "date").agg(
        F.bit_or("cell").alias("cells")
    )
    date_rollup = F.explode(F.array("date", F.lit(None)))
    mask_counts = (
        daily_masks.withColumn("date", date_rollup)
        .groupBy("kind", "name", "date")
        .agg(F.bit_or("cells").alias("cells"))
        .groupBy("date", "cells", "kind")
        .count()
    )
    event_counts = silver.groupBy(
        "date", _combination_bit().alias("cells"), F.lit("event").alias("kind")
    ).count()
    measures = {
        "total_events": "event",
        "unique_actors": "actor",
        "unique_repos": "repo",
    }
    return (
        mask_counts.unionByName(event_counts.withColumn("date", date_rollup))
        .select("*", F.inline(_drill_down_masks()))
        .filter(F.col("cells").bitwiseAND(F.col("covers")) != 0)
        .groupBy("date", "event_category", "is_org_event")
        .agg(
            *[
                F.sum(F.when(F.col("kind") == kind, F.col("count"))).alias(name)
                for name, kind in measures.items()
            ]
        )
    )


def compute_concentration(silver: DataFrame) -> DataFrame:
    """Measure how concentrated events are across accounts, repositories and organizations.

    The median, top-100 share and Gini coefficient are exact. All three are derived from a histogram of event
    counts, which avoids sorting members or comparing them pairwise.
    """
    entities = melt_names(silver, "dimension", DIMENSIONS).filter(F.isnotnull("name"))
    event_counts = entities.groupBy("dimension", "name").agg(F.count("*").alias("size"))
    histogram = size_histogram(event_counts, ["dimension"], "size")
    histogram = histogram.withColumn(
        "everyone", F.sum("members").over(Window.partitionBy("dimension"))
    )
    size, n_members, n_larger, n_total = map(
        F.col, ("size", "members", "larger_members", "everyone")
    )
    n_smaller = n_total - n_larger - n_members
    median_candidate = F.when(
        (2 * n_larger <= n_total) & (2 * n_smaller <= n_total), size
    )
    n_in_top = F.greatest(F.least(n_members, RANKING_SIZE - n_larger), F.lit(0))
    total_events = F.sum(size * n_members)
    return (
        histogram.groupBy("dimension", "everyone")
        .agg(
            total_events.alias("total_events"),
            F.avg(median_candidate).alias("median_events"),
            (F.sum(size * n_in_top) / total_events).alias("top_100_share"),
            (
                F.sum(size * n_members * (n_smaller - n_larger).cast("double"))
                / total_events
                / n_total
            ).alias("gini"),
        )
        .withColumnRenamed("everyone", "members")
    )


def bot_share(silver: DataFrame) -> DataFrame:
    """Compute declared bots' share of events and the most active non-bot account, per date and category."""
    keys = ["date", "event_category"]
    is_bot = is_declared_bot()
    bot_events = zero_if_null(F.sum(F.when(is_bot, F.col("count"))))
    events_per_actor = silver.groupBy(*keys, "actor_login").count()
    return events_per_actor.groupBy(keys).agg(
        F.sum("count").alias("total_events"),
        bot_events.alias("bot_events"),
        F.count_if(is_bot).alias("bot_accounts"),
        (bot_events / F.sum("count")).alias("bot_share"),
        leader(F.when(~is_bot, F.col("actor_login")), "count").alias("top_other_actor"),
    )


def _combination_bit() -> Column:
    category_index = (
        F.array_position(F.lit(list(CATEGORIES)), F.col("event_category")).cast("int")
        - 1
    )
    return F.call_function(
        "shiftleft", F.lit(1), 2 * category_index + F.col("is_org_event").cast("int")
    )


def _drill_down_masks() -> Column:
    """Build an array of (category, org flag) drill-downs, each with a `covers` bitmask of its cells; null means all."""

    def build_drill_down(category: str | None, is_org: bool | None) -> Column:
        coverage = [
            category in (None, cell[0]) and is_org in (None, cell[1])
            for cell in _CATEGORY_ORG_COMBINATIONS
        ]
        return F.struct(
            F.lit(category).cast("string").alias("event_category"),
            F.lit(is_org).cast("boolean").alias("is_org_event"),
            F.lit(
                sum(covered << bit_index for bit_index, covered in enumerate(coverage))
            ).alias("covers"),
        )

    return F.array(
        *[
            build_drill_down(*grouping)
            for grouping in product((*CATEGORIES, None), (False, True, None))
        ]
    )
