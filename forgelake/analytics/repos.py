"""Repository metrics: trends, rank changes, star history, contributor retention and bus factor."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.events import (
    PULL_REQUEST,
    PUSH,
    STAR,
    has_type,
    is_declared_bot,
)
from forgelake.functions.times import calendar_day, is_within_lookback, week_start
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import (
    size_histogram,
    top_per_group,
    top_positions,
    with_larger_totals,
)
from forgelake.plans.gold import RANKING_SIZE, ranking_order
from forgelake.plans.silver import drop_null_timestamps
from forgelake.storage.scratch import materialize, scratch_folder

_FLOW_STATES = ("new", "retained", "returning", "lost")


def get_first_stars(silver: DataFrame) -> DataFrame:
    """Return the time each account first starred each repository, as `starred_at`."""
    stars = drop_null_timestamps(silver).filter(has_type(STAR))
    return stars.groupBy("repo_name", "actor_login").agg(
        F.min("created_at").alias("starred_at")
    )


def trending_repos(silver: DataFrame, as_of_date: date) -> DataFrame:
    """Return the top 100 repositories by week-over-week growth in distinct stargazers, as of `as_of_date`."""
    stars = silver.filter(
        has_type(STAR)
        & is_within_lookback(as_of_date, 13)
        & (F.col("date") <= as_of_date.isoformat())
    )
    weekly_counts = (
        stars.select(
            "repo_name",
            "actor_login",
            is_within_lookback(as_of_date, 6).alias("is_recent"),
        )
        .distinct()
        .groupBy("repo_name")
        .agg(
            F.count_if("is_recent").alias("recent_stars"),
            F.count_if(~F.col("is_recent")).alias("prior_stars"),
        )
    )
    growing_repos = weekly_counts.withColumn(
        "growth", F.col("recent_stars") - F.col("prior_stars")
    ).filter("growth > 0")
    ranked = top_positions(
        growing_repos, ranking_order("repo_name", "growth"), RANKING_SIZE
    )
    return ranked.select(
        "repo_name", "position", "recent_stars", "prior_stars", "growth"
    )


def compute_rank_movement(silver: DataFrame, top_k: int = RANKING_SIZE) -> DataFrame:
    """Return each day's `top_k` repositories by event count, with their previous-day rank even if outside the top k.

    To avoid a full sort per day, the previous rank is computed as one plus the number of repositories with more
    events (from a histogram), plus the number of tied repositories whose name sorts earlier.
    """
    with scratch_folder(silver.sparkSession) as scratch:
        daily_counts = materialize(
            silver.groupBy("date", "repo_name").agg(F.count("*").alias("total_events")),
            scratch,
        )
        top_repos = materialize(
            top_per_group(daily_counts, ["date"], ranking_order("repo_name"), top_k),
            scratch,
        )
        previous_date = F.date_sub(calendar_day("date"), 1).cast("string")
        lookup_keys = top_repos.select(
            F.col("date").alias("ranked_on"), previous_date.alias("date"), "repo_name"
        )
        previous_counts = materialize(
            daily_counts.join(lookup_keys, ["date", "repo_name"]), scratch
        )
        tied_repos = lookup_join(
            daily_counts.withColumnRenamed("repo_name", "rival"),
            previous_counts,
            "date",
            "total_events",
        )
        tied_ahead = F.count_if(F.col("rival") < F.col("repo_name")).alias("tied_ahead")
        previous_ranks = (
            tied_repos.groupBy(previous_counts.columns)
            .agg(tied_ahead)
            .join(
                size_histogram(daily_counts, ["date"], "total_events"),
                ["date", "total_events"],
            )
            .select(
                F.col("ranked_on").alias("date"),
                "repo_name",
                (F.col("larger_members") + F.col("tied_ahead") + 1).alias(
                    "previous_position"
                ),
            )
        )
        rank_changes = top_repos.join(
            previous_ranks, ["date", "repo_name"], "left"
        ).withColumns(
            {
                "position": F.col("position").cast("long"),
                "movement": F.col("previous_position") - F.col("position"),
            }
        )
        return materialize(rank_changes)


def build_star_history(silver: DataFrame) -> DataFrame:
    """Return daily new and cumulative stargazer counts per repository, omitting days with no new stargazers."""
    stars_by_day = get_first_stars(silver).groupBy(
        "repo_name", calendar_day("starred_at").alias("day")
    )
    running_total = F.sum("new_stargazers").over(
        Window.partitionBy("repo_name").orderBy("day")
    )
    return stars_by_day.agg(F.count("*").alias("new_stargazers")).withColumn(
        "total_stargazers", running_total
    )


def compute_contributor_flow(silver: DataFrame, as_of_date: date) -> DataFrame:
    """Count new, retained, returning and lost contributors per repository and week, up to `as_of_date`.

    A contributor is an account with a push or pull request event, excluding declared bots. A contributor counts
    as lost in the first week without such an event.
    """
    contributor_keys = ["repo_name", "actor_login"]
    contributions = silver.filter(has_type(PUSH, PULL_REQUEST) & ~is_declared_bot())
    active_weeks = contributions.groupBy(contributor_keys).agg(
        F.collect_set(week_start("date")).alias("weeks")
    )
    active_and_next_weeks = F.array_union(
        "weeks", F.transform("weeks", lambda week: F.date_add(week, 7))
    )
    state = (
        F.when(~F.array_contains("weeks", F.col("week")), "lost")
        .when(F.col("week") == F.array_min("weeks"), "new")
        .when(F.array_contains("weeks", F.date_sub("week", 7)), "retained")
        .otherwise("returning")
    )
    state_counts = [
        F.count_if(F.col("state") == name).alias(f"{name}_contributors")
        for name in _FLOW_STATES
    ]
    weekly_states = active_weeks.withColumn(
        "week", F.explode(active_and_next_weeks)
    ).withColumn("state", state)
    return (
        weekly_states.filter(F.col("week") <= F.lit(as_of_date))
        .groupBy("repo_name", "week")
        .agg(*state_counts)
    )


def bus_factor(silver: DataFrame) -> DataFrame:
    """Compute the minimum number of accounts that made over half of each repository's pushes, excluding declared bots.

    Accounts with the same push count are interchangeable here, so the running total is computed over one row per
    push count instead of one per account.
    """
    pushes = silver.filter(has_type(PUSH) & ~is_declared_bot())
    push_histogram = (
        pushes.groupBy("repo_name", "actor_login")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(F.count("*").alias("members"), F.min("actor_login").alias("first_login"))
    )
    total_pushes = F.sum(F.col("each") * F.col("members")).over(
        Window.partitionBy("repo_name")
    )
    pushes_to_majority = F.floor(F.col("pushes") / 2) + 1 - F.col("larger_total")
    accounts_needed = F.least(
        "members", F.ceil(F.greatest(pushes_to_majority, F.lit(0)) / F.col("each"))
    )
    return (
        with_larger_totals(push_histogram, ["repo_name"], "each")
        .withColumn("pushes", total_pushes)
        .groupBy("repo_name", "pushes")
        .agg(
            F.sum("members").alias("pushers"),
            F.max_by("first_login", "each").alias("top_pusher"),
            (F.max("each") / F.col("pushes")).alias("top_share"),
            F.sum(accounts_needed).alias("bus_factor"),
        )
    )
