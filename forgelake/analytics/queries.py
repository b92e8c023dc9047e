"""Named report queries over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.analytics import (
    accounts,
    activity,
    development,
    journeys,
    owners,
    repos,
    sketches,
)
from forgelake.analytics import related_repos as stargazer_overlap
from forgelake.analytics.lockstep import find_lockstep_pairs
from forgelake.analytics.similar_actors import find_similar_actors
from forgelake.plans.silver import read_silver_history
from forgelake.sources.datasets import latest_date, read_dataset
from forgelake.storage.lake import Lake


def push_commits(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each repository's distinct commits to the `commits` mart and return them."""
    commits = development.extract_push_commits(
        read_dataset(spark, data_dir, "archive_lines")
    )
    return ((lake or Lake.fresh(spark)).marts / "commits").write_table(commits)


def repo_name_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each repository's name history to the `repo_names` mart and return it."""
    history = development.build_name_history(
        read_dataset(spark, data_dir, "archive_lines")
    )
    return ((lake or Lake.fresh(spark)).marts / "repo_names").write_table(history)


def top_repos_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active repositories, combining event counts across renames."""
    return development.get_top_repos_across_renames(
        read_dataset(spark, data_dir, "archive_lines")
    )


def pull_request_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's lead time and its open, first review and close timestamps."""
    return development.compute_pull_request_lead_time(
        read_dataset(spark, data_dir, "archive_lines")
    )


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new issue's time to first response from another person."""
    return development.compute_issue_first_response(
        read_dataset(spark, data_dir, "archive_lines")
    )


def open_work_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of open issues and pull requests per repository."""
    return development.compute_open_work_backlog(
        read_dataset(spark, data_dir, "archive_lines")
    )


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all repository owners, ranked by activity."""
    return owners.build_owner_leaderboard(read_silver_history(spark, data_dir))


def org_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, repository and account counts per organization."""
    return owners.summarize_org_activity(read_silver_history(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by day of week and hour."""
    return activity.build_weekday_hour_heatmap(read_silver_history(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity cube over date, category and organization flag."""
    return activity.activity_cube(read_silver_history(spark, data_dir))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event concentration metrics for accounts, repositories and organizations."""
    return activity.compute_concentration(read_silver_history(spark, data_dir))


def bot_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of events from declared bots."""
    return activity.bot_share(read_silver_history(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories with the highest stargazer growth in the latest week."""
    return repos.trending_repos(
        read_silver_history(spark, data_dir), latest_date(spark, data_dir)
    )


def repo_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top repositories and their rank changes."""
    return repos.compute_rank_movement(read_silver_history(spark, data_dir))


def repo_star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's daily stargazer time series."""
    return repos.build_star_history(read_silver_history(spark, data_dir))


def repo_contributor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly contributor acquisition, retention and churn per repository."""
    return repos.compute_contributor_flow(
        read_silver_history(spark, data_dir), latest_date(spark, data_dir)
    )


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's bus factor, based on pushes."""
    return repos.bus_factor(read_silver_history(spark, data_dir))


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top five related repositories by stargazer overlap."""
    return stargazer_overlap.find_related_repos(read_silver_history(spark, data_dir))


def lockstep_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs that star in lockstep, a sign of purchased stars."""
    return find_lockstep_pairs(read_silver_history(spark, data_dir))


def rolling_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active account counts."""
    return accounts.rolling_active_actors(read_silver_history(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each weekly cohort of new accounts."""
    return accounts.build_retention_cohorts(read_silver_history(spark, data_dir))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity sessions."""
    return accounts.sessions(read_silver_history(spark, data_dir))


def actor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's longest and current streaks of active days."""
    return accounts.compute_activity_streaks(
        read_silver_history(spark, data_dir), latest_date(spark, data_dir)
    )


def star_fork_pr_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's conversion funnel from star to fork to pull request."""
    return journeys.build_star_fork_funnel(read_silver_history(spark, data_dir))


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition statistics for consecutive event types."""
    return journeys.type_transitions(read_silver_history(spark, data_dir))


def push_before_pull_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest push at or before each pull request event."""
    return journeys.push_before_pull_request(read_silver_history(spark, data_dir))


def approx_unique_rollup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write hourly sketches and roll them up into approximate distinct account and repository counts per period."""
    hourly_sketches = sketches.store_hourly_sketches(
        lake or Lake.fresh(spark), read_silver_history(spark, data_dir)
    )
    return sketches.roll_up_distinct_counts(hourly_sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters by event volume."""
    return sketches.find_heavy_hitters(read_silver_history(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the time between an account's events, per event type."""
    return sketches.gap_quantiles(read_silver_history(spark, data_dir))


def approx_similar_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs that are active in nearly the same repositories."""
    return find_similar_actors(read_silver_history(spark, data_dir))
