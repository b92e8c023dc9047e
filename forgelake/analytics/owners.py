"""Activity summaries for the accounts and organizations that own repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import leader, sum_columns
from forgelake.functions.events import CATEGORIES, category_counts, type_counts
from forgelake.operators.frames import melt_names
from forgelake.operators.ranking import with_rank
from forgelake.storage.scratch import materialize

_ENTITY_COLUMNS = {"actor": "actor_login", "repo": "repo_name"}


def build_owner_leaderboard(silver: DataFrame) -> DataFrame:
    """Rank owners by event count, with their star, repository and account counts and most active repository."""
    is_repo = F.col("kind") == "repo"
    entity_stats = (
        melt_names(silver, "kind", _ENTITY_COLUMNS, "repo_owner", "type")
        .groupBy("repo_owner", "kind", "name")
        .agg(F.count("*").alias("events"), *type_counts("star_count"))
    )
    owners = entity_stats.groupBy("repo_owner").agg(
        F.sum(F.when(is_repo, F.col("events"))).alias("total_events"),
        F.sum(F.when(is_repo, F.col("star_count"))).alias("star_count"),
        F.count_if(is_repo).alias("unique_repos"),
        F.count_if(~is_repo).alias("unique_actors"),
        leader(F.when(is_repo, F.col("name")), "events").alias("top_repo"),
    )
    return with_rank(materialize(owners), "total_events", "owner_rank")


def summarize_org_activity(silver: DataFrame) -> DataFrame:
    """Count each organization's events by category, distinct repositories and distinct accounts.

    `exclusive_actors` counts the accounts that are active in no other organization.
    """
    category_columns = [f"{category}_events" for category in CATEGORIES]
    entities = melt_names(
        silver.filter("is_org_event"), "kind", _ENTITY_COLUMNS, "org", "event_category"
    )
    entities = materialize(
        entities.groupBy("org", "kind", "name").agg(*category_counts())
    )
    actors = entities.filter(F.col("kind") == "actor")
    org_totals = entities.filter(F.col("kind") == "repo").groupBy("org")
    org_totals = org_totals.agg(
        *sum_columns(*category_columns), F.count("*").alias("unique_repos")
    )
    actor_counts = actors.groupBy("org").agg(F.count("*").alias("unique_actors"))
    exclusive_counts = (
        actors.groupBy("name")
        .agg(F.count("*").alias("orgs"), F.min("org").alias("org"))
        .filter("orgs = 1")
        .groupBy("org")
        .agg(F.count("*").alias("exclusive_actors"))
    )
    return (
        org_totals.join(actor_counts, "org")
        .join(exclusive_counts, "org", "left")
        .fillna({"exclusive_actors": 0})
    )
