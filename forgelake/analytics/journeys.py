"""Event sequence reports: the star-to-contribution funnel, event type transitions and pushes before pull requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.analytics.repos import get_first_stars
from forgelake.functions.events import FORK, PULL_REQUEST, PUSH, STAR, has_type
from forgelake.functions.times import seconds_between
from forgelake.operators.joins import lookup_join
from forgelake.operators.sequences import asof_join, with_previous
from forgelake.plans.silver import drop_null_timestamps

_REPO_ACTOR_KEYS = ["repo_name", "actor_login"]


def build_star_fork_funnel(silver: DataFrame) -> DataFrame:
    """Count the accounts at each step of a repository's ordered funnel: star, fork, then pull request activity."""
    steps = drop_null_timestamps(silver).filter(has_type(STAR, FORK, PULL_REQUEST))
    # Aggregate stars and pull requests to one row each per account and repository, but keep every fork timestamp.
    steps = steps.groupBy(
        *_REPO_ACTOR_KEYS,
        "type",
        F.when(has_type(FORK), F.col("created_at")).alias("forked_at"),
    )
    steps = steps.agg(F.max("created_at").alias("last_at"))
    return (
        lookup_join(steps, get_first_stars(silver), *_REPO_ACTOR_KEYS)
        .groupBy(_REPO_ACTOR_KEYS)
        .agg(
            F.min(
                F.when(F.col("forked_at") >= F.col("starred_at"), F.col("forked_at"))
            ).alias("forked_at"),
            F.max(F.when(has_type(PULL_REQUEST), F.col("last_at"))).alias(
                "requested_at"
            ),
        )
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("starred"),
            F.count("forked_at").alias("forked"),
            F.count_if(F.col("requested_at") >= F.col("forked_at")).alias(
                "contributed"
            ),
        )
        .withColumn("conversion", F.col("contributed") / F.col("starred"))
    )


def type_transitions(silver: DataFrame) -> DataFrame:
    """Compute the count, probability and mean gap of event type transitions within the same account and repository."""
    stats = (
        with_previous(
            drop_null_timestamps(silver),
            ["actor_login", "repo_name"],
            ["created_at", "type"],
        )
        .filter(F.isnotnull("previous"))
        .groupBy(
            F.col("previous.type").alias("from_type"), F.col("type").alias("to_type")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(seconds_between("previous.created_at", "created_at")).alias(
                "mean_seconds"
            ),
        )
    )
    probability = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return stats.select(
        "from_type",
        "to_type",
        "transitions",
        probability.alias("probability"),
        "mean_seconds",
    )


def push_before_pull_request(silver: DataFrame) -> DataFrame:
    """As-of join each pull request event to its repository's latest push at or before the event, if any."""

    def select_events(event_type: str) -> DataFrame:
        return (
            drop_null_timestamps(silver)
            .filter(has_type(event_type))
            .select(*_REPO_ACTOR_KEYS, "created_at")
        )

    return asof_join(
        select_events(PULL_REQUEST), select_events(PUSH), "repo_name", "created_at"
    ).select(
        *_REPO_ACTOR_KEYS,
        "created_at",
        F.col("match.created_at").alias("pushed_at"),
        F.col("match.actor_login").alias("pushed_by"),
        seconds_between("match.created_at", "created_at").alias("seconds_since_push"),
    )
