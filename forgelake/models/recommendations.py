"""Recommend unseen repositories to each account based on the activity of similar accounts.

An account's peers are the members of its community, and candidates are ranked by how many peers are active in
them. Each community has one ranking, which avoids pairwise comparisons of accounts or repositories. If that
ranking yields too few candidates, the global popularity ranking is used as a fallback.

A regular account's recommendations are computed in a single row from the top entries of both rankings. A heavy
user may need entries much further down the rankings, so its candidates are separate rows distributed across tasks.

Within the job, a repository is identified by its popularity rank, stored in the `repo` column.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.times import is_within_lookback
from forgelake.graph.communities import detect_communities
from forgelake.operators.frames import explode_range
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import top_per_group, with_position
from forgelake.plans.gold import ranking_order
from forgelake.session import create_small_df
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

NUM_RECOMMENDATIONS = 10

# The resolution is scaled to keep communities as fine-grained as in a graph with this many edges. With standard
# modularity, communities would grow with the graph until they were too broad for personalization.
PEER_SCALE_LINKS = 1000

# An account active in more repositories than this is a heavy user. This affects the execution path, not the results.
HEAVY_USER_REPO_THRESHOLD = 200

_PAIR_KEYS = ["actor_login", "repo"]


def recommend_repos(
    silver: DataFrame,
    today: date,
    folder: Folder,
    count: int = NUM_RECOMMENDATIONS,
    peer_scale: int = PEER_SCALE_LINKS,
    roamer_repos: int = HEAVY_USER_REPO_THRESHOLD,
) -> DataFrame:
    """Generate recommendations from data before the week ending `today`, and evaluate them on that holdout week.

    The recommendations are saved in `folder`, along with their hit count and that of a popularity baseline.
    """
    is_last_week = is_within_lookback(today, 6)
    with scratch_folder(silver.sparkSession) as scratch:
        train_df = silver.filter(~is_last_week)
        history = materialize(
            train_df.select("actor_login", "repo_name").distinct(), scratch
        )
        repos_per_actor = history.groupBy("actor_login").agg(
            F.count("*").alias("repos")
        )
        heavy_users = materialize(
            repos_per_actor.filter(F.col("repos") > roamer_repos), scratch
        )
        popularity = history.groupBy("repo_name").agg(F.count("*").alias("actors"))
        catalogue = with_position(
            popularity, ranking_order("repo_name", "actors"), scratch
        )
        catalogue = materialize(
            catalogue.withColumnRenamed("position", "repo"), scratch
        )
        interactions = materialize(
            lookup_join(history, catalogue, "repo_name").select(_PAIR_KEYS), scratch
        )

        resolution = max(interactions.count() / peer_scale, 1.0)
        memberships = detect_communities(
            history, resolution, refinements=0, stored_pairs=True
        ).filter(F.col("kind") == "actor")
        memberships = memberships.select(
            F.col("name").alias("actor_login"), "community"
        )
        regular_users = lookup_join(
            interactions, heavy_users, "actor_login", how="anti"
        ).groupBy("actor_login")
        regular_users = regular_users.agg(F.collect_list("repo").alias("known")).join(
            memberships, "actor_login", "left"
        )
        regular_users = materialize(regular_users, scratch)
        heavy_user_interactions = materialize(
            lookup_join(interactions, heavy_users, "actor_login", how="semi"), scratch
        )
        heavy_user_memberships = materialize(
            memberships.join(heavy_users, "actor_login"), scratch
        )
        peer_counts = regular_users.filter(F.isnotnull("community")).select(
            "community", F.explode("known").alias("repo")
        )
        peer_counts = peer_counts.unionByName(
            lookup_join(
                heavy_user_interactions, heavy_user_memberships, "actor_login"
            ).select(peer_counts.columns)
        )
        peer_counts = materialize(
            peer_counts.groupBy("community", "repo").count(), scratch
        )

        community_recs = _community_candidates(
            heavy_user_memberships, peer_counts, heavy_user_interactions, count, scratch
        )
        community_recs = materialize(_top_candidates(community_recs, count), scratch)
        users_with_full_list = community_recs.filter(F.col("position") == count)
        fallback_recs = _popularity_candidates(
            heavy_users.join(users_with_full_list, "actor_login", "left_anti"),
            heavy_user_interactions,
            count,
        )
        candidates = (
            community_recs.drop("position")
            .unionByName(fallback_recs)
            .groupBy(_PAIR_KEYS)
            .agg(F.max("score").alias("score"))
        )
        recs = lookup_join(_top_candidates(candidates, count), catalogue, "repo").drop(
            "repo", "actors"
        )
        recs = recs.unionByName(
            _recommend_for_regular_accounts(
                regular_users, peer_counts, catalogue, roamer_repos + count, count
            )
        )
        saved_recs = (folder / "recommendations").write_table(
            recs.select("actor_login", "position", "repo_name", "score")
        )

        holdout = materialize(
            silver.filter(is_last_week).select("actor_login", "repo_name").distinct(),
            scratch,
        )
        hits = _count_hits(holdout, saved_recs)
        holdout = materialize(
            lookup_join(holdout, catalogue, "repo_name").select(_PAIR_KEYS), scratch
        )
        baseline_hits = _count_regular_baseline_hits(
            holdout.filter(F.col("repo") <= roamer_repos + count), regular_users, count
        )
        baseline_hits += _count_baseline_hits(
            lookup_join(holdout, heavy_users, "actor_login", how="semi"),
            heavy_user_interactions,
            count,
        )
    log.info(
        "recommendations hit for %d accounts, the most-popular baseline for %d",
        hits,
        baseline_hits,
    )
    report = create_small_df(
        folder.spark, [(hits, baseline_hits)], "hits bigint, baseline_hits bigint"
    )
    (folder / "quality").write_table(report)
    return saved_recs


def _top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        candidates, ["actor_login"], ranking_order("repo", "score"), count
    )


def _recommend_for_regular_accounts(
    accounts: DataFrame,
    peer_counts: DataFrame,
    catalogue: DataFrame,
    max_rank: int,
    count: int,
) -> DataFrame:
    """Build recommendations for `accounts` whose history is short enough to need only the top `max_rank` entries."""

    def collect_ranking(rank_col: str, score: Column) -> Column:
        entry = F.struct(
            F.col(rank_col).cast("int").alias("place"),
            "repo",
            "repo_name",
            score.alias("score"),
        )
        return F.sort_array(F.collect_list(entry))

    def filter_unseen(ranking_col: str, seen: Column) -> Column:
        top_entries = F.slice(
            F.coalesce(ranking_col, F.array()), 1, F.size("known") + count
        )
        return F.filter(
            top_entries, lambda entry: ~F.array_contains(seen, entry["repo"])
        )

    top_repos = lookup_join(
        top_per_group(
            peer_counts, ["community"], ranking_order("repo", "count"), max_rank
        ),
        catalogue,
        "repo",
    )
    community_rankings = top_repos.groupBy("community").agg(
        collect_ranking("position", F.col("count")).alias("chart")
    )
    global_ranking = catalogue.filter(F.col("repo") <= max_rank).agg(
        collect_ranking("repo", -F.col("repo"))
    )
    account_rankings = lookup_join(
        accounts, community_rankings, "community", how="left"
    ).withColumn("popular", global_ranking.scalar())
    account_rankings = account_rankings.withColumn(
        "favourites", filter_unseen("chart", F.col("known"))
    )
    candidates = F.concat(
        "favourites", filter_unseen("popular", F.concat("known", "favourites.repo"))
    )
    recs = account_rankings.select(
        "actor_login",
        F.posexplode(F.slice(candidates, 1, count)).alias("index", "offer"),
    )
    return recs.selectExpr(
        "actor_login",
        "index + 1 AS position",
        "offer.repo_name",
        "double(offer.score) AS score",
    )


def _community_candidates(
    memberships: DataFrame,
    peer_counts: DataFrame,
    interactions: DataFrame,
    count: int,
    scratch: Folder,
) -> DataFrame:
    """Return at least the top `count` unseen repositories, where available, from each account's community ranking.

    The score is the number of peers active in the repository. An account that has seen n repositories needs
    only the top n + `count` entries, so the rest of the ranking is skipped.
    """
    peer_counts = lookup_join(
        peer_counts, memberships.select("community").distinct(), "community", how="semi"
    )
    rankings = with_position(
        peer_counts, ["community", F.desc("count"), "repo"], scratch
    )
    ranking_bounds = rankings.groupBy("community").agg(
        F.min("position").alias("top"), F.count("*").alias("entries")
    )
    account_bounds = lookup_join(memberships, ranking_bounds, "community").withColumn(
        "depth", F.least(F.col("repos") + count, "entries")
    )
    positions = explode_range(account_bounds, "depth", "place").selectExpr(
        "actor_login", "top + place - 1 AS position"
    )
    candidates = lookup_join(positions, rankings, "position").select(
        *_PAIR_KEYS, F.col("count").cast("double").alias("score")
    )
    return candidates.join(interactions, _PAIR_KEYS, "left_anti")


def _popularity_candidates(
    accounts: DataFrame, interactions: DataFrame, count: int
) -> DataFrame:
    """Return at least the `count` most popular unseen repositories per account, scored below community candidates.

    Ranks beyond the end of the catalogue sort last and are dropped by the later join that adds repository names.
    """
    candidates = explode_range(
        accounts.withColumn("depth", F.col("repos") + count), "depth", "repo"
    )
    return candidates.select(
        *_PAIR_KEYS, (-F.col("repo")).cast("double").alias("score")
    ).join(interactions, _PAIR_KEYS, "left_anti")


def _count_hits(holdout: DataFrame, recs: DataFrame) -> int:
    """Count the accounts that visited at least one of their recommended repositories."""
    recs_by_account = recs.groupBy("actor_login").agg(
        F.collect_list("repo_name").alias("offered")
    )
    hits = lookup_join(holdout, recs_by_account, "actor_login").filter(
        F.array_contains("offered", F.col("repo_name"))
    )
    return hits.select("actor_login").distinct().count()


def _count_regular_baseline_hits(
    holdout: DataFrame, accounts: DataFrame, count: int
) -> int:
    """Like `_count_baseline_hits`, but for `accounts` whose seen repositories are in the array column `known`."""
    new_visits = lookup_join(holdout, accounts, "actor_login").filter(
        ~F.array_contains("known", F.col("repo"))
    )
    num_seen_above = F.size(F.filter("known", lambda repo: repo < F.col("repo")))
    return (
        new_visits.filter(F.col("repo") - num_seen_above <= count)
        .select("actor_login")
        .distinct()
        .count()
    )


def _count_baseline_hits(
    holdout: DataFrame, interactions: DataFrame, count: int
) -> int:
    """Count the accounts that visited one of their `count` most popular unseen repositories."""
    top_new_visits = (
        holdout.join(interactions, _PAIR_KEYS, "left_anti")
        .groupBy("actor_login")
        .agg(F.min("repo").alias("find"))
    )
    num_seen_above = F.count_if(F.col("repo") < F.col("find")).alias("passed_over")
    ranks = (
        lookup_join(interactions, top_new_visits, "actor_login")
        .groupBy("actor_login", "find")
        .agg(num_seen_above)
    )
    return ranks.filter(F.col("find") - F.col("passed_over") <= count).count()
