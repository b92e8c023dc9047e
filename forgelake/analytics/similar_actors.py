"""Find pairs of accounts that are active in nearly the same repositories.

This is a similarity join with prefix filtering (Xiao, Wang, Lin and Yu, 2008): two similar sets must share
one of their least frequent elements, so a popular repository does not generate a candidate for every pair of
its accounts. Unlike hashing, the filter has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.operators.frames import suffix_columns
from forgelake.operators.joins import lookup_join, tiled_join, with_group_size
from forgelake.operators.ranking import size_histogram
from forgelake.storage.scratch import materialize, scratch_folder

MIN_REPOS = 5
MIN_SIMILARITY = Fraction(1, 2)

_PAIR_KEYS = ["actor_a", "size_a", "actor_b", "size_b"]


def find_similar_actors(
    silver: DataFrame, min_repos: int = MIN_REPOS, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return pairs with Jaccard similarity >= `threshold`, among accounts with at least `min_repos` repositories."""
    with scratch_folder(silver.sparkSession) as scratch:
        visits = materialize(_get_shared_repo_visits(silver, min_repos), scratch)
        memberships = [
            suffix_columns(visits.select("actor", "repo_name"), side, "repo_name")
            for side in "ab"
        ]
        overlaps = (
            lookup_join(
                memberships[0], _find_candidate_pairs(visits, threshold), "actor_a"
            )
            .join(memberships[1], ["actor_b", "repo_name"], "left_semi")
            .groupBy(_PAIR_KEYS)
            .agg(F.count("*").alias("shared_repos"))
        )
        intersection_size = F.col("shared_repos")
        union_size = F.col("size_a") + F.col("size_b") - intersection_size
        pairs = overlaps.filter(
            _meets_threshold(intersection_size, threshold, union_size)
        ).select(
            F.least("actor_a", "actor_b").alias("actor_a"),
            F.greatest("actor_a", "actor_b").alias("actor_b"),
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
        return materialize(pairs)


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _get_shared_repo_visits(silver: DataFrame, min_repos: int) -> DataFrame:
    """Return distinct (account, repository) pairs for shared repositories, with `size` and `visitors` counts."""
    visits = silver.select(F.col("actor_login").alias("actor"), "repo_name").distinct()
    visits_with_size = with_group_size(visits, "actor", "size", at_least=min_repos)
    return with_group_size(visits_with_size, "repo_name", "visitors", at_least=2)


def _find_candidate_pairs(visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with the account that has fewer repositories on side `a`.

    At the least popular repository that two accounts share, `room` on either side is an upper bound on their
    overlap: it counts the account's repositories that are at least as popular. The bound comes from a
    histogram, which avoids sorting an account's repositories in a single task.
    """
    max_overlap = (F.col("larger_members") + F.col("members")).alias("room")
    overlap_bounds = size_histogram(visits, ["actor"], "visitors").select(
        "actor", "visitors", max_overlap
    )
    probe_prefix = lookup_join(visits, overlap_bounds, "actor", "visitors").filter(
        _meets_threshold(F.col("room"), threshold, F.col("size"))
    )
    min_overlap_ratio = threshold / (1 + threshold)
    index_prefix = probe_prefix.filter(
        _meets_threshold(F.col("room"), 2 * min_overlap_ratio, F.col("size"))
    )
    smaller = suffix_columns(index_prefix, "a", "repo_name", "visitors")
    larger = suffix_columns(probe_prefix, "b", "repo_name", "visitors")
    return (
        tiled_join(smaller, larger, ["repo_name"], "visitors")
        .filter("size_a < size_b OR (size_a = size_b AND actor_a < actor_b)")
        .filter(
            _meets_threshold(
                F.least("room_a", "room_b"),
                min_overlap_ratio,
                F.col("size_a") + F.col("size_b"),
            )
        )
        .select(_PAIR_KEYS)
        .distinct()
    )
