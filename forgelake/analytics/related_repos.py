"""Exact top-k related repositories by stargazer overlap.

Candidate pairs come from a self-join of stars on the account. A regular account produces a bounded number of pairs.
A *heavy account*, which starred very many repositories, would produce a quadratic number, so it is excluded from
that join. Instead, repositories with the same set of heavy accounts form a *group* (the `shelf` column), and
overlaps are counted between groups. Counting only heavy accounts, the most similar repositories in a group are
those with the fewest stargazers, so only those few can reach the top k without a regular account in common.

Groups are not joined pairwise either. They are numbered and split into blocks. Each heavy account contributes one
row per pair of blocks (a tile), and each tile's counts are accumulated in a matrix. Only the entries that could
reach the top k are emitted.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null
from forgelake.functions.events import STAR, has_type
from forgelake.operators.frames import suffix_columns
from forgelake.operators.joins import lookup_join, with_group_size
from forgelake.operators.ranking import top_per_group, with_position
from forgelake.sources.file_tasks import map_records
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

MIN_SHARED_STARGAZERS = 2
MAX_RELATED_REPOS = 5
HEAVY_ACCOUNT_THRESHOLD = 256
REPO_GROUPS_PER_BLOCK = 1024

_GROUP_PAIR_KEYS = ["shelf_a", "shelf_b"]
_TILE_KEYS = ["block_a", "block_b"]
_PAIR_KEYS = ["repo_a", "size_a", "repo_b", "size_b"]


def find_related_repos(
    silver: DataFrame,
    top_k: int = MAX_RELATED_REPOS,
    heavy_threshold: int = HEAVY_ACCOUNT_THRESHOLD,
) -> DataFrame:
    """Return each repository's `top_k` matches by Jaccard similarity, requiring at least two shared stargazers.

    `heavy_threshold` affects only the execution strategy, not the result.
    """
    with scratch_folder(silver.sparkSession) as scratch:
        stars, metrics = materialize_with_metrics(
            _get_eligible_stars(silver), scratch, widest=zero_if_null(F.max("reach"))
        )
        is_heavy_account = F.col("reach") > heavy_threshold
        pairs = _count_shared_accounts(stars.filter(~is_heavy_account))
        if metrics["widest"] > heavy_threshold:
            pairs = _add_heavy_account_overlaps(
                materialize(pairs, scratch),
                stars.filter(is_heavy_account),
                top_k,
                scratch,
            )
        related = pairs.filter(F.col("shared") >= MIN_SHARED_STARGAZERS)
        ranked = top_per_group(
            related, ["repo_a"], _similarity_sort_order(), top_k
        ).select(
            F.col("repo_a").alias("repo_name"),
            "position",
            F.col("repo_b").alias("related_repo"),
            F.col("shared").alias("shared_stargazers"),
            _jaccard_similarity().alias("similarity"),
        )
        return materialize(ranked)


def _jaccard_similarity() -> Column:
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))


def _similarity_sort_order() -> list[Column]:
    return [_jaccard_similarity().desc(), F.asc("repo_b")]


def _get_eligible_stars(silver: DataFrame) -> DataFrame:
    """Return the stars that can add to an overlap, with star counts per repository (`size`) and account (`reach`)."""
    stars = (
        silver.filter(has_type(STAR))
        .select(F.col("repo_name").alias("repo"), "actor_login")
        .distinct()
    )
    stars_with_size = with_group_size(
        stars, "repo", "size", at_least=MIN_SHARED_STARGAZERS
    )
    return with_group_size(stars_with_size, "actor_login", "reach", at_least=2)


def _count_shared_accounts(stars: DataFrame) -> DataFrame:
    """Count shared regular accounts once per repository pair, then emit each pair in both directions."""
    sides = [suffix_columns(stars.drop("reach"), side, "actor_login") for side in "ab"]
    pairs = sides[0].join(sides[1], "actor_login").filter("repo_a < repo_b")
    swapped_cols = [
        F.col(source).alias(name)
        for source, name in zip(_PAIR_KEYS[2:] + _PAIR_KEYS[:2], _PAIR_KEYS)
    ]
    pair_counts = pairs.groupBy(_PAIR_KEYS).agg(F.count("*").alias("shared"))
    return pair_counts.select(
        F.inline(F.array(F.struct(*_PAIR_KEYS), F.struct(*swapped_cols))), "shared"
    )


def _add_heavy_account_overlaps(
    pairs: DataFrame, heavy_stars: DataFrame, top_k: int, scratch: Folder
) -> DataFrame:
    """Add heavy accounts to the counts in `pairs`, and add top-k candidates that share only heavy accounts."""
    # Two independent 64-bit digests identify a set of heavy accounts without collecting it into one row.
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "actor_login")) for seed in (1, 2)]
    repo_digests = materialize(
        heavy_stars.groupBy("repo", "size").agg(
            F.concat_ws(":", *digests).alias("digest")
        ),
        scratch,
    )
    smallest_repos = repo_digests.groupBy("digest").agg(
        F.min(F.struct("size", "repo")).alias("best")
    )
    group_ids = with_position(smallest_repos, ["best"], scratch).select(
        "digest", (F.col("position") - 1).alias("shelf")
    )
    repo_groups = materialize(
        lookup_join(repo_digests, group_ids, "digest").drop("digest"), scratch
    )
    pairs_with_groups = pairs
    for side in "ab":
        pairs_with_groups = pairs_with_groups.join(
            suffix_columns(repo_groups, side), [f"repo_{side}", f"size_{side}"]
        )
    pairs_with_groups = materialize(pairs_with_groups, scratch)
    group_accounts = materialize(
        heavy_stars.join(repo_groups, "repo").select("shelf", "actor_login").distinct(),
        scratch,
    )
    overlaps = materialize(
        _compute_group_overlaps(
            group_accounts, pairs_with_groups.select(_GROUP_PAIR_KEYS), top_k + 1
        ),
        scratch,
    )
    pair_totals = pairs_with_groups.withColumnRenamed("shared", "ordinary").join(
        overlaps, _GROUP_PAIR_KEYS
    )
    pair_totals = pair_totals.select(
        *_PAIR_KEYS, (F.col("ordinary") + F.col("shared")).alias("shared")
    )

    # Keep top_k + 1 rows at each step, because a repository can be among the top matches of its own group.
    top_group_repos = top_per_group(
        repo_groups, ["shelf"], ["size", "repo"], top_k + 1
    ).drop("position")
    group_candidates = (
        overlaps.filter(F.col("shared") >= MIN_SHARED_STARGAZERS)
        .join(suffix_columns(top_group_repos, "b"), "shelf_b")
        .transform(
            top_per_group, ["shelf_a", "shared"], ["size_b", "repo_b"], top_k + 1
        )
        .join(
            suffix_columns(repo_groups.select("shelf", "size").distinct(), "a"),
            "shelf_a",
        )
        .transform(
            top_per_group, ["shelf_a", "size_a"], _similarity_sort_order(), top_k + 1
        )
    )
    candidate_pairs = lookup_join(
        suffix_columns(repo_groups, "a"), group_candidates, "shelf_a", "size_a"
    ).filter("repo_a != repo_b")
    lower_bounds = pairs.unionByName(pair_totals).unionByName(
        candidate_pairs.select(pairs.columns)
    )
    return lower_bounds.groupBy(_PAIR_KEYS).agg(F.max("shared").alias("shared"))


def _compute_group_overlaps(
    group_accounts: DataFrame, requested_pairs: DataFrame, top_k: int
) -> DataFrame:
    """Count the `shared` heavy accounts for `requested_pairs` and for group pairs that could reach the `top_k`.

    Groups are numbered in order of their smallest repository. A candidate group is therefore outranked by every
    earlier group with at least the same overlap, and is pruned once there are `top_k` such groups.
    """
    block_size = REPO_GROUPS_PER_BLOCK

    def build_candidate_mask(counts: np.ndarray) -> np.ndarray:
        cutoff = counts
        for _ in range(top_k):
            # After pass n, each cutoff is the nth highest of the preceding counts in its row.
            cutoff = np.pad(
                np.maximum.accumulate(np.minimum(counts, cutoff), axis=1),
                ((0, 0), (1, 0)),
            )[:, :-1]
        return (counts > cutoff) & (counts >= MIN_SHARED_STARGAZERS)

    def count_tile_overlaps(rows: Iterator[dict]) -> Iterator[dict]:
        for (block_a, block_b), tile_rows in groupby(rows, itemgetter(*_TILE_KEYS)):
            counts, requested, support = (
                np.zeros((block_size, block_size), np.int32),
                np.zeros((block_size, block_size), bool),
                np.zeros((2, block_size)),
            )
            for row in tile_rows:
                left = row["members_a"]
                right = row["members_b"]
                is_requested = bool(row["is_asked"])
                (requested if is_requested else counts)[np.ix_(left, right)] += True
                support[0, left] += MIN_SHARED_STARGAZERS if is_requested else 1
                support[1, right] += MIN_SHARED_STARGAZERS if is_requested else 1
            left, right = (
                np.flatnonzero(side >= MIN_SHARED_STARGAZERS) for side in support
            )
            counts = counts[np.ix_(left, right)]
            requested = requested[np.ix_(left, right)]
            left = (block_a * block_size + left).tolist()
            right = (block_b * block_size + right).tolist()
            directions = [
                (left, right, counts, requested),
                (right, left, counts.T, requested.T),
            ]
            for groups_a, groups_b, shared, requested_mask in directions[
                : 1 + (block_a != block_b)
            ]:
                for a, b in zip(
                    *np.nonzero(requested_mask | build_candidate_mask(shared))
                ):
                    yield {
                        "shelf_a": groups_a[a],
                        "shelf_b": groups_b[b],
                        "shared": shared.item(a, b),
                    }

    tiles = (
        _build_tile_rows(group_accounts, requested_pairs)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(_TILE_KEYS)
    )
    return map_records(
        tiles, count_tile_overlaps, "shelf_a bigint, shelf_b bigint, shared bigint"
    )


def _build_tile_rows(
    group_accounts: DataFrame, requested_pairs: DataFrame
) -> DataFrame:
    """Build the rows per unordered block pair: each heavy account's groups on both sides, plus the requested pairs."""

    def block_id(group_col: str) -> Column:
        return F.expr(f"{group_col} div {REPO_GROUPS_PER_BLOCK}").alias(
            group_col.replace("shelf", "block")
        )

    def collect_offsets(group_col: str) -> Column:
        return F.collect_set(
            (F.col(group_col) % REPO_GROUPS_PER_BLOCK).cast("short")
        ).alias(group_col.replace("shelf", "members"))

    account_blocks = group_accounts.groupBy("actor_login", block_id("shelf")).agg(
        collect_offsets("shelf")
    )
    block_pairs = suffix_columns(account_blocks, "a", "actor_login").join(
        suffix_columns(account_blocks, "b", "actor_login"), "actor_login"
    )
    requested_rows = requested_pairs.groupBy(
        "shelf_a", *map(block_id, _GROUP_PAIR_KEYS)
    ).agg(*map(collect_offsets, _GROUP_PAIR_KEYS))
    rows = block_pairs.unionByName(
        requested_rows.withColumn("is_asked", F.lit(True)), allowMissingColumns=True
    )
    return rows.filter("block_a <= block_b").select(
        *_TILE_KEYS, "members_a", "members_b", "is_asked"
    )
