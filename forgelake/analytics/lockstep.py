"""Detect account pairs that repeatedly star the same repositories at nearly the same time. The result is exact.

Stars are self-joined on repository and the same or adjacent time slots. A viral repository would still produce a
quadratic number of pairs, so stars in hot slots are deferred and compared only for candidate pairs: accounts that
match on a star that at least one did not defer, or that co-occur in two hot slots, which few accounts in a slot do.

An account with many stars in hot slots would generate too many slot combinations. It defers only its two hottest,
so any account in lockstep with it on three repositories must match at least one of its non-deferred stars.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.analytics.repos import get_first_stars
from forgelake.functions.times import epoch_seconds, time_slot
from forgelake.operators.frames import suffix_columns
from forgelake.operators.joins import lookup_join, tiled_join, with_group_size
from forgelake.operators.ranking import top_per_group
from forgelake.storage.scratch import materialize, scratch_folder

LOCKSTEP_WINDOW_SECONDS = 900
MIN_REPOS = 3
HOT_SLOT_THRESHOLD = 64
MAX_DEFERRED_STARS = 16

_PAIR_KEYS = ["actor_a", "actor_b"]


def find_lockstep_pairs(
    silver: DataFrame,
    window_seconds: int = LOCKSTEP_WINDOW_SECONDS,
    min_repos: int = MIN_REPOS,
    hot_threshold: int = HOT_SLOT_THRESHOLD,
) -> DataFrame:
    """Find account pairs whose first stars are at most `window_seconds` apart on at least `min_repos` repositories.

    A slot with more than `hot_threshold` stars is treated as hot. This affects performance only, not the result.
    """
    with scratch_folder(silver.sparkSession) as scratch:
        stars = materialize(
            _get_eligible_stars(silver, window_seconds, min_repos), scratch
        )
        accounts = materialize(
            _summarize_accounts(stars, min_repos, hot_threshold), scratch
        )
        is_deferred = F.array_contains("aside.repo_name", F.col("repo_name"))
        flagged = (
            lookup_join(stars, accounts.drop("stars"), "actor")
            .withColumn("is_aside", is_deferred)
            .drop("aside")
        )

        matches = _find_single_repo_matches(
            materialize(flagged, scratch), window_seconds
        ).withColumn("counted", F.lit(1))
        candidates = _find_two_repo_candidates(accounts, min_repos).withColumn(
            "counted", F.lit(0)
        )
        pairs = (
            matches.unionByName(candidates)
            .groupBy(_PAIR_KEYS)
            .agg(F.sum("counted").alias("counted"))
        )
        for side in "ab":
            pairs = lookup_join(pairs, suffix_columns(accounts, side), f"actor_{side}")

        def has_deferred_match(star: Column) -> Column:
            return F.exists(
                "aside_b",
                lambda other: (other.repo_name == star.repo_name)
                & _is_within_window(star.second, other.second, window_seconds),
            )

        pairs = pairs.withColumn(
            "repos_in_step",
            F.col("counted") + F.size(F.filter("aside_a", has_deferred_match)),
        )
        pairs = pairs.filter(F.col("repos_in_step") >= min_repos)
        return materialize(
            pairs.select(*_PAIR_KEYS, "repos_in_step", "stars_a", "stars_b")
        )


def _is_within_window(time_a: Column, time_b: Column, window_seconds: int) -> Column:
    return F.abs(time_a - time_b) <= window_seconds


def _get_eligible_stars(
    silver: DataFrame, window_seconds: int, min_repos: int
) -> DataFrame:
    """Return the first stars of accounts that starred at least `min_repos` repositories.

    Adds the star counts of the account (`stars`), the slot (`crowd`) and the repository's largest slot (`peak`).
    """
    stars = get_first_stars(silver).select(
        "repo_name",
        F.col("actor_login").alias("actor"),
        epoch_seconds("starred_at").alias("second"),
        time_slot("starred_at", window_seconds).alias("slot"),
    )
    eligible = with_group_size(stars, "actor", "stars", at_least=min_repos)
    slot_counts = eligible.groupBy("repo_name", "slot").agg(F.count("*").alias("crowd"))
    slot_counts = slot_counts.withColumn(
        "peak", F.max("crowd").over(Window.partitionBy("repo_name"))
    )
    return lookup_join(eligible, slot_counts, "repo_name", "slot")


def _summarize_accounts(
    stars: DataFrame, min_repos: int, hot_threshold: int
) -> DataFrame:
    """Return each account's star count (`stars`) and deferred stars (`aside`, sorted by `peak` descending)."""
    order_by = [F.desc("peak"), F.desc("repo_name")]
    hot_stars = top_per_group(
        stars.filter(F.col("crowd") > hot_threshold),
        ["actor"],
        order_by,
        MAX_DEFERRED_STARS + 1,
    )
    sorted_stars = F.sort_array(
        F.collect_list(F.struct("peak", "repo_name", "slot", "second")), asc=False
    )
    can_defer_all = (F.count("*") <= MAX_DEFERRED_STARS) & F.lit(min_repos >= 2)
    deferred = (
        F.when(can_defer_all, sorted_stars)
        .otherwise(F.slice(sorted_stars, 1, min_repos - 1))
        .alias("aside")
    )
    accounts = (
        stars.select("actor", "stars")
        .distinct()
        .join(hot_stars.groupBy("actor").agg(deferred), "actor", "left")
    )
    return accounts.withColumn("aside", F.coalesce("aside", F.array()))


def _find_single_repo_matches(stars: DataFrame, window_seconds: int) -> DataFrame:
    """Return one row per account pair and repository starred in lockstep, unless both stars are deferred."""
    keys = ["repo_name", "slot"]
    probes = stars.filter("NOT is_aside").withColumn(
        "slot", F.explode(_adjacent_slots(F.col("slot")))
    )
    sizes = (
        probes.groupBy(keys)
        .agg(F.count("*").alias("probes"))
        .join(stars.select(*keys, "crowd").distinct(), keys)
    )
    left, right = (
        lookup_join(suffix_columns(df, side, *keys), sizes, *keys)
        for df, side in ((probes, "a"), (stars, "b"))
    )
    pairs = tiled_join(left, right, keys, "crowd", left_size="probes")
    within_window = _is_within_window(
        F.col("second_a"), F.col("second_b"), window_seconds
    )
    pairs = pairs.filter("is_aside_b OR actor_a < actor_b").filter(within_window)
    return pairs.select(
        F.least(*_PAIR_KEYS).alias("actor_a"), F.greatest(*_PAIR_KEYS).alias("actor_b")
    )


def _find_two_repo_candidates(accounts: DataFrame, min_repos: int) -> DataFrame:
    """Find account pairs whose deferred stars fall in the same or adjacent slots on two repositories.

    Of `min_repos` matching repositories, the two with the lowest `peak` suffice, so each account's hottest are skipped.
    """
    eligible = accounts.filter(F.size("aside") >= min_repos)
    eligible = eligible.select(
        "actor",
        F.slice("aside", max(min_repos - 1, 1), MAX_DEFERRED_STARS).alias("stars"),
    )
    star_pairs = eligible.withColumn("one", F.explode("stars")).withColumn(
        "other", F.explode("stars")
    )
    keys = {
        "repo_1": "one.repo_name",
        "slot_1": "one.slot",
        "repo_2": "other.repo_name",
        "slot_2": "other.slot",
    }
    star_pairs = star_pairs.select(
        "actor", *[F.col(source).alias(name) for name, source in keys.items()]
    ).filter("repo_1 < repo_2")
    probes = suffix_columns(star_pairs, "b", *keys)
    for slot_col in ("slot_1", "slot_2"):
        probes = probes.withColumn(
            slot_col, F.explode(_adjacent_slots(F.col(slot_col)))
        )
    return (
        suffix_columns(star_pairs, "a", *keys)
        .join(probes, list(keys))
        .filter("actor_a < actor_b")
        .select(_PAIR_KEYS)
    )


def _adjacent_slots(slot: Column) -> Column:
    return F.sequence(slot - 1, slot + 1)
