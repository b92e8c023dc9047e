"""Account engagement metrics: active accounts, retention, sessions and streaks.

Events are pre-aggregated to one row per account and day, week or half hour before any per-account window, so
window partition size is bounded by the time range, even for the most active account.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import leader, zero_if_null, sum_columns
from forgelake.functions.events import type_counts
from forgelake.functions.times import calendar_day, time_slot, week_start
from forgelake.operators.sequences import aggregate_slot_spans, with_session_start
from forgelake.operators.skew import (
    HOT_KEY_ROWS,
    Repartitioner,
    apply_with_skew_handling,
)
from forgelake.plans.silver import drop_null_timestamps

ACTIVE_WINDOWS_DAYS = (1, 7, 28)
SESSION_GAP_SECONDS = 1800

# Maximum shards per session of a hot account. Sharding by repository keeps the distinct counts additive.
_SESSION_SHARDS = 10_000


def rolling_active_actors(silver: DataFrame) -> DataFrame:
    """Count new accounts and accounts active in the last 1, 7 and 28 days, per archive date.

    An account is counted once per window, on its first active day in that window. This depends only on the gap
    since its previous active day, so accounts are pre-aggregated by day and gap before expanding into windows.
    """
    max_window_days = max(ACTIVE_WINDOWS_DAYS)
    active_days = silver.select(
        "actor_login", calendar_day("date").alias("day")
    ).distinct()
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("actor_login").orderBy("day"))
    )
    gap_counts = (
        active_days.withColumn("pause", gap_days)
        .groupBy(
            "day",
            F.isnull("pause").alias("is_new"),
            F.least("pause", F.lit(max_window_days)).alias("pause"),
        )
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_window_days - 1))))
    )
    age = F.col("age")
    conditions = {
        f"active_{days}d": (age < days) & (age + F.col("pause") >= days)
        for days in ACTIVE_WINDOWS_DAYS
    }
    conditions["new_actors"] = (age == 0) & F.col("is_new")
    return (
        gap_counts.groupBy(F.date_add("day", age).cast("string").alias("date"))
        .agg(
            *[
                zero_if_null(F.sum(F.when(cond, F.col("count")))).alias(name)
                for name, cond in conditions.items()
            ]
        )
        .filter("active_1d > 0")
    )


def build_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of accounts grouped by their first active week."""
    active_weeks = silver.groupBy("actor_login").agg(
        F.collect_set(week_start("date")).alias("weeks")
    )
    weekly_counts = (
        active_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .count()
        .withColumn("latest", F.max("week").over(Window.partitionBy()))
    )
    cohorts = weekly_counts.groupBy("cohort_week", "latest")
    cohorts = cohorts.agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("active")
    )
    max_week_offset = (F.datediff("latest", "cohort_week") / 7).cast("int")
    cohort_size = F.try_element_at("active", "cohort_week")
    active_actors = zero_if_null(
        F.try_element_at("active", F.date_add("cohort_week", F.col("weeks_later") * 7))
    )
    return cohorts.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), max_week_offset))
    ).select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        active_actors.alias("active_actors"),
        (active_actors / cohort_size).alias("retention"),
    )


def sessions(
    silver: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Sessionize each account's events, allowing at most `gap_seconds` between consecutive events in a session.

    For hot accounts, session boundaries are computed on time slots and joined back to the aggregates per slot and
    repository. This distributes an automated account's long-running session across many tasks.
    """
    session_keys = ["actor_login", "session_start"]

    def aggregate_repo_slots(events: DataFrame) -> DataFrame:
        measures = [F.count("*").alias("events"), *type_counts("push_count")]
        return aggregate_slot_spans(
            events, ["actor_login", "repo_name"], "created_at", gap_seconds, *measures
        )

    def aggregate_sessions(sessionized: DataFrame, *extra_keys: str) -> DataFrame:
        return sessionized.groupBy(*session_keys, *extra_keys).agg(
            F.max("end").alias("session_end"),
            *sum_columns("events", "push_count"),
            F.count_distinct("repo_name").alias("unique_repos"),
        )

    def sessionize(events: DataFrame) -> DataFrame:
        return aggregate_sessions(
            with_session_start(
                aggregate_repo_slots(events), ["actor_login"], gap_seconds
            )
        )

    def sessionize_skewed(events: DataFrame, repartition: Repartitioner) -> DataFrame:
        slot = time_slot("created_at", gap_seconds)
        join_keys = ["actor_login", "slot"]
        spans = aggregate_slot_spans(
            repartition(events, "actor_login", slot),
            ["actor_login"],
            "created_at",
            gap_seconds,
        )
        labels = with_session_start(
            repartition(spans, "actor_login"), ["actor_login"], gap_seconds
        ).drop("start", "end")
        repo_slots = aggregate_repo_slots(
            repartition(events, "actor_login", "repo_name", slot)
        )
        # A shuffle hash join holds only the session labels in memory, however many repositories a slot has.
        sessionized = repartition(repo_slots, *join_keys).join(
            repartition(labels, *join_keys).hint("shuffle_hash"), join_keys
        )
        sharded = sessionized.withColumn(
            "part", F.pmod(F.xxhash64("repo_name"), F.lit(_SESSION_SHARDS))
        )
        subtotals = repartition(
            aggregate_sessions(repartition(sharded, *session_keys, "part"), "part"),
            *session_keys,
        )
        return subtotals.groupBy(session_keys).agg(
            F.max("session_end").alias("session_end"),
            *sum_columns("events", "push_count", "unique_repos"),
        )

    return apply_with_skew_handling(
        drop_null_timestamps(silver),
        "actor_login",
        sessionize,
        sessionize_skewed,
        hot_rows,
    )


def compute_activity_streaks(silver: DataFrame, today: date) -> DataFrame:
    """Compute each account's active day count, longest daily streak and current streak (the one including `today`)."""
    days = (
        drop_null_timestamps(silver)
        .select("actor_login", calendar_day("created_at").alias("day"))
        .distinct()
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("actor_login").orderBy("day"))
    )
    streaks = (
        days.withColumn("streak", streak_id)
        .groupBy("actor_login", "streak")
        .agg(
            F.min("day").alias("start"),
            F.count("*").alias("length"),
            F.bool_or(F.col("day") == F.lit(today)).alias("is_current"),
        )
    )
    return streaks.groupBy("actor_login").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        leader("start", "length").alias("longest_start"),
        zero_if_null(F.max(F.when(F.col("is_current"), F.col("length")))).alias(
            "current_streak"
        ),
    )
