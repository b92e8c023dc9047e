"""Unsupervised anomaly detection on daily account activity, to surface spam and hijacked accounts.

Each account-day has a few count signals. Its score is the sum of their surprisals: the negative log of the fraction
of all account-days with a count at least as high (Li et al., 2022). This needs no training and shows which signal
contributed most.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import leader
from forgelake.functions.events import STAR, has_type
from forgelake.operators.frames import melt_names
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import size_histogram
from forgelake.storage.scratch import materialize

SIGNALS = (
    "events",
    "repos",
    "stars",
    "issue_posts",
    "active_hours",
    "event_surge",
    "repo_surge",
)


def compute_daily_signals(silver: DataFrame) -> DataFrame:
    """Compute the signals per account and archive date. A surge is the ratio to the account's daily median."""
    daily = silver.groupBy("actor_login", "date").agg(
        F.count("*").alias("events"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_if(has_type(STAR)).alias("stars"),
        F.count_if(F.col("event_category") == "issues").alias("issue_posts"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, hour)")))
        .cast("long")
        .alias("active_hours"),
    )
    account_window = Window.partitionBy("actor_login")
    surges = {"event_surge": "events", "repo_surge": "repos"}
    return daily.withColumns(
        {
            name: F.floor(F.col(metric) / F.median(metric).over(account_window))
            for name, metric in surges.items()
        }
    )


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Return a non-negative `anomaly_score` and its top contributor, `main_signal`, per account and date."""
    keys = ["actor_login", "date", "events", "repos"]
    signal_values = melt_names(
        materialize(compute_daily_signals(silver)),
        "signal",
        {name: name for name in SIGNALS},
        *keys
    )
    signal_values = signal_values.withColumnRenamed("name", "level")
    total_days = F.sum("members").over(Window.partitionBy("signal"))
    surprisal = F.log(total_days / (F.col("larger_members") + F.col("members"))).alias(
        "surprise"
    )
    surprisal_lookup = size_histogram(signal_values, ["signal"], "level").select(
        "signal", "level", surprisal
    )
    return (
        lookup_join(signal_values, surprisal_lookup, "signal", "level")
        .groupBy(keys)
        .agg(
            F.sum("surprise").alias("anomaly_score"),
            leader("signal", "surprise").alias("main_signal"),
        )
    )
