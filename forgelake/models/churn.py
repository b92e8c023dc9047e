"""Predict which accounts will churn, meaning they have no activity in the coming week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.events import PUSH, has_type
from forgelake.functions.times import calendar_day
from forgelake.models.classifier import report_auc, train_classifier, with_score
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, scratch_folder

WEEK = timedelta(days=7)
FEATURES = (
    "log_events",
    "log_idle",
    "log_active_days",
    "log_tenure",
    "recent_days",
    "momentum",
    "push_share",
)


def daily_activity(silver: DataFrame) -> DataFrame:
    """Count events and pushes per account and archive `day`."""
    grouped = silver.groupBy("actor_login", calendar_day("date").alias("day"))
    return grouped.agg(
        F.count("*").alias("events"), F.count_if(has_type(PUSH)).alias("pushes")
    )


def build_churn_examples(daily: DataFrame, week_start: date) -> DataFrame:
    """Build account features from activity before `week_start`, labelling accounts inactive that week as `churned`."""
    age_days = F.datediff(F.lit(week_start), "day")
    prior_age_days = F.when(age_days > 0, age_days)
    prior_events = F.sum(F.when(age_days > 0, F.col("events")))
    accounts = daily.groupBy("actor_login").agg(
        prior_events.alias("prior_events"),
        F.min(prior_age_days).alias("idle_days"),
        (F.count_if(age_days.between(1 - WEEK.days, 0)) == 0).alias("churned"),
        F.log(prior_events).alias("log_events"),
        F.log(F.min(prior_age_days)).alias("log_idle"),
        F.log(F.count(prior_age_days)).alias("log_active_days"),
        F.log(F.max(prior_age_days)).alias("log_tenure"),
        F.count_if(prior_age_days <= WEEK.days).alias("recent_days"),
        F.sum(F.exp(-prior_age_days / WEEK.days)).alias("momentum"),
        (F.sum(F.when(age_days > 0, F.col("pushes"))) / prior_events).alias(
            "push_share"
        ),
    )
    return accounts.filter(F.isnotnull("prior_events"))


def churn_scores(silver: DataFrame, today: date, folder: Folder) -> DataFrame:
    """Return churn scores for the week ending `today`, using only earlier data, alongside the actual outcomes.

    The model is trained on the preceding week and saved to `folder` with its evaluation metrics.
    """
    week_start = today - WEEK + timedelta(days=1)
    with scratch_folder(silver.sparkSession) as scratch:
        daily = materialize(daily_activity(silver), scratch)
        model = train_classifier(
            build_churn_examples(daily, week_start - WEEK), FEATURES, "churned", folder
        )
        scored_df = materialize(
            with_score(
                build_churn_examples(daily, week_start), model, "churn_score"
            ).drop(*FEATURES)
        )
    report_auc(scored_df, "churn_score", "churned", folder)
    return scored_df
