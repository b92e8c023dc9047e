"""Detect automated accounts from their behaviour so they can be excluded from rankings."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.events import CATEGORIES, is_declared_bot
from forgelake.models.classifier import report_auc, train_classifier, with_score
from forgelake.operators.frames import union_by_name
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import top_positions
from forgelake.plans.gold import RANKING_SIZE, ranking_order, top_repos
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize

DECISION_THRESHOLD = 0.5


def build_behaviour_features(silver: DataFrame) -> DataFrame:
    """Return one row per account with `total_events` and numeric activity and timing features.

    Bots tend to perform one type of activity on a fixed schedule, including nights and weekends.
    """
    event_count = F.count("*")
    features = {
        "log_events": F.log(event_count),
        "log_repos": F.log(F.count_distinct("repo_name")),
        "declared_bot": is_declared_bot().cast("double"),
        "own_repo_share": _share(F.col("repo_owner") == F.col("actor_login")),
        "org_share": _share(F.col("is_org_event")),
        "weekend_share": _share(F.col("day_of_week") > 5),
        **{
            f"{name}_share": _share(F.col("event_category") == name)
            for name in CATEGORIES
        },
        **_periodicity_features("hour", F.hour("created_at"), 24),
        **_periodicity_features("minute", F.minute("created_at"), 60),
        **_periodicity_features("second", F.second("created_at"), 60),
    }
    feature_cols = [value.alias(name) for name, value in features.items()]
    return (
        silver.groupBy("actor_login")
        .agg(event_count.alias("total_events"), *feature_cols)
        .fillna(0)
    )


def classify_accounts(
    silver: DataFrame, labels: DataFrame, folder: Folder
) -> DataFrame:
    """Fit a classifier on the training labels, evaluate it on the held-out labels, and score every account.

    The model and its evaluation metrics are saved to `folder`.
    """
    accounts = materialize(build_behaviour_features(silver))
    feature_cols = accounts.drop("actor_login", "total_events").columns
    labelled_df = accounts.join(
        labels.filter(F.isnotnull("is_automated")), "actor_login"
    )
    model = train_classifier(
        labelled_df.filter("NOT held_out"), feature_cols, "is_automated", folder
    )
    report_auc(
        with_score(labelled_df.filter("held_out"), model, "score"),
        "score",
        "is_automated",
        folder,
    )
    return score_accounts(accounts, model)


def score_accounts(accounts: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply a trained model to the output of `build_behaviour_features`."""
    predicted = (F.col("score") >= DECISION_THRESHOLD).alias("predicted")
    return with_score(accounts, model, "score").select(
        "actor_login", "total_events", "score", predicted
    )


def rank_human_repos(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank the 100 most active repositories, excluding events from accounts `predicted` to be automated.

    The result also lists the excluded accounts; `kind` distinguishes the two row types.
    """
    excluded_accounts = materialize(
        scores.filter("predicted").select("actor_login", "total_events")
    )
    ranking = top_repos(
        lookup_join(silver, excluded_accounts, "actor_login", how="anti")
    )
    repos = top_positions(ranking, ranking_order("repo_name"), RANKING_SIZE)
    return union_by_name(
        [
            repos.selectExpr(
                "'repo' AS kind", "repo_name AS name", "position", *ranking.columns[1:]
            ),
            excluded_accounts.selectExpr(
                "'excluded' AS kind", "actor_login AS name", "total_events"
            ),
        ]
    )


def _share(condition: Column) -> Column:
    return F.avg(condition.cast("double"))


def _periodicity_features(
    prefix: str, time_part: Column, period: int
) -> dict[str, Column]:
    """Build features for the distribution of events over a cyclical time component with `period` values.

    `variety` is the ratio of distinct values observed to the number expected for uniformly random times. `focus` is
    the mean resultant length: 1 if all events have the same value and near 0 if they are spread around the cycle.
    """
    distinct_count = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), time_part))
    )
    expected_count = period * (1 - F.pow(1 - 1 / period, F.count(time_part)))
    angle = time_part * (2 * math.pi / period)
    return {
        f"{prefix}_variety": F.try_divide(distinct_count, expected_count),
        f"{prefix}_focus": F.hypot(F.avg(F.sin(angle)), F.avg(F.cos(angle))),
    }
