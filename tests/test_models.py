"""Test model accuracy on held-out data and check for data leakage and sensitivity to outliers."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelake.models import queries
from forgelake.models.anomalies import anomaly_scores
from forgelake.models.automation import (
    build_behaviour_features,
    classify_accounts,
    rank_human_repos,
    score_accounts,
)
from forgelake.models.churn import churn_scores
from forgelake.models.classifier import load_classifier
from forgelake.models.embeddings import nearest_repos, repo_embeddings
from forgelake.models.forecast import forecast_volume
from forgelake.models.recommendations import recommend_repos
from forgelake.models.segments import SHARE_COLUMNS, segment_accounts
from forgelake.plans.silver import read_silver_history
from forgelake.session import create_small_df
from forgelake.sources.datasets import DATASET_SCHEMAS, latest_date, read_dataset
from tests.builders import event, silver
from tests.comparison import assert_same_rows, collect_tuples

DAY_SECONDS = 86400


def reference_auc(scores_and_labels) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counted as half."""
    scores, labels = map(np.array, zip(*scores_and_labels))
    return float((np.sign(scores[labels, None] - scores[~labels]) + 1).mean() / 2)


def test_automation_classifier_meets_auc_threshold_on_held_out_labels(
    spark, lake, medium_sample
):
    scores_df = queries.automated_account_classifier(spark, medium_sample, lake)
    labels_df = read_dataset(spark, medium_sample, "actor_labels").filter(
        "held_out AND is_automated IS NOT NULL"
    )
    auc = reference_auc(
        collect_tuples(
            scores_df.join(labels_df, "actor_login"), "score", "is_automated"
        )
    )

    assert auc > 0.85
    model_dir = lake.models / "automation"
    assert spark.read.parquet(
        (model_dir / "quality").path
    ).first().auc == pytest.approx(auc, abs=0.01)
    rescored_df = score_accounts(
        build_behaviour_features(read_silver_history(spark, medium_sample)),
        load_classifier(model_dir),
    )
    assert_same_rows(collect_tuples(rescored_df), collect_tuples(scores_df))


def test_human_ranking_excludes_accounts_predicted_as_automated(spark):
    pushes = [event(actor, "a/busy") for actor in ("bot", "bot", "bot", "ann")]
    events_df = silver(spark, pushes + [event("ann", "z/app", "ForkEvent")] * 2)
    schema = "actor_login string, total_events long, predicted boolean"
    scores_df = create_small_df(spark, [("bot", 3, True), ("ann", 3, False)], schema)
    assert sorted(collect_tuples(rank_human_repos(events_df, scores_df))) == [
        ("excluded", "bot", None, 3, None, None, None, None, None),
        ("repo", "a/busy", 2, 1, 1, 0, 0, 0, 1),
        ("repo", "z/app", 1, 2, 0, 0, 2, 0, 1),
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, lake, odd_tables):
    events_df = read_silver_history(spark, odd_tables)
    labels_df = read_dataset(spark, odd_tables, "actor_labels")
    flipped_labels_df = labels_df.withColumn(
        "is_automated", F.col("is_automated") != F.col("held_out")
    )
    scored_rows = collect_tuples(classify_accounts(events_df, labels_df, lake.models))
    assert_same_rows(
        collect_tuples(classify_accounts(events_df, flipped_labels_df, lake.models)),
        scored_rows,
    )
    assert_same_rows(
        [row[:2] for row in scored_rows],
        collect_tuples(events_df.groupBy("actor_login").count()),
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored_rows
    )


@pytest.mark.parametrize("labels", [[], [("ann", False, False)]])
def test_accounts_are_scored_with_empty_or_single_class_labels(spark, lake, labels):
    events_df = silver(spark, [event("ann"), event("bob", created_at=None)])
    scores_df = classify_accounts(
        events_df,
        create_small_df(spark, labels, DATASET_SCHEMAS["actor_labels"]),
        lake.models,
    )
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == 2


@pytest.mark.parametrize(
    "model, outcomes",
    [
        (churn_scores, ["churned"]),
        (forecast_volume, ["actual_events"]),
        (recommend_repos, []),
    ],
)
def test_held_out_week_does_not_leak_into_predictions(
    spark, lake, odd_tables, model, outcomes
):
    events_df = read_silver_history(spark, odd_tables)
    as_of_date = latest_date(spark, odd_tables)
    full_history_predictions = collect_tuples(
        model(events_df, as_of_date, lake.models).drop(*outcomes)
    )
    train_df = events_df.filter(F.datediff(F.lit(as_of_date), "date") > 6)
    assert full_history_predictions
    assert_same_rows(
        collect_tuples(model(train_df, as_of_date, lake.models).drop(*outcomes)),
        full_history_predictions,
    )


def test_segments_have_low_inertia_and_centroids_are_saved(spark, lake, medium_sample):
    rows = np.array(
        collect_tuples(
            queries.actor_segments(spark, medium_sample, lake),
            *SHARE_COLUMNS,
            "segment",
        )
    )
    features = rows[:, :-1]
    segments = rows[:, -1].astype(int)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    saved_df = spark.read.parquet((lake.models / "segments/centres").path).orderBy(
        "segment"
    )
    assert np.allclose(
        collect_tuples(saved_df, "accounts", *SHARE_COLUMNS),
        np.column_stack([np.bincount(segments), centroids]),
    )


def test_identical_profiles_share_a_segment_when_too_few_to_cluster(spark, lake):
    events_df = silver(
        spark, [event("ann")] * 5 + [event("")] * 7 + [event("casual")] * 4
    )
    assert sorted(
        collect_tuples(
            segment_accounts(events_df, lake.models), "actor_login", "segment"
        )
    ) == [("", 0), ("ann", 0)]


def test_recommends_only_unseen_repos_when_few_candidates_remain(spark, lake):
    events = [event("all", f"repo{i}") for i in range(60)]
    events += [event("most", f"repo{i}") for i in range(2, 60)]
    recs_df = recommend_repos(silver(spark, events), date(2024, 1, 20), lake.models)
    assert sorted(collect_tuples(recs_df, "actor_login", "repo_name")) == [
        ("most", "repo0"),
        ("most", "repo1"),
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, lake, medium_sample):
    forecast_df = queries.hourly_volume_forecast(spark, medium_sample, lake)
    actual, baseline, predicted = np.array(
        collect_tuples(
            forecast_df, "actual_events", "week_ago_events", "forecast_events"
        )
    ).T
    maes = (np.abs(predicted - actual).mean(), np.abs(baseline - actual).mean())
    assert len(actual) == 168 * 5 and maes[0] < maes[1]
    assert collect_tuples(
        spark.read.parquet((lake.models / "forecast/quality").path)
    ) == [pytest.approx(maes)]


def test_forecast_is_robust_to_spikes_and_outages(spark, lake):
    daily_counts = {0: 2, 1: 2, 2: 50, 4: 2, 7: 3}
    events = [
        event(second=day * DAY_SECONDS)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    events.append(event(type="WatchEvent", second=8 * DAY_SECONDS))
    forecast_df = forecast_volume(silver(spark, events), date(2024, 1, 14), lake.models)
    assert forecast_df.count() == 168
    assert sorted(
        collect_tuples(forecast_df.filter("hour = 0 AND date < '2024-01-12'"))
    )[::2] == [
        ("2024-01-08", 0, "code", 3, 2, 2.0),
        ("2024-01-10", 0, "code", 0, 50, 2.0),
    ]


def test_forecast_uses_long_term_history(spark, lake):
    """A lookback window of 20 weekdays would see only the lower volume of the last six weeks."""
    events = [
        event(second=day * DAY_SECONDS)
        for day in range(140)
        for _ in range(3 if day < 98 else 1)
    ]
    forecast_df = forecast_volume(silver(spark, events), date(2024, 5, 26), lake.models)
    assert set(collect_tuples(forecast_df.filter("hour = 0"), "forecast_events")) == {
        (3.0,)
    }
    forecast_df = forecast_volume(
        silver(spark, events), date(2024, 5, 26), lake.models, half_life_days=7
    )
    assert set(collect_tuples(forecast_df.filter("hour = 0"), "forecast_events")) == {
        (1.0,)
    }


def test_embeddings_cluster_repos_by_community(spark):
    rng = Random(6)
    events = [
        event(
            f"{community}{actor}", f"{community}/{rng.randrange(12)}", second=5000 * i
        )
        for community in "abcde"
        for actor in range(12)
        for i in range(5)
    ]
    all_repos = sorted({row[3] for row in events})
    events += [event("roamer", rng.choice(all_repos), second=i) for i in range(200)]

    embeddings_df = repo_embeddings(
        silver(spark, [*events, event(repo="lonely", created_at=None)])
    )

    names, neighbour_counts, vectors = zip(*sorted(collect_tuples(embeddings_df)))
    assert (names, neighbour_counts[-1]) == ((*all_repos, "lonely"), 0)
    similarity = np.array(vectors) @ np.array(vectors).T
    assert np.allclose(np.diag(similarity), 1)
    nearest_indices = np.argsort(similarity)[:-1, -2]
    assert (
        np.mean(
            [names[index][0] == name[0] for name, index in zip(names, nearest_indices)]
        )
        > 0.95
    )
    assert (
        nearest_repos(embeddings_df, names[0], 3).first().repo_name
        == names[nearest_indices[0]]
    )


def test_mass_starring_day_has_highest_anomaly_score(spark):
    rng = Random(7)
    normal_events = [
        event(f"user{rng.randrange(30)}", second=rng.randrange(10 * DAY_SECONDS))
        for _ in range(600)
    ]
    spam_events = [
        event("user3", f"spam/{i}", "WatchEvent", 4 * DAY_SECONDS) for i in range(40)
    ]
    events_df = silver(
        spark, [*normal_events, *spam_events, event("", created_at=None)]
    )

    scores = anomaly_scores(events_df).orderBy(F.desc("anomaly_score")).collect()

    assert len(scores) == events_df.select("actor_login", "date").distinct().count()
    assert (scores[0].actor_login, scores[0].date) == ("user3", "2024-01-05")
    assert (
        scores[0].anomaly_score > 1.5 * scores[1].anomaly_score
        and scores[-1].anomaly_score >= 0
    )
