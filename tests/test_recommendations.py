"""Test both code paths for generating repository recommendations."""

from datetime import date
from random import Random

from forgelake.models.recommendations import recommend_repos
from forgelake.session import scoped_settings
from tests.builders import event, silver
from tests.comparison import collect_tuples
from tests.shuffles import measure_shuffle_bytes

DAY_SECONDS = 86_400
TODAY = date(2024, 1, 20)


def test_recommendations_and_metrics_are_independent_of_repo_count_threshold(
    spark, lake
):
    rng = Random(5)
    events = [
        event(
            f"{community}{actor}",
            f"{rng.choice(community * 9 + 'abc')}/{rng.randrange(9)}",
            second=day * DAY_SECONDS,
        )
        for community in "abc"
        for actor in [*range(15), "-ci[bot]"]
        for day in [*range(rng.randrange(1, 8)), 18]
    ]

    def run_recommender(repo_threshold: int) -> tuple[list, list]:
        folder = lake.models / str(repo_threshold)
        recommendations_df = recommend_repos(
            silver(spark, events), TODAY, folder, count=5, roamer_repos=repo_threshold
        )
        return sorted(collect_tuples(recommendations_df)), collect_tuples(
            spark.read.parquet((folder / "quality").path)
        )

    recommendations, metrics = run_recommender(0)
    assert len(recommendations) == 48 * 5 and min(metrics[0]) > 0
    assert run_recommender(3) == (recommendations, metrics)


def test_candidates_for_typical_accounts_are_not_shuffled_as_individual_rows(
    spark, lake
):
    num_accounts, top_k = 2000, 200
    history = spark.range(num_accounts).selectExpr(
        "string(id) AS actor_login",
        "string(id % 250) AS repo_name",
        "'2024-01-01' AS date",
    )
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}, override=True
    ):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: recommend_repos(history, TODAY, lake.models, top_k)
        )
    assert (
        spark.read.parquet((lake.models / "recommendations").path).count()
        == num_accounts * top_k
    )
    assert shuffle_bytes < 8 * num_accounts * top_k
