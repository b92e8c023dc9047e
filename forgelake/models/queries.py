"""Named model jobs that read the input tables in `data_dir`.

Models and their quality reports are saved in `lake`, which defaults to a new lake in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from forgelake.models import embeddings
from forgelake.models.anomalies import anomaly_scores
from forgelake.models.automation import classify_accounts, rank_human_repos
from forgelake.models.churn import churn_scores
from forgelake.models.forecast import forecast_volume
from forgelake.models.recommendations import recommend_repos
from forgelake.models.segments import segment_accounts
from forgelake.plans.silver import read_silver_history
from forgelake.sources.datasets import latest_date, read_dataset
from forgelake.storage.lake import Lake


def automated_account_classifier(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate the probability that each account is automated."""
    folder = (lake or Lake.fresh(spark)).models / "automation"
    return classify_accounts(
        read_silver_history(spark, data_dir),
        read_dataset(spark, data_dir, "actor_labels"),
        folder,
    )


def top_human_repos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank the most active repositories, excluding accounts classified as automated, and list those accounts."""
    return rank_human_repos(
        read_silver_history(spark, data_dir),
        automated_account_classifier(spark, data_dir, lake),
    )


def actor_segments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Cluster accounts into five segments by activity profile."""
    return segment_accounts(
        read_silver_history(spark, data_dir),
        (lake or Lake.fresh(spark)).models / "segments",
    )


def repo_recommendations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Recommend ten unseen repositories to each account."""
    folder = (lake or Lake.fresh(spark)).models / "recommender"
    return recommend_repos(
        read_silver_history(spark, data_dir), latest_date(spark, data_dir), folder
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Forecast the latest week's hourly volume per category from the preceding weeks."""
    folder = (lake or Lake.fresh(spark)).models / "forecast"
    return forecast_volume(
        read_silver_history(spark, data_dir), latest_date(spark, data_dir), folder
    )


def actor_churn_model(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate each account's probability of being inactive in the latest week."""
    folder = (lake or Lake.fresh(spark)).models / "churn"
    return churn_scores(
        read_silver_history(spark, data_dir), latest_date(spark, data_dir), folder
    )


def repo_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repository embeddings for similarity search."""
    return embeddings.repo_embeddings(read_silver_history(spark, data_dir))


def actor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account and day."""
    return anomaly_scores(read_silver_history(spark, data_dir))
