"""Segment accounts by activity profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.events import CATEGORIES, category_counts
from forgelake.session import run_concurrently
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize

NUM_SEGMENTS = 5
MIN_EVENTS = 5
NUM_RESTARTS = 4
SHARE_COLUMNS = [f"{category}_share" for category in CATEGORIES]


def build_activity_profiles(silver: DataFrame) -> DataFrame:
    """Compute the share of events per category for each account with at least `MIN_EVENTS` events."""
    counts = silver.groupBy("actor_login").agg(
        F.count("*").alias("events"), *category_counts()
    )
    shares = [
        (F.col(f"{category}_events") / F.col("events")).alias(f"{category}_share")
        for category in CATEGORIES
    ]
    return counts.filter(F.col("events") >= MIN_EVENTS).select("actor_login", *shares)


def segment_accounts(
    silver: DataFrame, folder: Folder, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each profile a k-means `segment`, and save each segment's centroid and size in `folder`."""
    profiles = materialize(build_activity_profiles(silver))
    segmented = profiles.withColumn(
        "segment", _nearest_centroid(_fit_centroids(profiles, num_segments))
    )
    means = [F.avg(share).alias(share) for share in SHARE_COLUMNS]
    (folder / "centres").write_table(
        segmented.groupBy("segment").agg(F.count("*").alias("accounts"), *means)
    )
    return segmented


def _fit_centroids(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the lowest-cost centroids from several restarts, since k-means can converge to a poor local optimum."""
    distinct_profiles = profiles.select(SHARE_COLUMNS).distinct().take(num_segments + 1)
    if len(distinct_profiles) <= num_segments:
        return sorted(map(list, distinct_profiles))
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(profiles)

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=1e-2).fit(features_df)

    best_model = min(
        run_concurrently(features_df.sparkSession, fit, range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    squared_distances = [
        sum(
            F.pow(F.col(share) - value, 2)
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    distances = F.array(*squared_distances).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
