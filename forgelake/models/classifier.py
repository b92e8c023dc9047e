"""Train, persist and evaluate binary classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.session import create_small_df
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

REGULARIZATION = 0.01
PRIOR_WEIGHT = 0.01


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, folder: Folder
) -> PipelineModel:
    """Fit a logistic regression on numeric `feature_cols` and a boolean `label_col`, and save it in `folder`.

    A low-weight prior row for each class keeps the fit well defined when one or both classes are missing.
    """
    spark = examples.sparkSession
    observed = examples.select(
        *feature_cols,
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    prior = create_small_df(
        spark, [(0.0, PRIOR_WEIGHT), (1.0, PRIOR_WEIGHT)], "label double, weight double"
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, tol=1e-4
    )
    with scratch_folder(spark) as scratch:
        train_df = materialize(
            observed.unionByName(prior, allowMissingColumns=True).fillna(0), scratch
        )
        model = PipelineModel(
            [assembler, regression.fit(assembler.transform(train_df))]
        )
    model.write().overwrite().save((folder / "model").path)
    return model


def load_classifier(folder: Folder) -> PipelineModel:
    """Load the model that `train_classifier` saved in `folder`."""
    return PipelineModel.load((folder / "model").path)


def with_score(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the positive-class probability as `output_col`, using a column expression to avoid building vectors."""
    assembler, regression = model.stages
    terms = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    margin = sum(
        (F.col(feature) * weight for feature, weight in terms),
        F.lit(regression.intercept),
    )
    return df.withColumn(output_col, 1 / (1 + F.exp(-margin)))


def report_auc(
    scored_df: DataFrame, score_col: str, label_col: str, folder: Folder
) -> float | None:
    """Log, save and return the area under the ROC curve, which is None unless both classes are present."""
    predictions = scored_df.select(
        F.col(score_col).alias("rawPrediction"),
        F.col(label_col).cast("double").alias("label"),
    )
    [(positives, negatives)] = predictions.agg(
        *[F.count_if(F.col("label") == value) for value in (1, 0)]
    ).collect()
    auc = (
        BinaryClassificationEvaluator().evaluate(predictions)
        if positives and negatives
        else None
    )
    log.info(
        "%s: area under the ROC curve is %s on %d yes and %d no",
        label_col,
        auc,
        positives,
        negatives,
    )
    report = create_small_df(
        folder.spark,
        [(positives, negatives, auc)],
        "positives bigint, negatives bigint, auc double",
    )
    (folder / "quality").write_table(report)
    return auc
