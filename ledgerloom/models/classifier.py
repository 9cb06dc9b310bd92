"""Binary classification on analyst labels: split by date, train, save, score and evaluate."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Regularization has the weight of this many labels, so it weakens as the training set grows.
PRIOR_LABEL_COUNT = 5.0
SCORE_DIGITS = 5


class ScoringResult(NamedTuple):
    """Scored rows (key, ``split``, ``score``) and the ROC AUC on the test split."""

    scores: DataFrame
    test_auc: float | None


def train_and_score(
    features: DataFrame,
    labels: DataFrame,
    key: str,
    label_col: str,
    test_from: date,
    model_path: str,
) -> ScoringResult:
    """Train on labels reviewed before ``test_from``, save the model, and score all rows with it.

    ``features`` must contain ``key`` and non-null numeric columns. Later labels are held out and
    used only for evaluation.
    """
    split = when(col("reviewed_on") < lit(test_from), "train").otherwise("test")
    split_labels = labels.filter(col(label_col).isNotNull()).select(
        key, col(label_col).cast("double").alias("label"), split.alias("split")
    )
    examples = materialize(
        lookup_join(features, split_labels, key, "left").fillna({"split": "unlabelled"})
    )
    feature_cols = [name for name in features.columns if name != key]

    train_df = examples.filter("split = 'train'")
    if train_count := train_df.count():
        _fit_pipeline(train_df, train_count, feature_cols).save(model_path)
        scored = score(examples, model_path)
    else:
        log.warning(
            "no verdicts before %s to learn from; all scores are even", test_from
        )
        scored = examples.withColumn("score", lit(0.5))
    auc = area_under_roc(scored.filter("split = 'test'"))
    log.info("%s: area under the ROC curve on held-out verdicts: %s", model_path, auc)
    return ScoringResult(scored.select(key, "split", "score"), auc)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and add its predicted probability, from 0 to 1, as ``score``."""
    predictions = PipelineModel.load(model_path).transform(features)
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        *features.columns, F.round(probability, SCORE_DIGITS).alias("score")
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` against ``label``, or None if either class is missing."""
    score_bins = scored.groupBy(F.round("score", SCORE_DIGITS).alias("level")).agg(
        F.sum("label").alias("positives"), F.sum(1 - col("label")).alias("negatives")
    )
    # Rounding the scores bounds the number of rows in this unpartitioned window.
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    pair_counts = score_bins.withColumn("wins", col("positives") * negatives_below)
    return pair_counts.agg(
        try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    ).first()[0]


def _fit_pipeline(
    train_df: DataFrame, train_count: int, feature_cols: Sequence[str]
) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(
            family="binomial", regParam=PRIOR_LABEL_COUNT / train_count, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)
