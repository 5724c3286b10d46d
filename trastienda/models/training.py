"""Shared model training utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_HASH_FEATURES = 2048


def fit_and_reload(
    training_df: DataFrame,
    categorical_columns: Sequence[str],
    estimator: Estimator,
    prior_labels: list[float],
    path: str,
) -> PipelineModel:
    """Fit ``estimator`` to ``label`` on categorical columns, save it to ``path`` and reload it.

    Feature hashing avoids a pass to build a vocabulary, and a missing or unseen value contributes
    nothing to the score. Each of the ``prior_labels`` is added as one example without features,
    which keeps the model usable when the training data has a single class or is empty.
    """
    prior_df = training_df.sparkSession.tvf.explode(F.lit(prior_labels)).toDF("label")
    hasher = FeatureHasher(
        inputCols=list(categorical_columns),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    examples = training_df.unionByName(prior_df, allowMissingColumns=True)
    Pipeline(stages=[hasher, estimator]).fit(examples).save(path)
    return PipelineModel.load(path)
