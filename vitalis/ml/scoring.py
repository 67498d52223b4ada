"""Batch scoring: readings in, one prediction per feature row out.

The readings are turned into feature rows under the training spec (codes
missing here become 0, unseen codes are ignored), then the model is applied
row by row. Scoring adds no shuffle beyond the feature aggregation itself.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.ml.evaluation import score
from vitalis.operators.features import FeatureSpec, feature_vector, features_internal


def score_features(model: PipelineModel, feats: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Key, age, gender, prediction and probability per feature row."""
    roles = spec.roles
    keep = [roles.key, roles.age, roles.gender]
    frame = feats.select(*keep, feature_vector(spec).alias("features"))
    return score(model, frame, keep)


def score_readings(
    model: PipelineModel, spec: FeatureSpec, readings: DataFrame, model_id: str | None = None
) -> DataFrame:
    """Predictions for every scoring feature row of `readings`; any outcome
    column is ignored. With `model_id`, each row also names the model."""
    scored = score_features(model, features_internal(readings, spec, with_label=False), spec)
    return scored.withColumn("MODEL_ID", F.lit(model_id)) if model_id is not None else scored
