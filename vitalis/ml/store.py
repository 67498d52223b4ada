"""Saving and loading a fitted model together with its feature spec.

A model directory holds `model/` (a Spark ML PipelineModel) and `spec/`
(the feature spec as one JSON line). Scoring needs both: the spec rebuilds
exactly the training columns from new readings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from vitalis.operators.features import FeatureSpec


def save_spec(spark: SparkSession, spec: FeatureSpec, path: str) -> None:
    """Write the spec as one JSON line under `path`/spec."""
    spark.createDataFrame([(spec.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").text(f"{path}/spec")


def save_model(spark: SparkSession, model: PipelineModel, spec: FeatureSpec, path: str) -> None:
    """Write model and spec under `path`, replacing an earlier save there."""
    model.write().overwrite().save(f"{path}/model")
    save_spec(spark, spec, path)


def load_spec(spark: SparkSession, path: str) -> FeatureSpec:
    return FeatureSpec.from_json(spark.read.text(f"{path}/spec").first()[0])


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSpec]:
    """The model and spec saved under `path`."""
    return PipelineModel.load(f"{path}/model"), load_spec(spark, path)
