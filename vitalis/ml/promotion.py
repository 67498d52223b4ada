"""Replacing the model in use only by a better one."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.ml.dataset import model_frame
from vitalis.ml.evaluation import exact_auc, score
from vitalis.ml.selection import DEFAULT_CANDIDATES, SingleClassError, select_model
from vitalis.ml.store import save_model
from vitalis.ml.training import DESCRIPTION, DISPLAY_PREFIX, move_pointer, training_frame
from vitalis.operators import registry as reg
from vitalis.operators.cohorts import labelled_readings
from vitalis.operators.features import FeatureSpec, labelled_feature_rows
from vitalis.sources.warehouse import AppendOnlyTable, ReplaceableTable
from vitalis.workspace import remove_scratch


def fitted(frame: DataFrame, candidates=DEFAULT_CANDIDATES) -> PipelineModel | None:
    """The best model for the training rows of `frame`; None when they lack an outcome."""
    try:
        return select_model(frame.where(~F.col("holdout")), candidates)[1]
    except SingleClassError:
        return None


def holdout_auc(model: PipelineModel | None, frame: DataFrame) -> float | None:
    """Exact AUC on the held-out rows; None without a model or one of the outcomes."""
    holdout = frame.where("holdout")
    if model is None or holdout.select("label").distinct().count() < 2:
        return None
    return exact_auc(score(model, holdout, ["label"]))


def promote_if_better(
    spark: SparkSession,
    readings: DataFrame,
    current: tuple[PipelineModel, FeatureSpec] | None,
    registry: AppendOnlyTable,
    pointer: ReplaceableTable,
    model_root: str,
    model_name: str = reg.DEFAULT_MODEL_NAME,
    candidates=DEFAULT_CANDIDATES,
) -> DataFrame:
    """Train a new model, register it, and let the pointer name it only if it
    ranks the held-out patients better than `current`, the model in use.

    Both models see the same held-out rows, each through its own features. A
    model that can't be measured is never promoted, and gives way to one that can.
    Pointer rows that name several models are an error, raised before anything is
    trained or written. Without both outcomes there is nothing to save: the
    registry then has an entry without a path."""
    try:
        current_id = reg.resolve_latest_model(pointer.read(), model_name)
    except reg.UnknownModelError:
        current_id = None
    scratch: list[str] = []
    frame, spec = training_frame(readings, scratch=scratch)
    try:
        candidate = fitted(frame, candidates)
        candidate_auc, current_auc = holdout_auc(candidate, frame), None
        if current_id is not None and current is not None:
            model, known = current
            rows, _ = labelled_feature_rows(labelled_readings(readings), spec=known, scratch=scratch)
            current_auc = holdout_auc(model, model_frame(rows, known))
        holdout_rows = frame.where("holdout").count()
    finally:
        frame.unpersist()
        remove_scratch(spark, scratch)
    candidate_id, path = f"mdl.{uuid.uuid4().hex}", None
    if candidate is not None:
        path = f"{model_root.rstrip('/')}/{candidate_id}"
        save_model(spark, candidate, spec, path)
    now = datetime.now(timezone.utc)
    registry.append(reg.registry_entry(spark, registry.read(), model_name, candidate_id, DISPLAY_PREFIX, DESCRIPTION, path, now))
    promoted = candidate_auc is not None and (current_auc is None or current_auc < candidate_auc)
    if promoted:
        move_pointer(spark, pointer, model_name, candidate_id)
    row = (model_name, current_id, candidate_id, holdout_rows, current_auc, candidate_auc, promoted, candidate_id if promoted else current_id)
    return spark.createDataFrame(
        [row],
        "MODEL_NAME string, current_id string, candidate_id string, holdout_rows long, current_auc double, "
        "candidate_auc double, promoted boolean, pointer_id string",
    )
