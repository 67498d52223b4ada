"""The training job: readings in, a registered model and a moved pointer out.

Steps, in the order that keeps the registry consistent for a reader at any
moment: snapshot the raw input, build features from labelled readings only,
fit the spec, split by key hash, select and refit a classifier, measure it
on the holdout, save model and spec, append the registry row, and only then
move the pointer.

Only per-patient data (one row per feature row) is cached; readings are
read once per aggregate with pruned columns.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.ml.dataset import model_frame, with_genders
from vitalis.ml.evaluation import exact_auc, score
from vitalis.ml.selection import DEFAULT_CANDIDATES, select_model
from vitalis.ml.store import save_model
from vitalis.operators import registry as reg
from vitalis.operators.cohorts import labelled_readings
from vitalis.operators.features import FeatureSpec, labelled_feature_rows
from vitalis.schema import POINTER_SCHEMA
from vitalis.sources.csv_files import write_csv_snapshot
from vitalis.sources.warehouse import AppendOnlyTable, ReplaceableTable
from vitalis.workspace import remove_scratch

# Partitions of the cached training rows: enough to spread the fit over many
# executors, and more when each would hold over PARTITION_ROWS. Iterative learners
# run one job per iteration over each, and random forests sample by partition, so the
# number follows from the rows alone: the same rows give the same model on any
# cluster. The setting fixes it instead; a few rows are fitted sooner in a few.
LEAST_PARTITIONS, PARTITION_ROWS = 64, 50_000
PARTITIONS_CONF = "vitalis.training.partitions"
DISPLAY_PREFIX = "Readmission classifier"
DESCRIPTION = "Scores the chance of readmission within 30 days of discharge"


@dataclass
class TrainedModel:
    model_name: str
    model_id: str
    version: int
    path: str
    spec: FeatureSpec
    model: PipelineModel
    leaderboard: list[dict]
    train_rows: int
    holdout_rows: int
    holdout_auc: float

    def summary(self, spark: SparkSession) -> DataFrame:
        row = (
            self.model_name,
            self.model_id,
            self.version,
            self.train_rows,
            self.holdout_rows,
            len(self.spec.columns),
            self.holdout_auc,
        )
        return spark.createDataFrame(
            [row],
            "MODEL_NAME string, MODEL_ID string, VERSION bigint, train_rows bigint, holdout_rows bigint, "
            "n_features int, holdout_auc double",
        )


def training_frame(
    readings: DataFrame,
    fill_unknown_labels: bool = False,
    scratch: list[str] | None = None,
) -> tuple[DataFrame, FeatureSpec]:
    """Model-ready rows (key, label, features, holdout) and the spec.

    Readings with an unknown outcome are dropped first; `fill_unknown_labels`
    keeps them with the outcome read as 0 instead. The returned rows (one per
    patient and demographic combination) are persisted, so the split and
    every fit read them without re-aggregating the readings; the caller
    unpersists the frame when done.
    """
    source = readings if fill_unknown_labels else labelled_readings(readings)
    feats, spec = labelled_feature_rows(source, scratch=scratch)
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    spec = with_genders(spec, feats)
    roles = spec.roles
    fixed = readings.sparkSession.conf.get(PARTITIONS_CONF, None)
    partitions = int(fixed) if fixed else max(LEAST_PARTITIONS, -(-feats.count() // PARTITION_ROWS))
    placed = feats.repartition(partitions, roles.key).sortWithinPartitions(roles.key, roles.label, roles.age, roles.gender)
    frame = model_frame(placed, spec).persist(StorageLevel.MEMORY_AND_DISK)
    frame.count()
    feats.unpersist()
    return frame, spec


def registered_version(registry: AppendOnlyTable, model_id: str) -> int | None:
    """Version under which `model_id` is registered, or None."""
    rows = registry.read().where(F.col("MODEL_ID") == F.lit(model_id)).select("VERSION").limit(1).collect()
    return rows[0]["VERSION"] if rows else None


def move_pointer(spark: SparkSession, pointer: ReplaceableTable, model_name: str, model_id: str) -> None:
    """Replace the pointer row of `model_name`, keeping other names' rows."""
    new_row = spark.createDataFrame([(model_name, model_id)], POINTER_SCHEMA)
    if pointer.exists():
        others = pointer.read().where(F.col("MODEL_NAME") != F.lit(model_name)).select("MODEL_NAME", "LATEST_MODEL_ID")
        new_row = others.unionByName(new_row)
    pointer.replace(new_row)


def train_readmission_model(
    spark: SparkSession,
    readings: DataFrame,
    registry: AppendOnlyTable,
    pointer: ReplaceableTable,
    model_root: str,
    snapshot_path: str | None = None,
    model_name: str = reg.DEFAULT_MODEL_NAME,
    fill_unknown_labels: bool = False,
    candidates=DEFAULT_CANDIDATES,
    model_id: str | None = None,
    holdout_scores: ReplaceableTable | None = None,
) -> TrainedModel:
    """Train, save, register and publish a readmission model.

    `model_id` fixes the new model's id (default: a fresh random id); a
    caller that may replay the same work passes a deterministic one and
    checks `registered_version` first. With `holdout_scores`, the scored
    holdout rows (key, label, prediction, probability) are kept there, so
    later evaluation reads exactly what the reported AUC was computed on."""
    if snapshot_path:
        write_csv_snapshot(readings, snapshot_path)
    scratch: list[str] = []
    frame, spec = training_frame(readings, fill_unknown_labels, scratch)
    try:
        train = frame.where(~F.col("holdout"))
        holdout = frame.where(F.col("holdout"))
        board, best = select_model(train, candidates)
        scored = score(best, holdout, [spec.roles.key, "label"])
        if holdout_scores is not None:
            holdout_scores.replace(scored)
            scored = holdout_scores.read()
        auc = exact_auc(scored)
        train_rows, holdout_rows = train.count(), holdout.count()
    finally:
        frame.unpersist()
        remove_scratch(spark, scratch)
    model_id = model_id or f"mdl.{uuid.uuid4().hex}"
    path = f"{model_root.rstrip('/')}/{model_id}"
    save_model(spark, best, spec, path)
    entry = reg.registry_entry(
        spark, registry.read(), model_name, model_id, DISPLAY_PREFIX, DESCRIPTION, path, datetime.now(timezone.utc)
    )
    version = entry.first()["VERSION"]
    registry.append(entry)
    move_pointer(spark, pointer, model_name, model_id)
    return TrainedModel(model_name, model_id, version, path, spec, best, board, train_rows, holdout_rows, auc)
