"""Retraining whenever new labelled readings land in the training table.

The training table's folder is watched as a file stream. A micro-batch
that carries at least one labelled reading triggers a retrain on the whole
table as it stands; batches with only unlabelled readings change nothing.
Each batch's outcome is recorded in its own folder, and a replayed batch
whose outcome is already recorded is skipped. The retrain callback should
name its model with `batch_model_id`, so that a batch replayed after its
model was registered but before its outcome was recorded is recognised in
the registry instead of being registered twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.schema import LABEL, READINGS_SCHEMA
from vitalis.sources.warehouse import path_exists


def batch_model_id(stream_id: str, batch_id: int) -> str:
    """A model id determined by the stream and batch alone."""
    return "mdl." + hashlib.sha1(f"{stream_id}:{batch_id}".encode()).hexdigest()


def _on_batch(spark: SparkSession, retrain: Callable[[int], DataFrame], outcomes_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{outcomes_path}/batch_id={batch_id}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return
        if not batch.where(F.col(LABEL).isNotNull()).limit(1).collect():
            return
        retrain(batch_id).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(folder)

    return handle


def run_retrain_stream(
    spark: SparkSession,
    source_dir: str,
    retrain: Callable[[int], DataFrame],
    outcomes_path: str,
    checkpoint_dir: str,
) -> None:
    """Handle every file available in `source_dir`, then stop.

    `retrain(batch_id)` trains on the current training table and returns a
    one-row summary of the model it registered.
    """
    query = (
        spark.readStream.schema(READINGS_SCHEMA)
        .parquet(source_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_on_batch(spark, retrain, outcomes_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
