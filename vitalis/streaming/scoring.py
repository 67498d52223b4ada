"""Re-scoring waiting patients as their readings stream in.

A streaming aggregation keeps one small state entry per (patient, code) in the
checkpointed state store: the statistics of the usable readings, and the
distinct (age, gender) pairs seen. Readings are combined before they are
shuffled, and neither the plan nor an entry grows with the number of codes.

In update mode each micro-batch emits the entries that it changed. They are
written as that batch's folder of the statistics log; then the patients in it
are looked up there with all their codes, turned into feature rows, scored,
and written as the batch's folder of the predictions log. Both folders are
overwritten on a replay. A patient's current predictions are the rows of the
newest batch that scored them, so earlier ones are replaced without rewriting
the table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.columns import clean_value
from vitalis.ml.scoring import score_features
from vitalis.operators.features import FeatureSpec, fill_features, patient_values
from vitalis.schema import READINGS_SCHEMA, Roles
from vitalis.sources.warehouse import committed_batches, read_batches
from vitalis.streaming.stats import STATS_COLUMNS, compact_stats, latest_rows

# Batches after which the statistics log gets a snapshot, so that looking
# patients up doesn't slow down with the stream's age.
SNAPSHOT_EVERY = 20
_COLUMNS = [*STATS_COLUMNS, "pairs"]


def patient_state(arrivals: DataFrame, roles: Roles) -> DataFrame:
    """Per (patient, code): the statistics of the usable readings and the
    distinct (age, gender) pairs, as one running aggregation.

    Readings without a code have an entry too, with pairs only."""
    value = F.when(F.col(roles.code).isNotNull(), clean_value(roles.value))
    return arrivals.where(F.col(roles.key).isNotNull()).groupBy(roles.key, roles.code).agg(
        F.count(value).alias("n_values"), F.min(value).alias("OBS_MIN"), F.max(value).alias("OBS_MAX"),
        F.avg(value).alias("OBS_MEAN"), F.stddev_samp(value).alias("OBS_std"),
        F.collect_set(F.struct(F.col(roles.age).alias("age"), F.col(roles.gender).alias("gender"))).alias("pairs"),
    )


def state_to_features(state: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Scoring feature rows of the patients in `state` with a usable reading,
    one for each of their (age, gender) pairs."""
    r = spec.roles
    pairs = state.select(r.key, F.explode("pairs").alias("pair")).select(
        r.key, F.col("pair.age").alias(r.age), F.col("pair.gender").alias(r.gender)
    ).distinct()
    return fill_features(pairs.join(patient_values(state, spec), r.key), spec, with_label=False)


def _score_batch(model: PipelineModel, spec: FeatureSpec, model_id: str, log: str):
    statistics, roles = f"{log.rstrip('/')}_statistics", spec.roles

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(f"{statistics}/{folder}")
        touched = spark.read.parquet(f"{statistics}/{folder}").select(roles.key).distinct()
        state = latest_rows(spark, statistics, roles, _COLUMNS).join(touched, roles.key, "left_semi")
        scored = score_features(model, state_to_features(state, spec), spec)
        scored.withColumn("MODEL_ID", F.lit(model_id)).write.mode("overwrite").parquet(f"{log}/{folder}")
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            compact_stats(spark, statistics, roles, _COLUMNS)

    return handle


def run_scoring_stream(
    spark: SparkSession,
    model: PipelineModel,
    spec: FeatureSpec,
    model_id: str,
    source_dir: str,
    log_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Score every reading file available in `source_dir`, then stop."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        patient_state(reader.parquet(source_dir), spec.roles)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_score_batch(model, spec, model_id, log_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_predictions(spark: SparkSession, log_path: str, key: str = "PATIENT_NUM") -> DataFrame:
    """Each patient's predictions from the newest committed batch that scored them."""
    log = read_batches(spark, log_path, committed_batches(spark, log_path))
    newest = log.groupBy(key).agg(F.max("batch_id").alias("_newest"))
    current = log.join(newest, key).where(F.col("batch_id") == F.col("_newest"))
    return current.select(key, "AGE", "GENDER_NAME", "prediction", "probability", "MODEL_ID")
