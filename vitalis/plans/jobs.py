"""The training, scoring and refresh jobs, runnable over a tables directory.

A training run lives in its own folder under the workspace: a registry
seeded from the given registry table, a pointer table, the model artifacts,
the raw-input snapshot, the leaderboard and a summary. The newest completed
run is recorded per tables directory, so scoring finds the model through
the pointer exactly as a separate scoring job would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.ml.scoring import score_readings
from vitalis.ml.selection import leaderboard_frame
from vitalis.ml.store import load_model
from vitalis.ml.training import TrainedModel, train_readmission_model
from vitalis.operators import registry as reg
from vitalis.plans.io import append_export_to_readings
from vitalis.sources.csv_files import write_csv_snapshot
from vitalis.sources.tables import read_table, table_path
from vitalis.sources.warehouse import AppendOnlyTable, ReplaceableTable
from vitalis.workspace import job_dir, new_run_dir, tables_tag


class MissingArtifactError(LookupError):
    """The registry has no stored artifact for a model id."""


def _latest_marker(spark: SparkSession, tables_dir: str) -> ReplaceableTable:
    return ReplaceableTable(spark, job_dir(spark, "training", tables_tag(tables_dir), "latest_run"))


def _files_read(table: DataFrame) -> str:
    """Digest of the names, sizes and times of the files behind a table. Hashes
    of files add up in any order, so their number doesn't matter."""
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    hashes = table.select(F.xxhash64(*file).alias("a"), F.xxhash64(F.lit(1), *file).alias("b")).distinct()
    total = hashes.agg(F.count("*"), F.bit_xor("a"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
    return "-".join(map(str, total))


def _seed_registry(spark: SparkSession, tables_dir: str, run: str) -> tuple[AppendOnlyTable, ReplaceableTable]:
    registry = AppendOnlyTable(spark, f"{run}/model_history")
    registry.append(read_table(spark, tables_dir, "model_history"))
    pointer = ReplaceableTable(spark, f"{run}/model_pointer")
    pointer.replace(read_table(spark, tables_dir, "model_pointer"))
    return registry, pointer


def run_training(
    spark: SparkSession,
    tables_dir: str,
    readings: DataFrame | None = None,
    run: str | None = None,
    fill_unknown_labels: bool = False,
) -> tuple[TrainedModel, str]:
    """Train on the given (default: the tables') training readings in a new
    run folder. Runs on the tables' own readings are recorded as the newest
    for them, with the files they read.

    `fill_unknown_labels` keeps readings with an unknown outcome, read as 0,
    instead of dropping them."""
    run = run or new_run_dir(spark, "training", tables_tag(tables_dir))
    registry, pointer = _seed_registry(spark, tables_dir, run)
    own = readings is None
    readings = read_table(spark, tables_dir, "vitals_history") if own else readings
    source = _files_read(readings) if own else None
    trained = train_readmission_model(
        spark,
        readings,
        registry,
        pointer,
        f"{run}/models",
        f"{run}/snapshots/training_readings.csv",
        fill_unknown_labels=fill_unknown_labels,
        holdout_scores=holdout_scores_table(spark, run),
    )
    ReplaceableTable(spark, f"{run}/leaderboard").replace(leaderboard_frame(spark, trained.leaderboard))
    ReplaceableTable(spark, f"{run}/summary").replace(trained.summary(spark))
    if own and not fill_unknown_labels:
        _latest_marker(spark, tables_dir).replace(spark.createDataFrame([(run, source)], "run string, source string"))
    return trained, run


def holdout_scores_table(spark: SparkSession, run: str) -> ReplaceableTable:
    """The run's scored holdout rows: key, label, prediction, probability."""
    return ReplaceableTable(spark, f"{run}/holdout_scores")


def latest_run(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the newest training run on the tables' readings as they are
    now; trains when there is none, or the readings' files have changed."""
    marker = _latest_marker(spark, tables_dir)
    if marker.exists():
        latest = marker.read().first().asDict()
        if latest.get("source") == _files_read(read_table(spark, tables_dir, "vitals_history")):
            return latest["run"]
    return run_training(spark, tables_dir)[1]


def resolve_model(spark: SparkSession, run: str, model_name: str = reg.DEFAULT_MODEL_NAME):
    """(model id, model, spec) that the run's pointer names for `model_name`.

    The artifact location comes from the registry row of that id.
    """
    model_id = reg.resolve_latest_model(ReplaceableTable(spark, f"{run}/model_pointer").read(), model_name)
    rows = (
        AppendOnlyTable(spark, f"{run}/model_history")
        .read()
        .where((F.col("MODEL_ID") == F.lit(model_id)) & F.col("PATH").isNotNull())
        .select("PATH")
        .distinct()
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise MissingArtifactError(f"no single stored artifact for model id {model_id!r}")
    model, spec = load_model(spark, rows[0]["PATH"])
    return model_id, model, spec


def train_job(spark: SparkSession, tables_dir: str, fill_unknown_labels: bool = False) -> DataFrame:
    """Train the readmission classifier on the labelled training readings,
    save model and spec, register it and move the pointer; one summary row."""
    trained, _ = run_training(spark, tables_dir, fill_unknown_labels=fill_unknown_labels)
    return trained.summary(spark)


def predictions_table(spark: SparkSession, tables_dir: str) -> ReplaceableTable:
    return ReplaceableTable(spark, job_dir(spark, "results", tables_tag(tables_dir), "readmission_predictions"))


def score_waiting_patients(
    spark: SparkSession,
    run: str,
    readings: DataFrame,
    table: ReplaceableTable,
    snapshot_path: str,
    model_name: str = reg.DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Resolve the model by name, snapshot the input, score it and replace
    the predictions table; returns the published rows. An unknown name
    fails before anything is written."""
    model_id, model, spec = resolve_model(spark, run, model_name)
    write_csv_snapshot(readings, snapshot_path)
    table.replace(score_readings(model, spec, readings, model_id))
    return table.read()


def score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the patients awaiting an outcome with the model the pointer
    names and replace the published predictions table."""
    run = latest_run(spark, tables_dir)
    snapshot = f"{new_run_dir(spark, 'scoring', tables_tag(tables_dir))}/scoring_readings.csv"
    inbound = read_table(spark, tables_dir, "vitals_inbound")
    return score_waiting_patients(spark, run, inbound, predictions_table(spark, tables_dir), snapshot)


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unattended run: ingest new export files into the training
    readings (appended beside the read-only given table), retrain, move the
    pointer and rescore the waiting patients. Returns one summary row."""
    run = new_run_dir(spark, "nightly", tables_tag(tables_dir))
    target = AppendOnlyTable(spark, f"{run}/appended_readings", base=[table_path(tables_dir, "vitals_history")])
    added = append_export_to_readings(
        spark, target, read_table(spark, tables_dir, "vitals_export"), ReplaceableTable(spark, f"{run}/parsed_lines")
    ).count()
    trained, train_run = run_training(spark, tables_dir, target.read(), f"{run}/training")
    published = score_waiting_patients(
        spark,
        train_run,
        read_table(spark, tables_dir, "vitals_inbound"),
        predictions_table(spark, tables_dir),
        f"{run}/snapshots/scoring_readings.csv",
    )
    row = (added, trained.model_id, trained.version, trained.holdout_auc, published.count())
    return spark.createDataFrame(
        [row], "rows_appended bigint, MODEL_ID string, VERSION bigint, holdout_auc double, scored_rows bigint"
    )
