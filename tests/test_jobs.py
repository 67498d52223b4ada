"""Laws of the training and scoring jobs, end to end on the small tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitalis.operators import registry as reg
from vitalis.operators.features import inference_features
from vitalis.plans import jobs
from vitalis.sources.tables import read_table
from vitalis.sources.warehouse import AppendOnlyTable, ReplaceableTable


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    return jobs.run_training(spark, sf0001)


def test_training_registers_the_next_version_and_moves_only_its_pointer(spark, sf0001, trained):
    model, run = trained
    history = read_table(spark, sf0001, "model_history")
    top = history.where(F.col("MODEL_NAME") == "Readmission").agg(F.max("VERSION")).first()[0]
    assert model.version == top + 1
    assert history.where(F.col("MODEL_ID") == model.model_id).count() == 0
    assert model.train_rows > 0 and model.holdout_rows > 0 and 0.0 <= model.holdout_auc <= 1.0
    registry = AppendOnlyTable(spark, f"{run}/model_history").read()
    assert registry.count() == history.count() + 1
    pointer = {r[0]: r[1] for r in ReplaceableTable(spark, f"{run}/model_pointer").read().collect()}
    given = {r[0]: r[1] for r in read_table(spark, sf0001, "model_pointer").collect()}
    assert pointer["Readmission"] == model.model_id
    assert {k: v for k, v in pointer.items() if k != "Readmission"} == {
        k: v for k, v in given.items() if k != "Readmission"
    }


def test_scoring_publishes_one_prediction_per_feature_row(spark, sf0001, trained):
    _, run = trained
    inbound = read_table(spark, sf0001, "vitals_inbound")
    table = ReplaceableTable(spark, os.path.join(tempfile.mkdtemp(prefix="vitalis-jobs-"), "predictions"))
    snapshot = os.path.join(tempfile.mkdtemp(prefix="vitalis-jobs-"), "snap.csv")
    out = jobs.score_waiting_patients(spark, run, inbound, table, snapshot)
    model_id, _, spec = jobs.resolve_model(spark, run)
    assert out.count() == inference_features(inbound, spec).count()
    rows = out.collect()
    assert all(r["MODEL_ID"] == model_id for r in rows)
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == int(r["probability"] > 0.5) for r in rows)


def test_unknown_model_name_fails_before_writing(spark, sf0001, trained):
    _, run = trained
    table = ReplaceableTable(spark, os.path.join(tempfile.mkdtemp(prefix="vitalis-jobs-"), "predictions"))
    snapshot = os.path.join(tempfile.mkdtemp(prefix="vitalis-jobs-"), "snap.csv")
    with pytest.raises(reg.UnknownModelError):
        jobs.score_waiting_patients(spark, run, read_table(spark, sf0001, "vitals_inbound"), table, snapshot, "NoSuch")
    assert not table.exists() and not os.path.exists(snapshot)


def test_evaluation_reads_the_scores_training_reported_on(spark, sf0001, trained):
    from vitalis.ml.evaluation import holdout_metrics

    model, run = trained
    m = holdout_metrics(jobs.holdout_scores_table(spark, run).read()).first()
    assert m["n"] == model.holdout_rows and abs(m["auc"] - model.holdout_auc) < 1e-12
