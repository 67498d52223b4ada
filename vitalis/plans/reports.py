"""Runnable reports over a tables directory.

Each function takes a session and the directory holding the Parquet
tables and returns a DataFrame. Steps the plan depends on (fitting the
feature spec, materializing the long statistics) run when the function is
called; everything else runs when the result is acted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalis.operators import cohorts, features, predictions, preview, quality, trends, versions, waiting
from vitalis.ml.store import load_spec, save_spec
from vitalis.sources.tables import read_table
from vitalis.workspace import job_dir, tables_tag


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vitals_history")


def _inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vitals_inbound")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readmission_scores")


def observation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean and sample std of the readings per patient and code."""
    return features.observation_stats(_history(spark, tables_dir))


def distinct_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (patient, age, gender) combinations of the training readings."""
    return features.distinct_demographics(_history(spark, tables_dir))


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (patient, outcome) combinations of the training readings."""
    return features.distinct_labels(_history(spark, tables_dir))


def join_label_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's distinct outcomes paired with their demographics."""
    return features.join_label_demographics(_history(spark, tables_dir))


def feature_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered feature columns the training readings yield, saved as
    the spec file a model directory carries and read back from it."""
    spec = features.fit_feature_spec(_history(spark, tables_dir))
    path = job_dir(spark, "feature_specs", tables_tag(tables_dir))
    save_spec(spark, spec, path)
    return features.spec_frame(spark, load_spec(spark, path))


def patient_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zero-filled per-patient feature matrix of the training readings."""
    return features.patient_features(_history(spark, tables_dir))


def label_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with a recorded outcome versus those still pending."""
    return cohorts.label_cohorts(_history(spark, tables_dir))


def patients_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients who drop out of the feature matrix for lack of a usable reading."""
    return cohorts.patients_without_readings(_history(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's repeatable holdout bucket."""
    return cohorts.train_test_split(_history(spark, tables_dir))


def conflicting_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose readings disagree on age or gender."""
    return cohorts.conflicting_demographics(_history(spark, tables_dir))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose readings disagree on the outcome."""
    return cohorts.conflicting_labels(_history(spark, tables_dir))


def reading_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-code row, missing-value, patient and range counts."""
    return quality.reading_quality_profile(_history(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once, identical in every column."""
    return quality.duplicate_readings(_history(spark, tables_dir))


def resent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered again later with only the load time changed."""
    return quality.resent_readings(_history(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings reach the table, per month of measurement."""
    return quality.late_arrival_profile(_history(spark, tables_dir))


def code_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that differ only in case or surrounding spaces across both tables."""
    return quality.code_case_collisions([_history(spark, tables_dir), _inbound(spark, tables_dir)])


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-code shift of the reading distribution from training to scoring."""
    return quality.feature_drift(_history(spark, tables_dir), _inbound(spark, tables_dir))


def unseen_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of scoring data compared with the training spec's codes."""
    history = _history(spark, tables_dir)
    spec = features.fit_feature_spec(history)
    spec_codes = spark.createDataFrame([(c,) for c in spec.codes], "code string")
    return quality.unseen_codes(history, _inbound(spark, tables_dir), spec_codes)


def approx_patients_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per observation code."""
    return quality.approx_patients_per_code(_history(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated percentiles of the usable readings per code."""
    return quality.approx_value_quantiles(_history(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five training readings under a total order of all columns."""
    return preview.preview_rows(_history(spark, tables_dir))


def latest_prediction_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's most recent prediction for each patient."""
    return predictions.latest_prediction_per_patient(_scores(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published probabilities per model in ten equal-width bands."""
    return predictions.score_distribution(_scores(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated deciles of each model's published probabilities."""
    return predictions.approx_score_quantiles(_scores(spark, tables_dir))


def prediction_outcome_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier predictions checked against outcomes recorded since, per model."""
    return predictions.prediction_outcome_eval(_scores(spark, tables_dir), _inbound(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probabilities beside the readmission rates observed later."""
    return predictions.score_calibration(_scores(spark, tables_dir), _inbound(spark, tables_dir))


def readmission_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission rate of the training patients per diagnosed condition."""
    return predictions.readmission_by_condition(_history(spark, tables_dir))


def vital_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest value and daily trend of each patient's vitals."""
    return trends.vital_trends(_history(spark, tables_dir))


def rescore_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting patients with readings that no score has seen."""
    return waiting.rescore_backlog(_inbound(spark, tables_dir), _scores(spark, tables_dir))


def care_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting patients currently expected back, for the care teams."""
    return waiting.care_worklist(_inbound(spark, tables_dir), _scores(spark, tables_dir))


def patient_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each patient, and from when until when."""
    return versions.patient_versions(_history(spark, tables_dir).unionByName(_inbound(spark, tables_dir)))
