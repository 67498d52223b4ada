"""The feature plan's intermediate steps, each runnable on its own.

Every step reads the training readings of a tables directory and returns
what that step of `patient_features` produces, so each stage can be
inspected (and checked) separately. They share the operators the full plan
uses; nothing here is a second implementation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.operators import features
from vitalis.operators.features import STAT_ORDER, FeatureColumn
from vitalis.schema import DEFAULT_ROLES
from vitalis.sources.tables import read_table
from vitalis.workspace import materialize


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vitals_history")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, age and gender of every reading: the demographics projection."""
    r = DEFAULT_ROLES
    return _history(spark, tables_dir).select(r.key, r.age, r.gender)


def rename_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long statistics under their feature names, one row per
    (patient, code): OBS_MIN, OBS_MAX, OBS_MEAN, OBS_std."""
    r = DEFAULT_ROLES
    stats = features.observation_stats(_history(spark, tables_dir))
    return stats.select(r.key, r.code, "OBS_MIN", "OBS_MAX", "OBS_MEAN", "OBS_std")


def _all_pivot_columns(spark: SparkSession, tables_dir: str):
    stats = materialize(features.observation_stats(_history(spark, tables_dir)))
    return stats, features.fit_feature_spec(None, stats=stats, exclude="")


def _column_frame(spark: SparkSession, cols: list[FeatureColumn]) -> DataFrame:
    return spark.createDataFrame([(c.stat, c.code, c.name) for c in cols], "stat string, code string, column_name string")


def flatten_pivot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pivoted (statistic, code) column with its flat name, before the
    name-based exclusion: stat, code, column_name in output order."""
    _, spec = _all_pivot_columns(spark, tables_dir)
    return _column_frame(spark, spec.columns)


def drop_empty_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(statistic, code) columns the pivot drops because no patient has a
    value for them, such as std of a code read at most once per patient."""
    _, spec = _all_pivot_columns(spark, tables_dir)
    kept = set(spec.columns)
    codes = (
        _history(spark, tables_dir)
        .where(F.col(DEFAULT_ROLES.key).isNotNull() & F.col(DEFAULT_ROLES.code).isNotNull())
        .select(DEFAULT_ROLES.code)
        .distinct()
        .collect()
    )
    dropped = [
        FeatureColumn(s, c) for s in STAT_ORDER for c in sorted(r[0] for r in codes) if FeatureColumn(s, c) not in kept
    ]
    return _column_frame(spark, dropped)


def exclude_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted columns left out because their name contains the exclusion
    text (a guard against outcome-like codes)."""
    _, spec = _all_pivot_columns(spark, tables_dir)
    return _column_frame(spark, [c for c in spec.columns if features.DEFAULT_EXCLUDE in c.name])


def pivot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per patient with a usable reading: key, then every non-empty
    OBS_ column (exclusion not yet applied), null where the patient has no
    value."""
    stats, spec = _all_pivot_columns(spark, tables_dir)
    return features.named_features(features.patient_values(stats, spec), spec, missing=None)


def join_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and demographic pairs joined to the wide statistics, before
    missing cells are filled: patients with no usable reading drop out."""
    readings = _history(spark, tables_dir)
    stats = materialize(features.observation_stats(readings))
    spec = features.fit_feature_spec(readings, stats=stats)
    joined = features.join_label_demographics(readings).join(features.patient_values(stats, spec), spec.roles.key)
    return features.named_features(joined, spec, missing=None)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined feature rows with every missing cell filled: 0 for
    numbers, "0" for gender (the full feature matrix)."""
    return features.patient_features(_history(spark, tables_dir))


def drop_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix without the patient key, as a model consumes it."""
    feats, spec = features.labelled_feature_rows(_history(spark, tables_dir))
    return features.named_features(feats.drop(spec.roles.key), spec)
