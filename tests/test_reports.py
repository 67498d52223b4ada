"""Each report against its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from vitalis.operators import quality
from vitalis.plans import reports
from vitalis.plans import reports_sql as sql

CASES = [
    (reports.observation_stats, sql.OBSERVATION_STATS_SQL),
    (reports.distinct_demographics, sql.DISTINCT_DEMOGRAPHICS_SQL),
    (reports.distinct_labels, sql.DISTINCT_LABELS_SQL),
    (reports.join_label_demographics, sql.JOIN_LABEL_DEMOGRAPHICS_SQL),
    (reports.feature_spec, sql.FEATURE_SPEC_SQL),
    (reports.label_cohorts, sql.LABEL_COHORTS_SQL),
    (reports.patients_without_readings, sql.PATIENTS_WITHOUT_READINGS_SQL),
    (reports.train_test_split, sql.TRAIN_TEST_SPLIT_SQL),
    (reports.conflicting_demographics, sql.CONFLICTING_DEMOGRAPHICS_SQL),
    (reports.conflicting_labels, sql.CONFLICTING_LABELS_SQL),
    (reports.reading_quality_profile, sql.READING_QUALITY_PROFILE_SQL),
    (reports.duplicate_readings, sql.DUPLICATE_READINGS_SQL),
    (reports.resent_readings, sql.RESENT_READINGS_SQL),
    (reports.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE_SQL),
    (reports.code_case_collisions, sql.CODE_CASE_COLLISIONS_SQL),
    (reports.feature_drift, sql.FEATURE_DRIFT_SQL),
    (reports.unseen_codes, sql.UNSEEN_CODES_SQL),
    (reports.preview_rows, sql.PREVIEW_ROWS_SQL),
    (reports.latest_prediction_per_patient, sql.LATEST_PREDICTION_PER_PATIENT_SQL),
    (reports.score_distribution, sql.SCORE_DISTRIBUTION_SQL),
    (reports.prediction_outcome_eval, sql.PREDICTION_OUTCOME_EVAL_SQL),
    (reports.score_calibration, sql.SCORE_CALIBRATION_SQL),
    (reports.readmission_by_condition, sql.READMISSION_BY_CONDITION_SQL),
]


@pytest.mark.parametrize("plan,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, plan, reference, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches(plan(spark, tables_dir), tables_dir, reference)


def test_only_repeated_rows_are_shuffled_whole(spark):
    # Made-up readings: three of them twice, and the hashes too many to broadcast.
    once = spark.range(3000).select("id", F.concat(F.lit("code"), "id").alias("code"))
    rows = once.unionByName(once.where("id < 3"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality._repeated_candidates(rows, ["id", "code"])
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert 6 <= found.count() < 60
        assert found.groupBy("id", "code").count().where("count > 1").count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_duplicates_do_not_shuffle_every_reading(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reports.duplicate_readings(spark, sf0001)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert_matches(found, sf0001, sql.DUPLICATE_READINGS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
