"""Physical-plan checks: joins and shuffle shape."""

from __future__ import annotations

from vitalis.operators import quality
from vitalis.sources import csv_export
from vitalis.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_headers_join_by_file_name(spark, sf001):
    rows, _ = csv_export.parse_export(read_table(spark, sf001, "vitals_export"))
    plan = _plan(rows)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_duplicate_report_filters_by_hashes(spark, sf001):
    plan = _plan(quality.duplicate_readings(read_table(spark, sf001, "vitals_history")))
    assert "xxhash64" in plan and "LeftSemi" in plan


def test_patient_values_shuffle_the_statistics_once(spark, sf001):
    from vitalis.operators import features

    h = read_table(spark, sf001, "vitals_history")
    stats = features.observation_stats(h)
    spec = features.fit_feature_spec(h, stats=stats)
    plan = _plan(features.patient_values(stats, spec))
    # One exchange for the statistics (key, code) and one for the patients (key).
    assert plan.count("Exchange hashpartitioning") == 2


def test_few_arrivals_are_matched_before_the_target_is_shuffled(spark, sf001, tmp_path):
    from tests.helpers import readings
    from vitalis.operators.ingest import new_readings

    target = read_table(spark, sf001, "vitals_history")
    readings(spark, [(1, 50, "F", "HR", 70.0, 1)]).write.parquet(f"{tmp_path}/arrivals")
    plan = _plan(new_readings(target, spark.read.parquet(f"{tmp_path}/arrivals"), ["LOADED_AT"]))
    target_scan = plan.index("vitals_history.parquet")
    above_target = [line for line in plan[:target_scan].splitlines() if "Join" in line or "Exchange" in line]
    assert "BroadcastHashJoin" in above_target[-1] and "LeftSemi" in above_target[-1]
