"""Golden cases for the feature plan, and its laws on random input."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import as_sorted, readings
from vitalis.operators import features

NAN = float("nan")

# Made-up readings covering the edge cases of the feature plan.
GOLDEN = [
    (1, 70, "F", "HR", 60.0, 1),
    (1, 70, "F", "HR", 80.0, 1),
    (1, 70, "F", "HR", 100.0, 1),
    (1, 70, "F", "TEMP", 37.0, 1),
    (2, 55, "M", "HR", 72.0, 0),
    (2, 55, "M", "HR", None, 0),
    (2, 55, "M", "HR", NAN, 0),
    (2, 55, "M", "BP_READING", 120.0, 0),
    (3, 40, "F", "HR", None, 0),
    (4, 64, "M", "HR", 90.0, 0),
    (4, 65, "M", "HR", 90.0, 1),
    (5, None, None, "TEMP", 38.0, None),
    (6, 30, "F", "READMIT", 1.0, 1),
    (7, 50, "M", None, 99.0, 0),
    (None, 45, "F", "HR", 75.0, 0),
    (8, 61, "F", "GLUCOSE", None, 0),
    (8, 61, "F", "HR", 66.0, 0),
]

GOLDEN_COLUMNS = [
    "PATIENT_NUM", "READMISSION_FLG", "AGE", "GENDER_NAME",
    "OBS_MAX_HR", "OBS_MAX_TEMP", "OBS_MEAN_HR", "OBS_MEAN_TEMP", "OBS_MIN_HR", "OBS_MIN_TEMP", "OBS_std_HR",
]

GOLDEN_ROWS = [
    (1, 1, 70, "F", 100.0, 37.0, 80.0, 37.0, 60.0, 37.0, 20.0),
    (2, 0, 55, "M", 72.0, 0.0, 72.0, 0.0, 72.0, 0.0, 0.0),
    (4, 0, 64, "M", 90.0, 0.0, 90.0, 0.0, 90.0, 0.0, 0.0),
    (4, 0, 65, "M", 90.0, 0.0, 90.0, 0.0, 90.0, 0.0, 0.0),
    (4, 1, 64, "M", 90.0, 0.0, 90.0, 0.0, 90.0, 0.0, 0.0),
    (4, 1, 65, "M", 90.0, 0.0, 90.0, 0.0, 90.0, 0.0, 0.0),
    (5, 0, 0, "0", 0.0, 38.0, 0.0, 38.0, 0.0, 38.0, 0.0),
    (6, 1, 30, "F", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (8, 0, 61, "F", 66.0, 0.0, 66.0, 0.0, 66.0, 0.0, 0.0),
]


def test_patient_features_golden(spark):
    out = features.patient_features(readings(spark, GOLDEN))
    assert out.columns == GOLDEN_COLUMNS
    assert as_sorted(out) == sorted(GOLDEN_ROWS, key=repr)


def test_spec_order_and_exclusions(spark):
    spec = features.fit_feature_spec(readings(spark, GOLDEN))
    assert spec.names == GOLDEN_COLUMNS[4:]


def test_inference_features_align_to_training_spec(spark):
    spec = features.fit_feature_spec(readings(spark, GOLDEN))
    scoring = readings(
        spark,
        [(11, 48, "X", "HR", 70.0), (11, 48, "X", "HR", 74.0), (11, 48, "X", "HR", 78.0), (12, 80, "F", "SPO2", 95.0)],
        ["PATIENT_NUM", "AGE", "GENDER_NAME", "OBSERVATION_CODE", "OBSV_VALUE_NUMERIC"],
    )
    out = features.inference_features(scoring, spec)
    assert out.columns == ["PATIENT_NUM", "AGE", "GENDER_NAME"] + GOLDEN_COLUMNS[4:]
    assert as_sorted(out) == [
        (11, 48, "X", 78.0, 0.0, 74.0, 0.0, 70.0, 0.0, 4.0),
        (12, 80, "F", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_codes_differing_in_case_or_holding_dots_stay_separate(spark):
    rows = [(1, 50, "F", "a.b", 1.0, 0), (1, 50, "F", "hr", 2.0, 0), (1, 50, "F", "HR", 3.0, 0)]
    out = features.patient_features(readings(spark, rows))
    names = out.columns[4:]
    assert names == ["OBS_MAX_HR", "OBS_MAX_a.b", "OBS_MAX_hr_2", "OBS_MEAN_HR", "OBS_MEAN_a.b", "OBS_MEAN_hr_2",
                     "OBS_MIN_HR", "OBS_MIN_a.b", "OBS_MIN_hr_2"]
    row = out.collect()[0]
    assert list(row)[4:] == [3.0, 1.0, 2.0, 3.0, 1.0, 2.0, 3.0, 1.0, 2.0]


def test_exclusion_text_is_a_parameter(spark):
    out = features.patient_features(readings(spark, GOLDEN), exclude="TEMP")
    assert "OBS_MAX_BP_READING" in out.columns and "OBS_MAX_TEMP" not in out.columns


values = st.one_of(st.none(), st.just(NAN), st.floats(-1e3, 1e3, allow_nan=False).map(lambda v: round(v, 3)))
rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["HR", "hr", "O2.FLOW", None]), values),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_stats_match_brute_force_and_ignore_partitioning(spark, rows):
    df = readings(spark, rows, ["PATIENT_NUM", "OBSERVATION_CODE", "OBSV_VALUE_NUMERIC"])
    got = {(r[0], r[1]): tuple(r[2:]) for r in features.observation_stats(df.repartition(3)).collect()}
    want = {}
    for key, code, v in rows:
        if key is None or code is None:
            continue
        want.setdefault((key, code), [])
        if v is not None and not math.isnan(v):
            want[(key, code)].append(v)
    assert set(got) == set(want)
    for k, vals in want.items():
        n, lo, hi, mean, std = got[k]
        assert n == len(vals)
        if not vals:
            assert (lo, hi, mean, std) == (None, None, None, None)
            continue
        assert lo == min(vals) and hi == max(vals)
        assert math.isclose(mean, sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-9)
        assert lo - 1e-9 <= mean <= hi + 1e-9
        if len(vals) == 1:
            assert std is None
        else:
            m = sum(vals) / len(vals)
            expect = math.sqrt(sum((x - m) ** 2 for x in vals) / (len(vals) - 1))
            assert math.isclose(std, expect, rel_tol=1e-6, abs_tol=1e-6)


def test_feature_plan_has_no_python_udf_or_cartesian_product(spark, sf001):
    from vitalis.plans import reports

    plan = reports.patient_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_used_columns(spark, sf001):
    from vitalis.plans import reports

    plan = reports.observation_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<PATIENT_NUM:bigint,OBSERVATION_CODE:string,OBSV_VALUE_NUMERIC:double>" in plan
    assert "PushedFilters: [IsNotNull(PATIENT_NUM), IsNotNull(OBSERVATION_CODE)]" in plan


def test_whole_table_features_keep_every_patient_with_a_usable_reading(spark, sf001):
    from vitalis.plans import reports
    from vitalis.sources.tables import read_table

    out = reports.patient_features(spark, sf001)
    raw = read_table(spark, sf001, "vitals_history")
    usable = raw.where(
        F.col("PATIENT_NUM").isNotNull() & F.col("OBSERVATION_CODE").isNotNull()
        & F.col("OBSV_VALUE_NUMERIC").isNotNull() & ~F.isnan("OBSV_VALUE_NUMERIC")
    )
    assert out.select("PATIENT_NUM").distinct().count() == usable.select("PATIENT_NUM").distinct().count()


def brute_force_features(rows):
    """The feature matrix computed row by row in plain Python."""
    usable = {}
    demo, labels = set(), set()
    for key, age, gender, code, value, label in rows:
        demo.add((key, age, gender))
        labels.add((key, label))
        if key is None or code is None:
            continue
        if value is not None and not math.isnan(value):
            usable.setdefault((key, code), []).append(value)

    def stats(vals):
        m = sum(vals) / len(vals)
        sd = math.sqrt(sum((x - m) ** 2 for x in vals) / (len(vals) - 1)) if len(vals) > 1 else None
        return {"MAX": max(vals), "MEAN": m, "MIN": min(vals), "std": sd}

    per = {k: stats(v) for k, v in usable.items()}
    codes = sorted({c for _, c in per})
    columns = [
        (s, c)
        for s in ("MAX", "MEAN", "MIN", "std")
        for c in codes
        if any(per[k][s] is not None for k in per if k[1] == c) and "READ" not in f"OBS_{s}_{c}"
    ]
    with_row = {k for k, _ in per}
    out = []
    for key, label in labels:
        if key is None or key not in with_row:
            continue
        for k2, age, gender in demo:
            if k2 != key:
                continue
            feats = [per.get((key, c), {}).get(s) for s, c in columns]
            out.append(
                (key, label if label is not None else 0, age if age is not None else 0, gender if gender is not None else "0")
                + tuple(0.0 if v is None else v for v in feats)
            )
    names = [f"OBS_{s}_{c}" for s, c in columns]
    return names, out


def test_features_match_brute_force(spark, sf001, odd):
    from vitalis.plans import reports
    from vitalis.sources.tables import read_table

    six = ["PATIENT_NUM", "AGE", "GENDER_NAME", "OBSERVATION_CODE", "OBSV_VALUE_NUMERIC", "READMISSION_FLG"]
    for tables in (sf001, odd):
        raw = [tuple(r) for r in read_table(spark, tables, "vitals_history").select(*six).collect()]
        rows = [(k, a, g, c, v, lab) for k, a, g, c, v, lab in raw]
        names, want = brute_force_features(rows)
        got_df = reports.patient_features(spark, tables)
        # Of two codes that differ only in case, the later one's columns are numbered.
        seen = set()
        names = [f"{n}_2" if n.lower() in seen or seen.add(n.lower()) else n for n in names]
        assert got_df.columns == ["PATIENT_NUM", "READMISSION_FLG", "AGE", "GENDER_NAME"] + names
        got = sorted((tuple(r) for r in got_df.collect()), key=lambda r: r[:4])
        want = sorted(want, key=lambda r: r[:4])
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:4] == w[:4]
            assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(g[4:], w[4:]))


def test_feature_matrix_can_be_stored(spark, sf0001, scratch):
    """`HR` and `hr` are two codes, and Spark stores no two such column names."""
    matrix = features.patient_features(spark.read.parquet(f"{sf0001}/vitals_history.parquet"))
    assert "OBS_MAX_HR" in matrix.columns and "OBS_MAX_hr_2" in matrix.columns
    matrix.write.parquet(f"{scratch}/matrix")
    assert spark.read.parquet(f"{scratch}/matrix").columns == matrix.columns
