"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from vitalis.plans import reports
from vitalis.sources.tables import read_table


def _rank_ok(sorted_values, value, q, slack=0.01):
    """True when `value` is one of the values and some rank it spans lies
    within slack * n of q * n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    return lo - slack * n <= target <= hi + slack * n


def test_approx_patients_per_code_within_five_percent(spark, sf001):
    h = read_table(spark, sf001, "vitals_history")
    exact = {
        r[0]: r[1]
        for r in h.where(F.col("OBSERVATION_CODE").isNotNull())
        .groupBy("OBSERVATION_CODE")
        .agg(F.count_distinct("PATIENT_NUM"))
        .collect()
    }
    got = {r[0]: r[1] for r in reports.approx_patients_per_code(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n


def test_approx_value_quantiles_rank_bound(spark, sf001):
    h = read_table(spark, sf001, "vitals_history")
    usable = h.where(
        F.col("PATIENT_NUM").isNotNull() & F.col("OBSERVATION_CODE").isNotNull()
        & F.col("OBSV_VALUE_NUMERIC").isNotNull() & ~F.isnan("OBSV_VALUE_NUMERIC")
    )
    values = {}
    for code, v in usable.select("OBSERVATION_CODE", "OBSV_VALUE_NUMERIC").collect():
        values.setdefault(code, []).append(v)
    got = reports.approx_value_quantiles(spark, sf001).collect()
    assert {(r[0], r[1]) for r in got} == {(c, q) for c in values for q in (0.01, 0.25, 0.5, 0.75, 0.99)}
    for code, q, v in got:
        assert _rank_ok(sorted(values[code]), v, q)


def test_approx_score_quantiles_rank_bound(spark, odd):
    scores = read_table(spark, odd, "readmission_scores").where(F.col("probability").isNotNull())
    values = {}
    for m, p in scores.select("MODEL_ID", "probability").collect():
        values.setdefault(m, []).append(p)
    got = reports.approx_score_quantiles(spark, odd).collect()
    assert len(got) == 9 * len(values)
    for model, q, v in got:
        assert _rank_ok(sorted(values[model]), v, q)
