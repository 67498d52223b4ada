"""Trends of vitals over time, against a fit in plain Python."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta, timezone

from tests.helpers import readings
from vitalis.operators.trends import vital_trends

COLUMNS = ["PATIENT_NUM", "OBSERVATION_CODE", "OBSV_VALUE_NUMERIC", "MEASURED_AT", "LOADED_AT"]
START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def made_up(shift=timedelta()):
    draw = random.Random(3)
    rows = []
    for _ in range(400):
        at = START + timedelta(seconds=draw.choice([0, 60, 3600, 86_400, draw.randint(0, 10**7)])) + shift
        rows.append((draw.randint(1, 12), draw.choice(["HR", "hr", "TEMP"]), draw.choice([37.0, 40.0, draw.random()]), at, START))
    # Stored again later, unusable, and measured at no known time.
    return rows + [(*r[:4], START + timedelta(days=1)) for r in rows[:50]] + [
        (1, "HR", None, START, START), (1, "HR", float("nan"), START, START), (1, "HR", 1.0, None, START), (None, "HR", 1.0, START, START),
        (90, "HR", 5.0, START + shift, START), (90, "HR", 7.0, START + shift, START),
        (91, "HR", 5.0, START + shift, START), (91, "HR", 5.0, START + shift + timedelta(days=2), START),
    ]


def fitted(rows):
    groups = {}
    for key, code, value, at, _ in rows:
        if key is not None and value is not None and value == value and at is not None:
            groups.setdefault((key, code), set()).add((at, value))
    for group, found in groups.items():
        first, last = min(found)[0], max(found)[0]
        at = lambda t: statistics.mean(sorted(v for u, v in found if u == t))
        days = [(t - first).total_seconds() / 86_400 for t, _ in sorted(found)]
        slope = statistics.linear_regression(days, [v for _, v in sorted(found)]).slope if first < last else None
        yield group, (len(found), first.replace(tzinfo=None), last.replace(tzinfo=None), at(first), at(last), slope)


def test_trends_match_a_plain_fit_and_ignore_when_it_was(spark):
    slopes = []
    for shift in (timedelta(), timedelta(days=3650, microseconds=7)):
        rows = made_up(shift)
        got = {(r[0], r[1]): tuple(r[2:]) for r in vital_trends(readings(spark, rows, COLUMNS).repartition(5)).collect()}
        want = dict(fitted(rows))
        assert set(got) == set(want)
        for group, (*plain, slope) in want.items():
            assert all(a == b if not isinstance(b, float) else abs(a - b) < 1e-9 for a, b in zip(got[group], plain))
            assert got[group][-1] is None if slope is None else abs(got[group][-1] - slope) <= 1e-7 * max(1, abs(slope))
        assert got[90, "HR"][-1] is None and got[90, "HR"][3] == 6.0 and got[91, "HR"][-1] == 0
        slopes.append({group: row[-1] for group, row in got.items()})
    assert all(a == b or abs(a - b) <= 1e-7 * max(1, abs(a)) for a, b in zip(slopes[0].values(), map(slopes[1].get, slopes[0])))
