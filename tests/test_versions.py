"""What was known of patients, and what leaves the hospital of it."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.helpers import readings
from tests.oracle import assert_matches
from vitalis.operators.release import research_extract
from vitalis.operators.versions import patient_versions
from vitalis.plans import io, reports
from vitalis.plans import reports_sql as sql

START = datetime(2025, 3, 1, 8, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_versions_match_their_reference(spark, request, name):
    tables = request.getfixturevalue(name)
    assert_matches(reports.patient_versions(spark, tables), tables, sql.PATIENT_VERSIONS_SQL)


def test_versions_hold_across_days_and_gaps(spark):
    hours = lambda n: START + timedelta(hours=n)
    columns = ["PATIENT_NUM", "AGE", "RESIDENCE", "MEASURED_AT"]
    # Made-up readings: the residence is first known on the second day, and the age changes on the fourth.
    rows = [(1, 40, None, hours(0)), (1, None, None, hours(1)), (1, None, "B", hours(24)), (1, None, "A", hours(24)),
            (1, 40, "B", hours(48)), (1, 41, None, hours(72)), (1, 40, None, hours(73)), (1, 9, None, None), (None, 9, None, hours(0))]
    found = [tuple(r)[1:5] + (r.RESIDENCE,) for r in patient_versions(readings(spark, rows + rows, columns)).orderBy("version").collect()]
    at = [hours(n).replace(tzinfo=None) for n in (0, 72, 73)]
    assert found == [(1, at[0], at[1], 40, "B"), (2, at[1], at[2], 41, "B"), (3, at[2], None, 40, "B")]


def test_extract_hides_patients_and_keeps_their_intervals(spark):
    columns = ["PATIENT_NUM", "AGE", "GENDER_NAME", "PATIENT_NAME", "CONDITION", "ONSET_DATE", "MEASURED_AT", "OBSV_VALUE_NUMERIC"]
    # Made-up patients: 1 to 3 share age group, gender and condition, 4 is alone.
    rows = [(k, 95 + k, "F", f"Name {k}", " Asthma; note", date(2025, 1, 2), START + timedelta(days=d, hours=k), float(10 * k + d))
            for k in (1, 2, 3) for d in (0, 5)] + [(4, 30, None, "Name 4", ";", None, None, 40.0), (None, 30, None, "x", None, None, START, 1.0)]
    table = readings(spark, rows, columns)
    found = {r.OBSV_VALUE_NUMERIC: r for r in research_extract(table, "secret" * 20, k=3).collect()}
    digest = lambda text: hmac.new(b"secret" * 20, text.encode(), hashlib.sha256).hexdigest()
    assert len(found) == 7
    for k in (1, 2, 3):
        first, later = found[10.0 * k], found[10.0 * k + 5]
        days = timedelta(days=1 + int(digest(f"days:{k}")[:12], 16) % 365)
        assert first.pseudonym == later.pseudonym == digest(f"patient:{k}")
        assert (first.age_group, first.GENDER_NAME, first.condition) == (90, "F", "asthma")
        assert first.ONSET_DATE == date(2025, 1, 2) - days
        assert first.MEASURED_AT == (START + timedelta(hours=k) - days).replace(tzinfo=None)
        assert later.MEASURED_AT - first.MEASURED_AT == timedelta(days=5)
    alone = found[40.0]
    assert (alone.age_group, alone.GENDER_NAME, alone.condition, alone.MEASURED_AT) == (None,) * 4
    assert {r.age_group for r in research_extract(table, "s", k=4).collect()} == {None}


def test_written_extract_holds_every_reading(spark, odd):
    extract = io.research_extract(spark, odd)
    tables = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("vitals_history", "vitals_inbound")]
    assert extract.count() == sum(t.where("PATIENT_NUM is not null").count() for t in tables)
    patients = tables[0].select("PATIENT_NUM").union(tables[1].select("PATIENT_NUM")).where("PATIENT_NUM is not null")
    assert extract.select("pseudonym").distinct().count() == patients.distinct().count()
