"""Waiting patients: who is scored again, cared for, and settled."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest

from tests.helpers import readings
from tests.oracle import assert_matches
from vitalis.operators import waiting
from vitalis.plans import io, reports
from vitalis.plans import reports_sql as sql
from vitalis.schema import SCORES_SCHEMA
from vitalis.sources.warehouse import CommittedAppends

DAYS = [datetime(2025, 1, day, tzinfo=timezone.utc) for day in range(1, 10)]
COLUMNS = ["PATIENT_NUM", "OBSERVATION_CODE", "OBSV_VALUE_NUMERIC", "READMISSION_FLG", "CONDITION", "LOADED_AT"]


@pytest.mark.parametrize("name", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query, reference",
    [
        (reports.rescore_backlog, sql.RESCORE_BACKLOG_SQL),
        (reports.care_worklist, sql.CARE_WORKLIST_SQL),
        (io.settle_outcomes, sql.SETTLE_OUTCOMES_SQL),
        (reports.vital_trends, sql.VITAL_TRENDS_SQL),
    ],
)
def test_reports_match_their_reference(spark, request, name, query, reference):
    tables = request.getfixturevalue(name)
    assert_matches(query(spark, tables), tables, reference)


def test_a_reading_sent_again_is_no_work(spark):
    # Made-up readings: patient 1 only has a repeat since day 5, patient 2 a new value.
    rows = [(1, "HR", 60.0, None, None, DAYS[0]), (1, "HR", 60.0, None, None, DAYS[7]),
            (2, "HR", 60.0, None, None, DAYS[0]), (2, "HR", 61.0, None, None, DAYS[7]),
            (3, "HR", 60.0, None, None, DAYS[2]), (4, "HR", 60.0, 1, None, DAYS[7])]
    scores = spark.createDataFrame([(k, "m", DAYS[4], 0, 0.1) for k in (1, 2, 4)], SCORES_SCHEMA)
    found = waiting.rescore_backlog(readings(spark, rows, COLUMNS), scores).collect()
    naive = lambda at: at and at.replace(tzinfo=None)
    assert sorted(tuple(r) for r in found) == [(2, naive(DAYS[4]), 1, naive(DAYS[7])), (3, None, 1, naive(DAYS[2]))]


def test_settling_again_or_after_a_stop_adds_nothing_twice(spark):
    folder = tempfile.mkdtemp(prefix="vitalis-settle-")
    # Made-up readings: patient 1 is settled, 2 has two outcomes, 3 none.
    rows = [(1, "HR", 60.0, None, "x", DAYS[1]), (1, "HR", 60.0, 1, "x", DAYS[0]), (1, "HR", float("nan"), 1, None, DAYS[1]),
            (2, "HR", 60.0, 1, "x", DAYS[1]), (2, "HR", 60.0, 0, "x", DAYS[1]), (3, "HR", 60.0, None, "x", DAYS[1])]
    readings(spark, [(1, "HR", float("nan"), 1, None, DAYS[5]), (9, "HR", 1.0, 0, None, DAYS[5])], COLUMNS).write.parquet(f"{folder}/base")
    target = CommittedAppends(spark, f"{folder}/added", base=[f"{folder}/base"])
    inbound = readings(spark, rows, COLUMNS)
    # An earlier run stopped before its append was complete.
    stopped = waiting.settled_readings(inbound, target.read())
    stopped.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/added/append-0")
    assert target.read().count() == 2
    added = waiting.settle_outcomes(inbound, target).collect()
    assert [(r.PATIENT_NUM, r.READMISSION_FLG, r.LOADED_AT) for r in added] == [(1, 1, DAYS[0].replace(tzinfo=None))]
    assert waiting.settle_outcomes(inbound, target).count() == 0
    assert target.read().count() == 3
