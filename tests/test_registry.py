"""Registry, pointer and the registry queries."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from tests.oracle import assert_matches
from vitalis.operators import registry as reg
from vitalis.plans import io
from vitalis.plans import registry as plans
from vitalis.plans.registry_sql import (
    MODELS_BY_NAME_SQL,
    POINTER_DRIFT_CHECK_SQL,
    PUBLISH_LATEST_MODEL_SQL,
    PUBLISH_PREDICTIONS_SQL,
    RESOLVE_LATEST_MODEL_SQL,
)
from vitalis.schema import POINTER_SCHEMA, REGISTRY_SCHEMA
from vitalis.sources.warehouse import AppendOnlyTable

WHEN = datetime(2026, 11, 2, 8, 0, 0, tzinfo=timezone.utc)


def test_register_resolve_publish(spark):
    table = AppendOnlyTable(spark, os.path.join(tempfile.mkdtemp(prefix="vitalis-reg-"), "registry"))
    table.append(spark.createDataFrame([], REGISTRY_SCHEMA))
    long_id = "x" * 300
    for name, model_id in [("Other", "other-1"), ("Readmission", "model-1"), ("Readmission", long_id)]:
        table.append(reg.registry_entry(spark, table.read(), name, model_id, f"{name} classifier", None, None, WHEN))
    rows = {r["MODEL_ID"]: r for r in table.read().collect()}
    assert rows[long_id]["VERSION"] == 2 and rows["model-1"]["VERSION"] == 1 and rows["other-1"]["VERSION"] == 1
    assert rows[long_id]["DISPLAY_NAME"] == "Readmission classifier 1102_08:00:00_UTC"
    pointer = reg.latest_model_per_name(table.read())
    assert reg.resolve_latest_model(pointer, "Readmission") == long_id
    assert reg.resolve_latest_model(pointer, "Other") == "other-1"
    with pytest.raises(reg.UnknownModelError):
        reg.resolve_latest_model(pointer, "readmission")


def test_resolve_rejects_disagreeing_pointer_rows(spark):
    pointer = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", "2"), ("B", "3")], POINTER_SCHEMA)
    assert reg.resolve_latest_model(pointer, "A") == "1"
    with pytest.raises(reg.AmbiguousModelError):
        reg.resolve_latest_model(pointer, "B")


def test_next_version_on_the_given_registry(spark, sf001):
    out = plans.register_model(spark, sf001, registered_at=WHEN)
    new = [r for r in out.collect() if r["DISPLAY_NAME"].endswith("1102_08:00:00_UTC") and r["VERSION"] == 13]
    assert len(new) == 1 and new[0]["MODEL_NAME"] == "Readmission"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_registry_queries_match_reference_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches(plans.publish_latest_model(spark, tables_dir), tables_dir, PUBLISH_LATEST_MODEL_SQL)
    assert_matches(plans.models_by_name(spark, tables_dir), tables_dir, MODELS_BY_NAME_SQL)
    assert_matches(plans.pointer_drift_check(spark, tables_dir), tables_dir, POINTER_DRIFT_CHECK_SQL)
    assert_matches(plans.resolve_latest_model(spark, tables_dir), tables_dir, RESOLVE_LATEST_MODEL_SQL)
    assert_matches(io.publish_predictions(spark, tables_dir), tables_dir, PUBLISH_PREDICTIONS_SQL)


def test_models_by_name_filter_reaches_the_scan(spark, sf001):
    plan = plans.models_by_name(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(MODEL_NAME), EqualTo(MODEL_NAME,Readmission)]" in plan
