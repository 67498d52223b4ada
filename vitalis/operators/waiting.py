"""Waiting patients: whom to score again, whom to care for, and whose outcome
has become known. A patient waits while no reading carries an outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions.columns import is_usable_value
from vitalis.operators.cohorts import pending_readings
from vitalis.operators.predictions import agreed_outcomes, current_predictions
from vitalis.schema import CODE, KEY, LABEL, LOADED_AT, MEASURED_AT, READINGS_COLUMNS, VALUE
from vitalis.sources.warehouse import CommittedAppends


def rescore_backlog(readings: DataFrame, scores: DataFrame) -> DataFrame:
    """Waiting patients with readings that arrived since they were last scored
    by any model, or who never were: last_scored_at, n_new_readings and
    oldest_new_at.

    A reading sent again arrived the first time."""
    usable = pending_readings(readings).where(F.col(KEY).isNotNull() & F.col(CODE).isNotNull() & is_usable_value(VALUE))
    arrived = usable.groupBy(KEY, CODE, VALUE, MEASURED_AT).agg(F.min(LOADED_AT).alias("arrived_at"))
    scored = scores.groupBy(KEY).agg(F.max("SCORED_AT").alias("last_scored_at"))
    new = arrived.join(scored, KEY, "left").where("last_scored_at is null or arrived_at > last_scored_at")
    return new.groupBy(KEY).agg(
        F.max("last_scored_at").alias("last_scored_at"),
        F.count("*").alias("n_new_readings"),
        F.min("arrived_at").alias("oldest_new_at"),
    )


def _latest_known(name: str) -> Column:
    """The value loaded last that isn't null; the greatest of several."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct(LOADED_AT, name)))[name].alias(name)


def care_worklist(readings: DataFrame, scores: DataFrame) -> DataFrame:
    """Waiting patients whose current prediction is a readmission, with what is
    known of them latest, each column by itself."""
    expected = current_predictions(scores).where("prediction = 1")
    # Few patients are expected back, so the others' readings go before grouping.
    theirs = pending_readings(readings).join(expected.select(KEY), KEY, "left_semi")
    known = theirs.groupBy(KEY).agg(
        *map(_latest_known, ("PATIENT_NAME", "AGE", "RESIDENCE", "CONDITION")), F.max(MEASURED_AT).alias("last_measured_at")
    )
    return known.join(expected, KEY).select(
        KEY, "PATIENT_NAME", "AGE", "RESIDENCE", "CONDITION", "last_measured_at", "probability", "SCORED_AT", "MODEL_ID"
    )


def settled_readings(readings: DataFrame, target: DataFrame) -> DataFrame:
    """Readings of patients whose outcome has become known, with that outcome on
    each, which `target` lacks.

    Rows that differ only in their load time are one reading, loaded the first
    time. Patients with conflicting outcomes aren't settled."""
    settled = agreed_outcomes(readings).select(KEY, "outcome")
    content = [c for c in READINGS_COLUMNS if c != LOADED_AT]
    candidates = readings.drop(LABEL).join(settled.withColumnRenamed("outcome", LABEL), KEY).groupBy(*content).agg(
        F.min(LOADED_AT).alias(LOADED_AT)
    )
    # Only the settled patients' rows of the target can equal a candidate.
    existing = target.select(*content).join(settled, KEY, "left_semi").toDF(*[f"_t_{c}" for c in content])
    same = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in content]
    return candidates.join(existing, same, "left_anti").select(*READINGS_COLUMNS)


def settle_outcomes(readings: DataFrame, target: CommittedAppends) -> DataFrame:
    """Append the settled readings to the training table; returns those added.

    An append counts once it is complete, so after a stop at any point another
    run adds what is missing, and nothing twice."""
    return target.append(settled_readings(readings, target.read()))
