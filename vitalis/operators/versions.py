"""The dated history of what is known about each patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.columns import utc_date
from vitalis.schema import AGE, GENDER, KEY, MEASURED_AT

ATTRIBUTES = (AGE, GENDER, "PATIENT_NAME", "RESIDENCE", "CONDITION", "ONSET_DATE")


def patient_versions(readings: DataFrame) -> DataFrame:
    """One row for each time span in which all that is known of a patient stays
    the same: version (from 1), valid_from, valid_to (null for the last) and the
    attributes.

    Of several values measured at one time the greatest counts. Where none was
    measured, the last known one holds on, and before any is known the first.
    Readings without a patient or time are left out.

    A patient's times are worked through day by day, each day starting from what
    was known before it. So a patient with a large share of all readings fills
    no task: only days, of which there are few, are put in order per patient."""
    times = (
        readings.where(F.col(KEY).isNotNull() & F.col(MEASURED_AT).isNotNull())
        .groupBy(KEY, F.col(MEASURED_AT).alias("valid_from")).agg(*[F.max(a).alias(a) for a in ATTRIBUTES])
        .withColumn("day", utc_date("valid_from"))
    )
    in_day = Window.partitionBy(KEY, "day").orderBy("valid_from")
    known = times.join(_known_before(times), [KEY, "day"]).select(
        KEY, "day", "valid_from", "before", "is_first_day",
        F.struct(*[F.coalesce(F.last(a, ignorenulls=True).over(in_day), F.col("before")[a]).alias(a) for a in ATTRIBUTES]).alias("now"),
    )
    previous = F.lag("now").over(in_day)
    changed = known.select(
        "*", F.when(previous.isNotNull(), ~previous.eqNullSafe(F.col("now")))
        .otherwise(F.col("is_first_day") | ~F.col("before").eqNullSafe(F.col("now"))).alias("changed"),
    )
    return _numbered(changed.where("changed").select(KEY, "day", "valid_from", "now"))


def _known_before(times: DataFrame) -> DataFrame:
    """Per patient and day: what was known `before` it, or else first became
    known, and whether the patient has no earlier day."""
    def known(pick, name: str) -> Column:
        return pick(F.when(F.col(name).isNotNull(), F.struct("valid_from", name)))[name]

    days = times.groupBy(KEY, "day").agg(
        *[known(F.max, a).alias(f"last_{a}") for a in ATTRIBUTES], *[known(F.min, a).alias(f"first_{a}") for a in ATTRIBUTES]
    )
    by_day = Window.partitionBy(KEY).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    always = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = [
        F.coalesce(F.last(f"last_{a}", ignorenulls=True).over(earlier), F.first(f"first_{a}", ignorenulls=True).over(always)).alias(a)
        for a in ATTRIBUTES
    ]
    return days.select(KEY, "day", F.struct(*before).alias("before"), (F.row_number().over(by_day) == 1).alias("is_first_day"))


def _numbered(starts: DataFrame) -> DataFrame:
    """Versions from the times at which they start."""
    by_day = Window.partitionBy(KEY).orderBy("day")
    days = starts.groupBy(KEY, "day").agg(F.count("*").alias("n"), F.min("valid_from").alias("first")).select(
        KEY, "day",
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(by_day).alias("next"),
    )
    in_day = Window.partitionBy(KEY, "day").orderBy("valid_from")
    return starts.join(days, [KEY, "day"]).select(
        KEY,
        (F.col("earlier") + F.row_number().over(in_day)).cast("int").alias("version"),
        "valid_from",
        F.coalesce(F.lead("valid_from").over(in_day), "next").alias("valid_to"),
        *[F.col("now")[a].alias(a) for a in ATTRIBUTES],
    )
