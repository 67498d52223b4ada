"""How each patient's vitals develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.columns import MICROS_PER_DAY, is_usable_value
from vitalis.schema import CODE, KEY, MEASURED_AT, VALUE


def vital_trends(readings: DataFrame) -> DataFrame:
    """Per (patient, code): readings, first and latest time and value, and the
    least-squares slope of the value per day.

    Readings equal in patient, code, value and time are one, however often
    stored. Several values at one time count as their mean for the first and
    latest value, and each for the slope. The slope is null when all readings
    share one time.

    Values measured at one time are gathered first; the slope then comes from
    moments that merge across partitions, so that a patient with a large share
    of all readings fills no task."""
    usable = readings.where(
        F.col(KEY).isNotNull() & F.col(CODE).isNotNull() & F.col(MEASURED_AT).isNotNull() & is_usable_value(VALUE)
    )
    values = usable.groupBy(KEY, CODE, MEASURED_AT).agg(F.sort_array(F.collect_set(VALUE)).alias("values"))
    mean = F.aggregate("values", F.lit(0.0), lambda total, v: total + v) / F.size("values")
    # Days count from each group's first reading: moments of dates would lose the
    # digits that tell readings minutes apart.
    first = values.groupBy(KEY, CODE).agg(F.min(MEASURED_AT).alias("first_at"))
    each = values.join(first, [KEY, CODE]).select(
        KEY, CODE, MEASURED_AT, "first_at", mean.alias("mean"), F.explode("values").alias("value")
    )
    slope = F.regr_slope("value", (F.unix_micros(MEASURED_AT) - F.unix_micros("first_at")) / MICROS_PER_DAY)
    return each.groupBy(KEY, CODE).agg(
        F.count("*").alias("n_readings"),
        F.min("first_at").alias("first_at"),
        F.max(MEASURED_AT).alias("last_at"),
        F.min_by("mean", MEASURED_AT).alias("first_value"),
        F.max_by("mean", MEASURED_AT).alias("last_value"),
        slope.alias("slope_per_day"),
    )
