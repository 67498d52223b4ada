"""How a patient's predicted risk developed from day to day."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.columns import is_usable_value, utc_date
from vitalis.ml.evaluation import score
from vitalis.operators.cohorts import pending_readings
from vitalis.operators.features import VALUES, FeatureSpec, feature_vector, fill_features, patient_values
from vitalis.schema import AGE, CODE, GENDER, KEY, MEASURED_AT, VALUE


def running_stats(readings: DataFrame) -> DataFrame:
    """Statistics per patient, day and code of all usable readings up to the end
    of that day, for each day on which the patient has any; with `n_readings`,
    the patient's readings of all codes until then.

    Readings are summed up per day first, so that what is put in order for a
    patient and code is one row a day, however many readings there are."""
    daily = (
        readings.where(F.col(CODE).isNotNull() & is_usable_value(VALUE)).groupBy(KEY, "day", CODE)
        .agg(F.count(VALUE).alias("n"), F.min(VALUE).alias("low"), F.max(VALUE).alias("high"), F.sum(VALUE).alias("total"),
             F.avg(VALUE).alias("mean"), F.var_pop(VALUE).alias("variance"))
    )
    by_day = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = daily.groupBy(KEY, "day").agg(F.sum("n").alias("n")).select(KEY, "day", F.sum("n").over(by_day).alias("n_readings"))
    # A code keeps its statistics on days without a reading of it.
    grid = days.join(daily.select(KEY, CODE).distinct(), KEY).join(daily, [KEY, "day", CODE], "left")
    so_far = Window.partitionBy(KEY, CODE).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # Distances from the first day's mean keep the digits that squares of large values lose.
    apart = grid.withColumn("apart", F.col("mean") - F.first("mean", ignorenulls=True).over(so_far))
    total = lambda column: F.sum(column).over(so_far)
    n, sums = total(F.col("n")), total(F.col("n") * F.col("apart"))
    squares = total(F.col("n") * (F.col("variance") + F.col("apart") * F.col("apart"))) - sums * sums / n
    return apart.select(
        KEY, "day", CODE, "n_readings",
        n.alias("n_values"),
        F.min("low").over(so_far).alias("OBS_MIN"),
        F.max("high").over(so_far).alias("OBS_MAX"),
        (total(F.col("total")) / n).alias("OBS_MEAN"),
        F.when(n > 1, F.sqrt(F.greatest(squares, F.lit(0.0)) / (n - 1))).alias("OBS_std"),
    ).where("n_values > 0")


def risk_timeline(model: PipelineModel, spec: FeatureSpec, readings: DataFrame) -> DataFrame:
    """Per waiting patient and day with a usable reading: the readings until
    then, the predicted chance of readmission from exactly those, and its change
    since the day before in the list.

    Days are those of measurement in UTC; readings without a time don't count.
    Of several ages and genders known by then, the one with the greatest chance
    applies. Later readings never change earlier days."""
    known = pending_readings(readings).where(F.col(KEY).isNotNull() & F.col(MEASURED_AT).isNotNull()).withColumn("day", utc_date(MEASURED_AT))
    # Each day of a patient is a feature row of its own.
    states = running_stats(known).withColumn(KEY, F.struct(KEY, "day", "n_readings"))
    people = known.groupBy(F.col(KEY).alias("patient"), AGE, GENDER).agg(F.min("day").alias("since"))
    on_day = (F.col(f"{KEY}.{KEY}") == F.col("patient")) & (F.col("since") <= F.col(f"{KEY}.day"))
    rows = fill_features(patient_values(states, spec).join(people, on_day).select(KEY, AGE, GENDER, VALUES), spec, with_label=False)
    scored = score(model, rows.select(KEY, feature_vector(spec).alias("features")), [KEY])
    each = scored.groupBy(KEY).agg(F.max("probability").alias("probability")).select(f"{KEY}.*", "probability")
    before = F.lag("probability").over(Window.partitionBy(KEY).orderBy("day"))
    return each.select(KEY, "day", "n_readings", "probability", (F.col("probability") - before).alias("change"))
