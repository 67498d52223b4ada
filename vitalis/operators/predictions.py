"""Reports over published predictions.

Scoring runs publish one row per (patient, model, run); runs are retried,
so whole rows repeat. Reports pick with grouped aggregates (`max_by` over an
ordering struct instead of a window, so a hot patient costs one buffer per
partition), which exact copies cannot change; only counts of rows
deduplicate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions.columns import count_where, safe_ratio
from vitalis.operators.quality import approx_quantiles
from vitalis.schema import LOADED_AT

SCORE_COLUMNS = ["PATIENT_NUM", "MODEL_ID", "SCORED_AT", "prediction", "probability"]
# Deciles reported per model.
SCORE_QUANTILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _prob_order():
    """Ordering of probabilities, greater first with nulls last."""
    p = F.col("probability")
    return F.struct(p.isNotNull().alias("has"), p.alias("p"))


def latest_prediction_per_patient(scores: DataFrame) -> DataFrame:
    """Per (patient, model): the latest run's prediction, the greater
    prediction then the greater probability on ties, and the run count.

    Exact copies cannot change a maximum or a distinct count, so they need
    no separate deduplication pass."""
    rows = scores.select(*SCORE_COLUMNS)
    order = F.struct(F.col("SCORED_AT"), F.col("prediction"), _prob_order())
    pick = F.struct("SCORED_AT", "prediction", "probability")
    agg = rows.groupBy("PATIENT_NUM", "MODEL_ID").agg(
        F.max_by(pick, order).alias("_best"), F.count_distinct("SCORED_AT").alias("n_runs")
    )
    return agg.select(
        "PATIENT_NUM", "MODEL_ID", "_best.SCORED_AT", "_best.prediction", "_best.probability", "n_runs"
    )


def current_predictions(scores: DataFrame) -> DataFrame:
    """One row per patient: the latest run, then the greatest model id,
    the greater probability (nulls last) and the greater prediction."""
    rows = scores.select(*SCORE_COLUMNS)
    order = F.struct(F.col("SCORED_AT"), F.col("MODEL_ID"), _prob_order(), F.col("prediction"))
    pick = F.struct(*SCORE_COLUMNS[1:])
    agg = rows.groupBy("PATIENT_NUM").agg(F.max_by(pick, order).alias("_best"))
    return agg.select("PATIENT_NUM", *[F.col(f"_best.{c}").alias(c) for c in SCORE_COLUMNS[1:]])


def score_distribution(scores: DataFrame) -> DataFrame:
    """Rows and positive predictions per model and tenth of probability."""
    rows = scores.select(*SCORE_COLUMNS).distinct()
    p = F.col("probability")
    decile = F.when(p.isNull(), F.lit(None).cast("int")).when(p >= 1, F.lit(9)).otherwise(
        F.floor(p * 10).cast("int")
    )
    return rows.groupBy("MODEL_ID", decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_rows"), count_where(F.col("prediction") == 1).alias("n_predicted_1")
    )


def approx_score_quantiles(scores: DataFrame) -> DataFrame:
    """Approximate deciles of each model's probabilities, repeats counted."""
    rows = scores.where(F.col("probability").isNotNull()).select("MODEL_ID", "probability")
    return approx_quantiles(rows, "MODEL_ID", "probability", SCORE_QUANTILES)


def agreed_outcomes(readings: DataFrame, key: str = "PATIENT_NUM", label: str = "READMISSION_FLG") -> DataFrame:
    """Patients whose non-null outcomes all agree, with that outcome and the
    time when it first arrived."""
    agg = readings.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        F.min(label).alias("_lo"), F.max(label).alias("outcome"), F.min(LOADED_AT).alias("arrived_at")
    )
    return agg.where(F.col("_lo") == F.col("outcome")).select(key, "outcome", "arrived_at")


def confusion_metrics(df: DataFrame, label: str, prediction: str, group: list[str] | None = None) -> DataFrame:
    """Confusion counts, accuracy, precision and recall (1 is positive),
    each ratio null when its denominator is 0."""
    y, p = F.col(label), F.col(prediction)
    counts = [
        F.count(F.lit(1)).alias("n"),
        count_where((y == 1) & (p == 1)).alias("tp"),
        count_where((y != 1) & (p == 1)).alias("fp"),
        count_where((y != 1) & (p != 1)).alias("tn"),
        count_where((y == 1) & (p != 1)).alias("fn"),
    ]
    agg = df.groupBy(*group).agg(*counts) if group else df.agg(*counts)
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return agg.select(
        *(group or []),
        "n",
        "tp",
        "fp",
        "tn",
        "fn",
        safe_ratio(tp + tn, n).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
    )


def prediction_outcome_eval(scores: DataFrame, readings: DataFrame) -> DataFrame:
    """Per model: earlier predictions checked against outcomes recorded since.

    Each (patient, model) counts once, with the prediction of its latest
    run (the greater prediction on a tie); patients without an agreed
    outcome are left out.
    """
    rows = scores.select("PATIENT_NUM", "MODEL_ID", "SCORED_AT", "prediction")
    latest = rows.groupBy("PATIENT_NUM", "MODEL_ID").agg(
        F.max_by("prediction", F.struct("SCORED_AT", "prediction")).alias("prediction")
    )
    joined = latest.join(agreed_outcomes(readings), "PATIENT_NUM", "inner")
    return confusion_metrics(joined, "outcome", "prediction", ["MODEL_ID"])


def score_calibration(scores: DataFrame, readings: DataFrame) -> DataFrame:
    """Per model and tenth of probability: the mean predicted probability
    beside the share of patients who were readmitted.

    Only what a model said before the outcome was known counts, and of that
    each patient's latest score (the greatest on a tie). Patients without an
    agreed outcome are left out.
    """
    valid = scores.where(F.col("probability").between(0, 1)).select("PATIENT_NUM", "MODEL_ID", "SCORED_AT", "probability")
    known = valid.join(agreed_outcomes(readings), "PATIENT_NUM").where(F.col("SCORED_AT") < F.col("arrived_at"))
    latest = known.groupBy("PATIENT_NUM", "MODEL_ID").agg(
        F.max(F.struct("SCORED_AT", "probability")).alias("_last"), F.max("outcome").alias("outcome")
    )
    p = F.col("_last.probability")
    readmitted = count_where(F.col("outcome") == 1)
    return latest.groupBy("MODEL_ID", F.least(F.floor(p * 10), F.lit(9)).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.avg(p).alias("mean_probability"),
        readmitted.alias("n_readmitted"),
        (readmitted / F.count(F.lit(1))).alias("observed_rate"),
    )


def condition_name() -> Column:
    """The diagnosed condition, without notes after a semicolon, in lower case."""
    return F.lower(F.trim(F.substring_index("CONDITION", ";", 1)))


def readmission_by_condition(readings: DataFrame) -> DataFrame:
    """The readmission rate of the patients with each diagnosed condition.

    Notes after a semicolon, case and surrounding spaces don't tell conditions
    apart. A patient counts once in each of their conditions, and not at all
    without an agreed outcome.
    """
    diagnosed = readings.select("PATIENT_NUM", condition_name().alias("condition")).where("condition <> ''").distinct()
    readmitted = count_where(F.col("outcome") == 1)
    return diagnosed.join(agreed_outcomes(readings), "PATIENT_NUM").groupBy("condition").agg(
        F.count(F.lit(1)).alias("n_patients"),
        readmitted.alias("n_readmitted"),
        (readmitted / F.count(F.lit(1))).alias("readmission_rate"),
    )
