"""Scoring feature rows and measuring a model on the holdout."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.ml.selection import auc_evaluator
from vitalis.operators.predictions import confusion_metrics
from vitalis.functions.columns import safe_ratio

# A row is predicted positive exactly when its probability exceeds this.
THRESHOLD = 0.5


def score(model: PipelineModel, frame: DataFrame, keep: list[str]) -> DataFrame:
    """`keep` columns plus probability (of readmission) and prediction
    (1 exactly when probability > 0.5). Scoring is a per-row map: no
    shuffle, and the result does not depend on partitioning."""
    out = model.transform(frame)
    p = vector_to_array("probability").getItem(1)
    return out.select(
        *keep,
        F.when(p > F.lit(THRESHOLD), 1).otherwise(0).cast("int").alias("prediction"),
        p.alias("probability"),
    )


def majority_baseline(train: DataFrame) -> tuple[int, float]:
    """(majority label, prior of label 1) of the training rows; 1 wins ties."""
    row = train.agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == 1.0, 1)).alias("pos")
    ).collect()[0]
    n, pos = int(row["n"]), int(row["pos"])
    majority = 1 if pos * 2 >= n else 0
    prior = pos / n if n else 0.0
    return majority, prior


def baseline_scores(holdout: DataFrame, majority: int, prior: float, key: str) -> DataFrame:
    """Every holdout row predicted as the majority class with the prior."""
    return holdout.select(
        key, "label", F.lit(majority).cast("int").alias("prediction"), F.lit(prior).cast("double").alias("probability")
    )


def exact_auc(scored: DataFrame) -> float:
    """Exact ROC AUC of `probability` against `label` (ties count half),
    computed by Spark's distributed binary-classification metrics."""
    frame = scored.select(
        F.col("label").cast("double").alias("label"),
        array_to_vector(F.array(1.0 - F.col("probability"), F.col("probability"))).alias("probability"),
    )
    return float(auc_evaluator(exact=True).evaluate(frame))


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """One row: n, confusion counts, accuracy, precision, recall, F1, AUC."""
    auc = exact_auc(scored)
    m = confusion_metrics(scored, "label", "prediction")
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNull() | r.isNull(), F.lit(None).cast("double")).otherwise(safe_ratio(2 * p * r, p + r))
    return m.select("n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", f1.alias("f1"), F.lit(auc).alias("auc"))
