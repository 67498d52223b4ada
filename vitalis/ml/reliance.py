"""How much a model depends on each vital."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.functions.columns import safe_ratio
from vitalis.ml.evaluation import score
from vitalis.operators.features import VALUES, FeatureSpec, feature_vector


def grouped_auc(counts: DataFrame, group: str) -> DataFrame:
    """(group, auc): the exact ROC AUC of every group, ties counting half, from
    `positives` and `negatives` per (group, probability).

    Null when a group lacks one of the outcomes."""
    below = Window.partitionBy(group).orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("negatives").over(below), F.lit(0)))
    # Whole numbers, so that the order of addition doesn't matter.
    wins = F.sum((F.col("positives") * (2 * F.col("below") + F.col("negatives"))).cast("decimal(38,0)"))
    pairs = 2 * F.sum("positives").cast("double") * F.sum("negatives").cast("double")
    return ranked.groupBy(group).agg(safe_ratio(wins, pairs).alias("auc"))


def vital_reliance(model: PipelineModel, spec: FeatureSpec, holdout: DataFrame) -> DataFrame:
    """Per code of the spec: the model's AUC on the holdout's feature rows, the
    AUC as if nobody had readings of that code, and the difference.

    Only rows that have readings of a code are scored again without it; the
    counts of the others stay as they are. All codes are ranked in one pass."""
    roles, codes = spec.roles, spec.codes
    place = {code: i for i, code in enumerate(codes)}
    code_at = F.array(*[F.lit(place[column.code]) for column in spec.columns])
    code_of = lambda pair: F.get(code_at, pair["position"])
    rows = holdout.select("*", F.col(roles.label).cast("double").alias("label"))
    inputs = rows.select("label", F.array_distinct(F.transform(VALUES, code_of)).alias("codes"), feature_vector(spec).alias("features"))
    scored = score(model, inputs, ["label", "codes"])
    without = rows.select("*", F.explode(F.array_distinct(F.transform(VALUES, code_of))).alias("code")).withColumn(
        VALUES, F.filter(VALUES, lambda pair: code_of(pair) != F.col("code"))
    )
    again = score(model, without.select("label", "code", feature_vector(spec).alias("features")), ["label", "code"])

    def counted(table: DataFrame, sign: int) -> DataFrame:
        one = lambda outcome: F.sum(F.when(F.col("label") == outcome, sign).otherwise(0))
        return table.groupBy("code", "probability").agg(one(1).alias("positives"), one(0).alias("negatives"))

    # The whole model stands as code -1, and each code starts from its counts.
    whole = counted(scored.withColumn("code", F.lit(-1)), 1)
    every = whole.withColumn("code", F.explode(F.sequence(F.lit(-1), F.lit(len(codes) - 1))))
    before = counted(scored.withColumn("code", F.explode("codes")), -1)
    counts = every.unionByName(before).unionByName(counted(again, 1)).groupBy("code", "probability").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    aucs = grouped_auc(counts, "code")
    named = holdout.sparkSession.createDataFrame(list(enumerate(codes)), f"code int, {roles.code} string")
    base = aucs.where("code = -1").select(F.col("auc").alias("whole"))
    # One row.
    return named.join(aucs, "code", "left").join(F.broadcast(base), how="left").select(
        roles.code, F.col("whole").alias("auc"), F.col("auc").alias("auc_without"), (F.col("whole") - F.col("auc")).alias("auc_drop")
    )
