"""Which vitals stand behind a predicted readmission."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.ml.evaluation import score
from vitalis.operators.features import VALUES, FeatureSpec, feature_vector


def typical_values(training_rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per code of the spec: the `positions` of its features and, as (position,
    value) pairs, their means over the training rows that have the code.

    One number per feature comes to the Spark driver, which holds the spec."""
    pairs = training_rows.select(F.explode(VALUES).alias("pair"))
    found = {
        r.position: r for r in pairs.groupBy("pair.position").agg(F.count("*").alias("n"), F.sum("pair.value").alias("total")).collect()
    }
    places: dict[str, list[int]] = {}
    for position, column in enumerate(spec.columns):
        places.setdefault(column.code, []).append(position)
    rows = []
    for code, positions in places.items():
        # A row without a standard deviation has 0 there, and counts.
        n = max((found[p].n for p in positions if p in found), default=0)
        rows.append((code, positions, [(p, found[p].total / n if p in found else 0.0) for p in positions]))
    kind = f"{spec.roles.code} string, positions array<int>, typical array<struct<position:int,value:double>>"
    return training_rows.sparkSession.createDataFrame(rows, kind)


def risk_reasons(model: PipelineModel, spec: FeatureSpec, rows: DataFrame, training_rows: DataFrame) -> DataFrame:
    """For each feature row with a predicted readmission, the codes the patient
    has values of, ranked by how much lower the probability would be if the code's
    features were typical.

    Rows that are equal in key, age and gender are equal in all: they are scored
    once, and come out as often as they went in."""
    roles = spec.roles
    row = [roles.key, roles.age, roles.gender]
    once = rows.groupBy(*row).agg(F.count("*").cast("int").alias("copies"), F.first(VALUES).alias(VALUES))
    scored = score(model, once.select("*", feature_vector(spec).alias("features")), [*row, "copies", VALUES])
    expected = scored.where("prediction = 1").withColumnRenamed("probability", "predicted").drop("prediction")
    # A code's first feature is there whenever the code is.
    typical = F.broadcast(typical_values(training_rows, spec).withColumn("position", F.array_min("positions")))
    each = expected.select("*", F.explode(F.transform(VALUES, lambda pair: pair["position"])).alias("position")).join(typical, "position")
    others = F.filter(VALUES, lambda pair: ~F.array_contains("positions", pair["position"]))
    changed = each.withColumn(VALUES, F.sort_array(F.concat(others, "typical")))
    again = score(model, changed.select("*", feature_vector(spec).alias("features")), [*row, "copies", roles.code, "predicted"])
    reasons = again.select(
        *row, roles.code, F.col("predicted").alias("probability"), F.col("probability").alias("probability_if_typical"),
        (F.col("predicted") - F.col("probability")).alias("contribution"), "copies",
    )
    order = Window.partitionBy(*row).orderBy(F.desc("contribution"), roles.code)
    ranked = reasons.withColumn("rank", F.row_number().over(order))
    return ranked.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")
