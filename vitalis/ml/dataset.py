"""Feature rows as a labelled dataset for Spark ML.

The model input is one sparse vector per feature row: age, a one-hot slot per
training gender plus one slot for genders never seen in training, then the
spec's statistics in order. It is built from column expressions (no UDF),
and the patient key and label ride beside it, never inside.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.operators.cohorts import holdout_flag
from vitalis.operators.features import FeatureSpec, feature_array, feature_vector


def with_genders(spec: FeatureSpec, features: DataFrame) -> FeatureSpec:
    """The spec with the distinct (filled) genders of `features`, in
    code-point order, as its one-hot vocabulary."""
    g = spec.roles.gender
    rows = features.select(g).distinct().collect()
    return replace(spec, genders=sorted(r[0] for r in rows))


def labelled_dataset(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(key, label double, features array<double>) per feature row."""
    roles = spec.roles
    return features.select(
        F.col(roles.key), F.col(roles.label).cast("double").alias("label"), feature_array(spec).alias("features")
    )


def model_frame(features: DataFrame, spec: FeatureSpec, with_label: bool = True) -> DataFrame:
    """Rows ready for Spark ML: key, [label,] a `features` vector and the
    holdout flag hashed from the key."""
    roles = spec.roles
    cols = [F.col(roles.key)]
    if with_label:
        cols.append(F.col(roles.label).cast("double").alias("label"))
    cols += [
        feature_vector(spec).alias("features"),
        holdout_flag(roles.key).alias("holdout"),
    ]
    return features.select(*cols)
