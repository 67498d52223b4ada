"""Model-side laws: dataset layout, split, selection, metrics and round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import readings
from vitalis.ml import evaluation
from vitalis.ml.dataset import with_genders
from vitalis.ml.training import PARTITIONS_CONF, training_frame
from vitalis.operators import cohorts, features
from vitalis.sources.tables import read_table


def _toy(spark, n=400):
    """Made-up readings whose label follows age."""
    rows = []
    for k in range(n):
        age = 20 + (k * 7) % 70
        label = 1 if age + (k % 5) * 3 > 60 else 0
        gender = ["F", "M", "U"][k % 3]
        for j in range(3):
            rows.append((k, age, gender, "HR", float(60 + (k * 13 + j * 7) % 40), label))
    return readings(spark, rows)


def test_labelled_dataset_layout(spark):
    toy = _toy(spark, 60)
    spec = features.fit_feature_spec(toy)
    feats = features.features_internal(toy, spec)
    spec = with_genders(spec, feats)
    assert spec.genders == ["F", "M", "U"]
    row = feats.select(features.feature_array(spec).alias("f"), "AGE", "GENDER_NAME").first()
    assert len(row["f"]) == 1 + 3 + 1 + len(spec.columns)
    assert row["f"][0] == row["AGE"]
    assert row["f"][1:5] == [1.0 if g == row["GENDER_NAME"] else 0.0 for g in spec.genders] + [0.0]
    unseen = feats.withColumn("GENDER_NAME", F.lit("X")).select(features.feature_array(spec)).first()[0]
    assert unseen[1:5] == [0.0, 0.0, 0.0, 1.0]


def test_split_is_by_key_and_about_a_fifth(spark):
    keys = spark.range(20000).withColumnRenamed("id", "PATIENT_NUM")
    share = keys.select(F.avg(cohorts.holdout_flag().cast("double"))).first()[0]
    assert 0.18 < share < 0.22
    twice = keys.union(keys).repartition(7).select("PATIENT_NUM", cohorts.holdout_flag().alias("h"))
    assert twice.groupBy("PATIENT_NUM").agg(F.count_distinct("h").alias("n")).where("n > 1").count() == 0


def _brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_counts_ties_half(spark):
    pairs = [(0.1, 0.0), (0.4, 1.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0), (0.2, 0.0), (0.9, 0.0), (0.8, 0.0), (0.3, 1.0)]
    df = spark.createDataFrame(pairs, "probability double, label double")
    assert abs(evaluation.exact_auc(df) - _brute_auc(pairs)) < 1e-12
    scored = df.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    m = evaluation.holdout_metrics(scored).first()
    tp = sum(1 for p, y in pairs if p > 0.5 and y == 1)
    fp = sum(1 for p, y in pairs if p > 0.5 and y == 0)
    assert (m["n"], m["tp"], m["fp"]) == (len(pairs), tp, fp)
    assert abs(m["auc"] - _brute_auc(pairs)) < 1e-12


def test_majority_baseline_prefers_one_on_ties(spark):
    df = spark.createDataFrame([(1.0,), (0.0,)], "label double")
    assert evaluation.majority_baseline(df) == (1, 0.5)


def test_hash_bucket_matches_md5_definition(spark):
    import hashlib
    import random

    from vitalis.functions.columns import hash_bucket

    rng = random.Random(7)
    keys = [0, -1, 2**62, -(2**63)] + [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r[0]: r[1] for r in df.select("k", hash_bucket("k", "42", 100)).collect()}
    for k in keys:
        digest = hashlib.md5(f"42:{k}".encode()).hexdigest()
        assert got[k] == int(digest[:8], 16) % 100


def test_training_rows_are_spread_over_many_tasks(spark, sf0001):
    lowered = spark.conf.get(PARTITIONS_CONF)
    spark.conf.unset(PARTITIONS_CONF)
    try:
        frame, _ = training_frame(read_table(spark, sf0001, "vitals_history"))
        filled = frame.select(F.spark_partition_id()).distinct().count()
        frame.unpersist()
    finally:
        spark.conf.set(PARTITIONS_CONF, lowered)
    assert 16 < filled <= 64
