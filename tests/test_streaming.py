"""Streaming jobs equal their batch counterparts, whatever the batching."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import readings
from vitalis.operators.features import observation_stats
from vitalis.streaming import stats as stats_stream

NAN = float("nan")


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_stats_stream_equals_batch_across_restarts(spark):
    # Made-up readings in three arrivals; a group spans all three.
    arrivals = [
        [(1, 50, "F", "HR", 60.0, 1), (1, 50, "F", "HR", NAN, 1), (2, 40, "M", "TEMP", None, 0)],
        [(1, 50, "F", "HR", 80.0, 1), (None, 1, "F", "HR", 1.0, 0), (3, 30, "X", None, 5.0, 1)],
        [(1, 50, "F", "HR", 100.0, 1), (2, 40, "M", "TEMP", 37.5, 0), (2, 40, "M", "TEMP", 37.5, 0)],
    ]
    root = tempfile.mkdtemp(prefix="vitalis-stream-")
    watched, table, ckpt = (os.path.join(root, p) for p in ("in", "stats", "ckpt"))
    everything = []
    for i, batch in enumerate(arrivals):
        everything += batch
        readings(spark, batch).write.mode("append").parquet(watched)
        stats_stream.run_stats_stream(spark, watched, table, ckpt)
        if i == 1:
            # Compacting midway must not change what readers see.
            before = sorted(map(tuple, stats_stream.current_stats(spark, table).collect()), key=repr)
            stats_stream.compact_stats(spark, table)
            after = sorted(map(tuple, stats_stream.current_stats(spark, table).collect()), key=repr)
            assert before == after
    # A restart with nothing new changes nothing.
    stats_stream.run_stats_stream(spark, watched, table, ckpt)
    got = {(r[0], r[1]): tuple(r[2:]) for r in stats_stream.current_stats(spark, table).collect()}
    want = {(r[0], r[1]): tuple(r[2:]) for r in observation_stats(readings(spark, everything)).select(
        "PATIENT_NUM", "OBSERVATION_CODE", *stats_stream.STATS_COLUMNS).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert all(_close(a, b) for a, b in zip(got[k][1:], want[k][1:]))


def test_retrain_stream_fires_only_for_labelled_arrivals(spark):
    from vitalis.streaming import retrain

    root = tempfile.mkdtemp(prefix="vitalis-retrain-")
    watched, outcomes, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    calls = []

    def fake_retrain(batch_id):
        calls.append(batch_id)
        return spark.createDataFrame([(retrain.batch_model_id(ckpt, batch_id),)], "MODEL_ID string")

    # Made-up arrivals: one with an outcome, then one without.
    readings(spark, [(1, 50, "F", "HR", 70.0, 1)]).write.mode("append").parquet(watched)
    retrain.run_retrain_stream(spark, watched, fake_retrain, outcomes, ckpt)
    readings(spark, [(2, 40, "M", "HR", 80.0, None)]).write.mode("append").parquet(watched)
    retrain.run_retrain_stream(spark, watched, fake_retrain, outcomes, ckpt)
    retrain.run_retrain_stream(spark, watched, fake_retrain, outcomes, ckpt)
    assert calls == [0]
    out = spark.read.parquet(outcomes).collect()
    assert [(r["batch_id"], r["MODEL_ID"]) for r in out] == [(0, retrain.batch_model_id(ckpt, 0))]
    assert retrain.batch_model_id(ckpt, 0) != retrain.batch_model_id(ckpt, 1)


def test_a_batch_still_being_written_is_not_compacted(spark):
    root = tempfile.mkdtemp(prefix="vitalis-stream-")
    table = os.path.join(root, "stats")
    columns = "PATIENT_NUM bigint, OBSERVATION_CODE string, n_values bigint, OBS_MIN double, OBS_MAX double, OBS_MEAN double, OBS_std double"
    one = lambda n: spark.createDataFrame([(1, "HR", n, 60.0, 60.0 + n, 60.0, 1.0)], columns)
    one(1).write.parquet(f"{table}/batch_id=0")
    one(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch_id=1")
    stats_stream.compact_stats(spark, table)
    assert [r["n_values"] for r in stats_stream.current_stats(spark, table).collect()] == [1]
    one(3).write.mode("overwrite").parquet(f"{table}/batch_id=1")
    assert [r["n_values"] for r in stats_stream.current_stats(spark, table).collect()] == [3]
