"""The command line runs a named job over a tables directory."""

from __future__ import annotations

import os
import tempfile

from vitalis.__main__ import _commands, main


def test_commands_cover_the_jobs():
    names = set(_commands())
    assert {"train_job", "score_job", "patient_features", "csv_ingest", "nightly_refresh"} <= names
    assert "latest_run" not in names and "run_training" not in names


def test_main_writes_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="vitalis-cli-"), "stats")
    main(["observation_stats", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
