"""Where jobs write: snapshots, models, registry copies and result tables.

Jobs write to shared storage the cluster names, never to a machine-local
temporary folder. The root is, in order of preference:

1. the session setting `vitalis.workspace`,
2. the checkpoint directory the cluster configures (`spark.checkpoint.dir`),
3. in local mode only, the session's warehouse directory.

A cluster session that names neither of the first two is refused, as the
warehouse directory is by default a folder of each machine's own.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "vitalis.workspace"
# Where `materialize` notes its tables within `temporary_tables`.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def workspace_root(spark: SparkSession) -> str:
    """The shared folder jobs write under."""
    conf = spark.conf
    for key in (WORKSPACE_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/") + ("/vitalis" if key != WORKSPACE_CONF else "")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/vitalis"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/vitalis"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs under the workspace."""
    return "/".join([workspace_root(spark), *parts])


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run, unique across runs and machines."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return job_dir(spark, *parts, f"run-{stamp}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one under the workspace only
    when the cluster configured none (as in local tests)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or job_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def materialize(df, scratch: list[str] | None = None):
    """`df` computed once and written as a Parquet table under the
    checkpoint directory, lineage cut: later plans read the saved result,
    and a lost executor costs a re-read rather than a recomputation from
    the raw input. (An RDD checkpoint would compute the plan a second time
    to write it, and store rows in a slower row format.)

    The folder is appended to `scratch` when given, so a job that owns the
    result can remove it once nothing reads it any more; without it, the folder
    is removed at the end of the `temporary_tables` around the call, if any."""
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/materialized/{uuid.uuid4().hex}"
    scratch = _TEMPORARY.get() if scratch is None else scratch
    if scratch is not None:
        scratch.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_scratch(spark: SparkSession, scratch: list[str]) -> None:
    """Delete scratch tables this run wrote with `materialize`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in scratch:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
    scratch.clear()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, the tables that operators wrote with `materialize`
    within. Results that read them must be written by then."""
    scratch: list[str] = []
    token = _TEMPORARY.set(scratch)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        remove_scratch(spark, scratch)


def tables_tag(tables_dir: str) -> str:
    """A short stable tag naming a tables directory in workspace paths."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
