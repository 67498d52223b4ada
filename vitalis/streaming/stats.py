"""Keeping per-(patient, code) statistics current as readings arrive.

A Structured Streaming aggregation over the arriving files holds one state
entry per (patient, code) in the checkpointed state store, so a stop and
restart resumes exactly where the last committed batch ended. Statistics
span all history: no window and no watermark, late rows simply count.

Each micro-batch emits the groups it changed (update mode). `foreachBatch`
writes them to the long statistics table as that batch's own folder,
overwriting it on a retry, so a replayed batch never counts twice. The
current statistics are, per group, the row of its newest batch; this keeps
every write proportional to the batch, not to the table.

`compact_stats` writes the current statistics as a snapshot (replaced
atomically). Readers then take the newest snapshot plus only the batch
folders after it, which partition pruning finds without reading the older
ones, so reads stay proportional to the groups rather than to the history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.columns import clean_value
from vitalis.schema import DEFAULT_ROLES, READINGS_SCHEMA, Roles
from vitalis.sources.warehouse import ReplaceableTable, committed_batches, read_batches

STATS_COLUMNS = ["n_values", "OBS_MIN", "OBS_MAX", "OBS_MEAN", "OBS_std"]


def streaming_stats(arrivals: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The running aggregation over a streaming DataFrame of readings."""
    v = "_value"
    usable = arrivals.where(F.col(roles.key).isNotNull() & F.col(roles.code).isNotNull()).select(
        roles.key, roles.code, clean_value(roles.value).alias(v)
    )
    return usable.groupBy(roles.key, roles.code).agg(
        F.count(v).alias("n_values"),
        F.min(v).alias("OBS_MIN"),
        F.max(v).alias("OBS_MAX"),
        F.avg(v).alias("OBS_MEAN"),
        F.stddev_samp(v).alias("OBS_std"),
    )


def _write_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{table_path}/batch_id={batch_id}"
        )

    return write


def run_stats_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> None:
    """Process every reading file available in `source_dir`, then stop.

    Re-running with the same checkpoint picks up only files that arrived
    since; the state of every group carries over.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stats = streaming_stats(reader.parquet(source_dir), roles)
    query = (
        stats.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(table_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _snapshots(spark: SparkSession, table_path: str) -> ReplaceableTable:
    return ReplaceableTable(spark, table_path.rstrip("/") + "_compacted")


def latest_rows(spark: SparkSession, table_path: str, roles: Roles, columns: list[str] = STATS_COLUMNS) -> DataFrame:
    """Per group, its newest row (with its batch id), from the newest
    snapshot and the batches committed after it."""
    cols = [roles.key, roles.code, *columns, F.col("batch_id").cast("bigint").alias("batch_id")]
    snapshots, parts, through = _snapshots(spark, table_path), [], None
    if snapshots.exists():
        parts.append(snapshots.read().select(*cols))
        through = parts[0].agg(F.max("batch_id")).first()[0]
    folders = committed_batches(spark, table_path, through)
    if folders:
        parts.append(read_batches(spark, table_path, folders).select(*cols))
    if not parts:
        raise FileNotFoundError(f"no batch of {table_path} has committed yet")
    rows = reduce(DataFrame.unionByName, parts)
    latest = rows.groupBy(roles.key, roles.code).agg(
        F.max_by(F.struct(*columns, "batch_id"), F.col("batch_id")).alias("_s")
    )
    return latest.select(roles.key, roles.code, *[F.col(f"_s.{c}").alias(c) for c in [*columns, "batch_id"]])


def current_stats(spark: SparkSession, table_path: str, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per (patient, code), the statistics written by its newest batch."""
    return latest_rows(spark, table_path, roles).drop("batch_id")


def compact_stats(
    spark: SparkSession, table_path: str, roles: Roles = DEFAULT_ROLES, columns: list[str] = STATS_COLUMNS
) -> None:
    """Write the current statistics as the newest snapshot, so later reads
    skip every batch folder it covers. Safe while the stream runs: only
    committed batches enter the snapshot, and later ones are still read."""
    _snapshots(spark, table_path).replace(latest_rows(spark, table_path, roles, columns))
