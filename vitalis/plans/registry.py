"""Runnable registry and pointer jobs over a tables directory."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vitalis.operators import registry as reg
from vitalis.schema import POINTER_SCHEMA
from vitalis.sources.tables import read_table
from vitalis.sources.warehouse import AppendOnlyTable, ReplaceableTable
from vitalis.workspace import job_dir, new_run_dir, tables_tag

# Query text for reading one model name's registry rows; the name is bound
# as a parameter, never spliced into the text.
MODELS_BY_NAME_QUERY = "SELECT * FROM {registry} WHERE MODEL_NAME = :name"


def publish_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the pointer table from the registry: per name, the id of its
    highest version. The pointer table is replaced by exactly these rows."""
    latest = reg.latest_model_per_name(read_table(spark, tables_dir, "model_history"))
    table = ReplaceableTable(spark, job_dir(spark, "registry", tables_tag(tables_dir), "model_pointer"))
    table.replace(latest)
    return table.read()


def resolve_latest_model(spark: SparkSession, tables_dir: str, name: str = reg.DEFAULT_MODEL_NAME) -> DataFrame:
    """The pointer's model id for `name`, as one row; fails clearly when the
    name is unknown or its pointer rows disagree."""
    model_id = reg.resolve_latest_model(read_table(spark, tables_dir, "model_pointer"), name)
    return spark.createDataFrame([(name, model_id)], POINTER_SCHEMA)


def models_by_name(spark: SparkSession, tables_dir: str, name: str = reg.DEFAULT_MODEL_NAME) -> DataFrame:
    """Every registry row of one model name, read through a parameterised
    query; the equality filter is pushed into the Parquet scan."""
    registry = read_table(spark, tables_dir, "model_history")
    return spark.sql(MODELS_BY_NAME_QUERY, args={"name": name}, registry=registry)


def pointer_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pointer row: whether it still names the registry's newest version."""
    return reg.pointer_drift(
        read_table(spark, tables_dir, "model_pointer"), read_table(spark, tables_dir, "model_history")
    )


def register_model(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = reg.DEFAULT_MODEL_NAME,
    model_id: str | None = None,
    display_prefix: str = "Readmission classifier",
    description: str = "Scores the chance of readmission within 30 days of discharge",
    path: str | None = None,
    registered_at: datetime | None = None,
) -> DataFrame:
    """Append one model to a registry seeded from the given registry table
    and return the registry after the append."""
    run = new_run_dir(spark, "register_model", tables_tag(tables_dir))
    table = AppendOnlyTable(spark, f"{run}/model_history")
    table.append(read_table(spark, tables_dir, "model_history"))
    model_id = model_id or f"mdl.{uuid.uuid4().hex}"
    entry = reg.registry_entry(
        spark,
        table.read(),
        model_name,
        model_id,
        display_prefix,
        description,
        path,
        registered_at or datetime.now(timezone.utc),
    )
    table.append(entry)
    return table.read()
