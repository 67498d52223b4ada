"""The model registry and the latest-model pointer.

The registry is an append-only table of (name, id, version, display name,
description, path, created at). The pointer holds one row per model name
naming the id that scoring uses. Both are tiny next to the readings, but
the operators stay declarative so they read any registry size; only the
single id a job needs is brought to the Spark driver.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.schema import REGISTRY_SCHEMA

DEFAULT_MODEL_NAME = "Readmission"
# Display names carry the registration time as month, day, time and zone.
DISPLAY_TIME_FORMAT = "%m%d_%H:%M:%S_"


class UnknownModelError(LookupError):
    """No pointer row names the requested model."""


class AmbiguousModelError(LookupError):
    """Pointer rows for one name disagree on the id."""


def latest_model_per_name(registry: DataFrame) -> DataFrame:
    """One row per model name with a versioned entry: the id of its highest
    version; on a tie the latest registration, then the greatest id."""
    versioned = registry.where(F.col("VERSION").isNotNull())
    order = F.struct("VERSION", "CREATED_AT", "MODEL_ID")
    return versioned.groupBy("MODEL_NAME").agg(F.max_by("MODEL_ID", order).alias("LATEST_MODEL_ID"))


def pointer_rows(pointer: DataFrame, name: str) -> DataFrame:
    """Distinct pointer rows whose name equals `name` exactly."""
    return pointer.where(F.col("MODEL_NAME") == F.lit(name)).select("MODEL_NAME", "LATEST_MODEL_ID").distinct()


def resolve_latest_model(pointer: DataFrame, name: str = DEFAULT_MODEL_NAME) -> str:
    """The id the pointer names for `name`.

    Raises UnknownModelError when no row matches and AmbiguousModelError
    when matching rows carry more than one id. The filter reaches the scan;
    at most two rows come back to the Spark driver.
    """
    rows = pointer_rows(pointer, name).limit(2).collect()
    if not rows:
        raise UnknownModelError(f"no latest-model pointer for model name {name!r}")
    if len(rows) > 1:
        raise AmbiguousModelError(f"pointer rows for {name!r} name more than one model id")
    return rows[0]["LATEST_MODEL_ID"]


def next_version(registry: DataFrame, name: str) -> int:
    """One more than the highest non-null version registered under `name`
    (exact, case-sensitive), or 1."""
    top = registry.where(F.col("MODEL_NAME") == F.lit(name)).agg(F.max("VERSION")).collect()[0][0]
    return 1 if top is None else int(top) + 1


def display_name(prefix: str, registered_at: datetime, zone: str = "UTC") -> str:
    """'<prefix> MMdd_HH:mm:ss_<zone abbreviation>' for the registration time."""
    local = registered_at.astimezone(ZoneInfo(zone))
    return f"{prefix} {local.strftime(DISPLAY_TIME_FORMAT)}{local.tzname()}"


def registry_entry(
    spark: SparkSession,
    registry: DataFrame,
    model_name: str,
    model_id: str,
    display_prefix: str,
    description: str | None,
    path: str | None,
    registered_at: datetime | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """The one-row frame to append for a new model, numbered after the
    registry's highest version for the name."""
    registered_at = registered_at or datetime.now(timezone.utc)
    row = (
        model_name,
        model_id,
        next_version(registry, model_name),
        display_name(display_prefix, registered_at, zone),
        description,
        path,
        registered_at,
    )
    return spark.createDataFrame([row], REGISTRY_SCHEMA)


def pointer_drift(pointer: DataFrame, registry: DataFrame) -> DataFrame:
    """Per pointer row: the id the registry's newest version would give,
    the version of the id pointed at, and whether the pointer is stale."""
    pts = pointer.select("MODEL_NAME", F.col("LATEST_MODEL_ID").alias("pointer_id")).distinct()
    latest = latest_model_per_name(registry).withColumnRenamed("LATEST_MODEL_ID", "latest_id")
    versions = registry.groupBy("MODEL_NAME", F.col("MODEL_ID").alias("pointer_id")).agg(
        F.max("VERSION").alias("pointer_version")
    )
    j = pts.join(latest, "MODEL_NAME", "left").join(versions, ["MODEL_NAME", "pointer_id"], "left")
    stale = F.col("latest_id").isNull() | (F.col("latest_id") != F.col("pointer_id"))
    return j.select("MODEL_NAME", "pointer_id", "latest_id", "pointer_version", stale.alias("stale"))
