"""Merging parsed export rows into the readings table.

A reading is identified by (patient, code, value, measured at), nulls equal
to nulls and NaN to NaN. Arrivals already present, or repeated within the
arrivals, are skipped, so re-running an ingest (after a crash, or with the
same files) adds nothing. Target rows are never rewritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.schema import CODE, KEY, LOADED_AT, MEASURED_AT, READINGS_SCHEMA, VALUE

READING_KEY = (KEY, CODE, VALUE, MEASURED_AT)


def to_readings_layout(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Rows in the readings table's columns and types, by name; columns the
    rows lack are null, and every row gets the same load time."""
    present = set(rows.columns)
    cols = []
    for f in READINGS_SCHEMA.fields:
        if f.name == LOADED_AT:
            cols.append(F.lit(loaded_at).cast("timestamp").alias(f.name))
        elif f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def first_arrival_per_reading(arrivals: DataFrame, order: list[str]) -> DataFrame:
    """One arrival per reading key: the first by `order`.

    A grouped `min_by` keeps one small buffer per key and partition, so a
    reading repeated many times never gathers in one place.
    """
    others = [c for c in arrivals.columns if c not in READING_KEY]
    best = F.min_by(F.struct(*others), F.struct(*order))
    picked = arrivals.groupBy(*READING_KEY).agg(best.alias("_row"))
    return picked.select(*READING_KEY, *[F.col(f"_row.{c}").alias(c) for c in others])


def new_readings(target: DataFrame, arrivals: DataFrame, order: list[str], loaded_at: datetime | None = None) -> DataFrame:
    """Arrivals whose reading key is in neither the target nor an earlier
    arrival, in the target's layout.

    The target is first cut down to the readings that arrive again. Few
    arrivals are broadcast for that, so the target is scanned where it lies
    and only its matches are shuffled."""
    loaded_at = loaded_at or datetime.now(timezone.utc)
    firsts = first_arrival_per_reading(arrivals, order)
    existing = target.select(*[F.col(c).alias(f"_t_{c}") for c in READING_KEY])
    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in READING_KEY]
    again = existing.join(arrivals.select(*READING_KEY), cond, "left_semi")
    fresh = firsts.join(again, cond, "left_anti")
    return to_readings_layout(fresh, loaded_at)
