"""Small builders for test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalis.schema import READINGS_SCHEMA

SIX = ["PATIENT_NUM", "AGE", "GENDER_NAME", "OBSERVATION_CODE", "OBSV_VALUE_NUMERIC", "READMISSION_FLG"]


def readings(spark: SparkSession, rows: list[tuple], columns: list[str] = SIX) -> DataFrame:
    """A readings table from partial rows; missing columns are null."""
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        full.append(tuple(values.get(f.name) for f in READINGS_SCHEMA.fields))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def as_sorted(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
