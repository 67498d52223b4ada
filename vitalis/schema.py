"""Column roles and table layouts of the readmission data model.

Readings arrive in long form: one row per measurement, with the patient's
demographics and outcome repeated on every row. Every operator takes column
roles from here so that the same code serves any long table of entity
readings; the defaults are the hospital export's names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KEY = "PATIENT_NUM"
AGE = "AGE"
GENDER = "GENDER_NAME"
CODE = "OBSERVATION_CODE"
VALUE = "OBSV_VALUE_NUMERIC"
LABEL = "READMISSION_FLG"
MEASURED_AT = "MEASURED_AT"
LOADED_AT = "LOADED_AT"

# The readings table, in its stored column order.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("PATIENT_NUM", T.LongType()),
        T.StructField("AGE", T.LongType()),
        T.StructField("GENDER_NAME", T.StringType()),
        T.StructField("OBSERVATION_CODE", T.StringType()),
        T.StructField("OBSV_VALUE_NUMERIC", T.DoubleType()),
        T.StructField("READMISSION_FLG", T.IntegerType()),
        T.StructField("PATIENT_NAME", T.StringType()),
        T.StructField("RESIDENCE", T.StringType()),
        T.StructField("CONDITION", T.StringType()),
        T.StructField("ONSET_DATE", T.DateType()),
        T.StructField("MEASURED_AT", T.TimestampType()),
        T.StructField("DAYS_SINCE_DISCHARGE", T.IntegerType()),
        T.StructField("LOADED_AT", T.TimestampType()),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# The model registry, append-only.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("MODEL_NAME", T.StringType()),
        T.StructField("MODEL_ID", T.StringType()),
        T.StructField("VERSION", T.LongType()),
        T.StructField("DISPLAY_NAME", T.StringType()),
        T.StructField("DESCRIPTION", T.StringType()),
        T.StructField("PATH", T.StringType()),
        T.StructField("CREATED_AT", T.TimestampType()),
    ]
)

# The latest-model pointer: one row per model name.
POINTER_SCHEMA = T.StructType(
    [
        T.StructField("MODEL_NAME", T.StringType()),
        T.StructField("LATEST_MODEL_ID", T.StringType()),
    ]
)

# Predictions published by scoring runs.
SCORES_SCHEMA = T.StructType(
    [
        T.StructField("PATIENT_NUM", T.LongType()),
        T.StructField("MODEL_ID", T.StringType()),
        T.StructField("SCORED_AT", T.TimestampType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Roles:
    """Names of the columns that play each role in a readings table."""

    key: str = KEY
    age: str = AGE
    gender: str = GENDER
    code: str = CODE
    value: str = VALUE
    label: str = LABEL

    @property
    def statics(self) -> list[str]:
        return [self.age, self.gender]


DEFAULT_ROLES = Roles()
