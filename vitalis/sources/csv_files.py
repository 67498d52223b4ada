"""Headered CSV snapshots of a table, and reading them back typed.

A snapshot is the raw input as the job saw it, kept for audit. It is
written by every task in parallel (one part file per partition) and read
back in parallel; nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.sources.csv_export import missing_to_null

# Timestamps keep microseconds and state their UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write `df` as headered CSV at `path`, replacing an earlier snapshot.

    Fields holding a comma or quote are quoted with quotes doubled; leading
    and trailing spaces are kept. The files are compressed with gzip, as text
    takes many times the space of the tables it comes from; Spark and pandas read
    them like plain ones.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, compression="gzip")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV, binding columns by header name to `schema`.

    Every field is read as text; missing-value tokens become null, and each
    column is converted with a try-cast, so a bad value becomes null rather
    than failing the job. Columns absent from the files are null.
    """
    raw = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = missing_to_null(F.col(f.name))
        if isinstance(f.dataType, T.TimestampType):
            value = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
        elif isinstance(f.dataType, T.DateType):
            value = F.try_to_timestamp(text, F.lit(DATE_FORMAT)).cast("date")
        elif isinstance(f.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)

