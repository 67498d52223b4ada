"""Feature rows as keyed JSON records, one per line.

Scoring services read the feature matrix as JSON. Each row becomes one
self-contained record, so the export writes in parallel and a reader can
split it anywhere, unlike one document holding the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_records(df: DataFrame, key: str, names: list[str] | None = None) -> DataFrame:
    """(key, record): record is a JSON object of every column of the row,
    in column order, nulls written rather than omitted.

    `names` gives the record's key for each column, in column order, when
    they differ from the column names (JSON keys are case-sensitive, Spark
    column names are not).
    """
    names = names or df.columns
    quoted = [f"`{c.replace('`', '``')}`" for c in df.columns]
    fields = [F.col(c).alias(n) for c, n in zip(quoted, names)]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.col(key), record.alias("record"))


def write_records(records: DataFrame, path: str) -> None:
    """Write the records as JSON Lines, replacing an earlier export."""
    records.select("record").write.mode("overwrite").text(path)


def read_records(spark: SparkSession, path: str, key: str, key_type: str = "bigint") -> DataFrame:
    """(key, record) read back from a JSON Lines export."""
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", f"$.{key}").cast(key_type).alias(key), F.col("value").alias("record")
    )
