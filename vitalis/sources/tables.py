"""Reading the input tables.

Each table is one Parquet dataset under a tables directory. Reads are lazy:
column pruning and filter pushdown reach the Parquet scan through Catalyst,
so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table under `tables_dir`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named Parquet table under `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))
