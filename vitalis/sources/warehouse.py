"""Result tables on shared storage: append-only and whole-table replace.

A replaced table must never be seen half-written, so each replace writes a
complete new version folder next to the old ones and readers take the
newest version whose write committed (Spark writes `_SUCCESS` only at job
commit). A failed or concurrent write is therefore invisible until it
commits, and the previous contents stay readable throughout. Old versions
are kept; retention belongs to whoever owns the storage.

Tables stored in a JDBC warehouse instead use Spark's JDBC writer with the
string widths declared from the data (`jdbc_column_types`).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v-"
BATCH_PREFIX = "batch_id="
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class ReplaceableTable:
    """A Parquet table whose whole contents are replaced atomically per write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[str]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        names = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                names.append(name)
        return sorted(names)

    def current_version(self) -> str | None:
        """Folder of the newest committed version, or None."""
        for name in reversed(self._versions()):
            folder = f"{self.path}/{name}"
            if path_exists(self.spark, f"{folder}/{COMMIT_MARKER}"):
                return folder
        return None

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write `df` as the new contents; returns the version folder."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        folder = f"{self.path}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder, partitionBy=partition_by)
        return folder

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        folder = self.current_version()
        if folder is None:
            raise FileNotFoundError(f"table {self.path} has no committed contents")
        return self.spark.read.parquet(folder)


class AppendOnlyTable:
    """A Parquet table that only ever grows: each write adds files.

    `base` names read-only Parquet paths holding the table's earlier rows;
    appends go to `path` only, so a large existing table gains rows without
    being copied or rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, base: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = list(base or [])

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        paths = self.base + ([self.path] if path_exists(self.spark, self.path) else [])
        if not paths:
            raise FileNotFoundError(f"table {self.path} has no rows yet")
        return self.spark.read.parquet(*paths)


class CommittedAppends:
    """A Parquet table that grows by whole appends: each has a folder of its
    own, which readers see once its write has committed.

    An append that stops halfway leaves nothing to read, so it can be done
    again. `base` names read-only paths holding the table's earlier rows."""

    def __init__(self, spark: SparkSession, path: str, base: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = list(base or [])

    def append(self, df: DataFrame) -> DataFrame:
        """Add the rows of `df`, and return them as they are stored."""
        folder = f"{self.path}/append-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def read(self) -> DataFrame:
        fs, root = _fs(self.spark, self.path)
        found = [str(s.getPath()) for s in fs.listStatus(root)] if fs.exists(root) else []
        paths = self.base + sorted(f for f in found if path_exists(self.spark, f"{f}/{COMMIT_MARKER}"))
        if not paths:
            raise FileNotFoundError(f"table {self.path} has no rows yet")
        return self.spark.read.parquet(*paths)


def committed_batches(spark: SparkSession, path: str, after: int | None = None) -> list[str]:
    """Folders `batch_id=N` under `path` whose write committed, those with an
    id above `after` only when given. A batch still being written has no
    commit marker and stays out."""
    fs, root = _fs(spark, path)
    ids = [
        int(status.getPath().getName().removeprefix(BATCH_PREFIX))
        for status in fs.listStatus(root)
        if status.getPath().getName().startswith(BATCH_PREFIX)
    ]
    folders = [f"{path.rstrip('/')}/{BATCH_PREFIX}{i}" for i in sorted(ids) if after is None or i > after]
    return [f for f in folders if path_exists(spark, f"{f}/{COMMIT_MARKER}")]


def read_batches(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The rows of some batch folders under `path`, with their `batch_id`."""
    return spark.read.option("basePath", path).parquet(*folders)


def string_widths(df: DataFrame) -> dict[str, int]:
    """Longest value, in characters, of each string column (one aggregate)."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return {}
    row = df.agg(*[F.max(F.length(F.col(n))).alias(n) for n in names]).collect()[0]
    return {n: int(row[n] or 0) for n in names}


def with_declared_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Record each string column's declared width in the schema metadata,
    which Parquet keeps with the table."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in widths:
            c = c.alias(f.name, metadata={**f.metadata, "maxLength": max(1, widths[f.name])})
        cols.append(c)
    return df.select(*cols)


def jdbc_column_types(widths: dict[str, int]) -> str:
    """`createTableColumnTypes` declaring VARCHAR widths that fit the data,
    so long ids and notes are stored whole."""
    return ", ".join(f"{name} VARCHAR({max(1, w)})" for name, w in widths.items())


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a warehouse table over JDBC, declaring string widths from the data."""
    widths = string_widths(df)
    writer = df.write.mode("overwrite").option("createTableColumnTypes", jdbc_column_types(widths))
    writer.jdbc(url, table, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Rows of a SQL query run by the warehouse (one task; for small results
    such as a pointer lookup, where Spark pushes filters into the query)."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A warehouse table, read in `num_partitions` parallel range queries
    over a numeric `partition_column` when one is given, so a large table
    is not pulled through a single connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
