"""Dealing groups of rows out to tasks for comparison of all their pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_pairs_of_tiles(rows: DataFrame, group: list[str], spread_by: str, tile_rows: int) -> DataFrame:
    """`rows` with the columns `tile`, `low` and `high` added, so that any two
    rows of a `group` meet in some (group, low, high).

    A group is cut into tiles of about `tile_rows` rows by a hash of
    `spread_by`, and each row goes to every pair of tiles that holds its own;
    so no task needs more than two tiles, however large a group is. Groups of
    a single row have nothing to be compared with and are left out."""
    sizes = (
        rows.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
        .select(*group, F.ceil(F.col("n") / tile_rows).cast("int").alias("tiles"))
    )
    return (
        rows.join(sizes, group)
        .withColumn("tile", F.pmod(F.xxhash64(spread_by, F.lit("tile")), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .drop("tiles", "other")
    )
