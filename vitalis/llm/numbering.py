"""Global row numbers without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.workspace import materialize


def number_rows(rows: DataFrame, *order: str, name: str = "row_number") -> DataFrame:
    """`rows` with their position (from 0) in the given order; nulls come first.

    The rows are sorted by range across the cluster and written once, each with
    its place in its own range; adding the sizes of the earlier ranges gives
    the global position. Rows that tie on `order` are numbered in any order,
    and may lie in different ranges, so one repeated key doesn't fill a task."""
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranges = materialize(
        tied.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie")
        .drop("_tie").withColumn("_position", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id() holds the partition above bit 33 and the place in it below.
    ranges = ranges.withColumn("_range", F.shiftright("_position", 33))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    # One row for each partition of the sort.
    return (
        ranges.join(F.broadcast(starts), "_range")
        .withColumn(name, F.col("_start") + F.col("_position").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_range", "_position", "_start")
    )
