"""Each row beside the next one in a global order, without one task seeing all rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of ids for each shuffle partition, so that partitions come out even.
RANGES_PER_PARTITION = 4


def with_next(rows: DataFrame, column: str, key: str, name: str) -> DataFrame:
    """`rows` with `name`: the `column` of the row with the next lower `key`
    (a whole number); the row after the last is the first.

    Rows are shuffled once, to ranges of keys, and the first row of each range
    is also sent to the range before. Rows with equal keys come in any order.
    Rows without a key follow the lowest."""
    ranges = RANGES_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = rows.approxQuantile(key, [k / ranges for k in range(1, ranges)], 0.25 / ranges)
    edges = np.unique(np.array(quantiles, np.int64))

    def range_of(keys: pa.Array) -> np.ndarray:
        """Ranges are numbered from the highest keys to the lowest."""
        lowest = np.iinfo(np.int64).min
        return len(edges) - np.searchsorted(edges, keys.cast(pa.int64()).fill_null(lowest).to_numpy(), "right")

    @F.arrow_udf("int")
    def own_range(keys: pa.Array) -> pa.Array:
        return pa.array(range_of(keys), pa.int32())

    # One row for each range.
    firsts = rows.groupBy(own_range(key).alias("range")).agg(F.max(key).alias("first")).orderBy("range").collect()
    before = {row.first: firsts[k - 1].range for k, row in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        """A row's own range and, for the first row of one, the range before."""
        return pa.array([[own, before[k]] if k in before else [own] for own, k in zip(range_of(keys).tolist(), keys.to_pylist())], pa.list_(pa.int32()))

    in_range = Window.partitionBy("_range").orderBy("_visits", F.desc(key))
    return (
        rows.select("*", F.posexplode(places(key)).alias("_visits", "_range"))
        .withColumn(name, F.lead(column).over(in_range))
        .where("_visits = 0").drop("_visits", "_range")
    )
