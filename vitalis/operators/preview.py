"""A quick look at the first rows under a fixed total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first `n` rows sorted by every column ascending, nulls first.

    Spark's ordering already puts NaN above every number and compares strings
    in code-point order. The sort plans as a top-k (each partition keeps its
    best `n`), so no full sort or single-partition shuffle of the input.
    """
    cols = columns or df.columns
    order = [F.col(c).asc_nulls_first() for c in cols]
    top = df.select(*cols).orderBy(*order).limit(n)
    # Numbering runs over the n kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), *cols)
