"""Document fingerprints from the byte windows that are rarest in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.rare_features import LEVELS, digest, from_text, level_counts, overlap, to_text


def entropy_frequency(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often the whole corpus has windows of each entropy level, which
    ranks their rarity. A thousand numbers, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += level_counts(value.as_py())
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["level", "n"])

    levels = docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(LEVELS + 1, np.int64)
    frequency[levels["level"]] = levels["n"]
    # As ranks, so that a comparison of two levels fits beside a position.
    return np.unique(frequency, return_inverse=True)[1].astype(np.int64)


def fingerprint(text: Column | str, frequency: np.ndarray) -> Column:
    """The whole text's fingerprint as a string. Null counts as empty, and an
    empty text's fingerprint is empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([to_text(digest(t.as_py(), frequency)) for t in texts], pa.string())

    return of(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1."""

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([overlap(from_text(x.as_py()), from_text(y.as_py())) for x, y in zip(a, b)], pa.float64())

    return of(a, b)
