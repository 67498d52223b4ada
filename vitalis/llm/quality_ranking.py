"""Text quality learned from preferences between pairs of documents."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.numbering import number_rows
from vitalis.workspace import materialize, temporary_tables

#: Score at the threshold between rejected and accepted documents.
THRESHOLD_SCORE = 0.3
PART = 1 << 20
#: Documents of the other label that a labelled document is compared with, and
#: labelled documents written together.
PAIRS, PART_ROWS = 4, 50_000

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:", b"!?", b"'\"()-",
            b"|", b"*#_=+~^\\/", b"$%&@<>{}[]`", bytes(range(128, 256))]
_MIXED = re.compile(rb"[^\W\d_][^\w\s]{2,}", re.ASCII)


def quality_features(text: str | None) -> np.ndarray:
    """What the whole text looks like: shares of kinds of characters, the shape
    of its words and lines, and how much it repeats. All zero without words."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    words = data.split()
    if not words:
        return np.zeros(len(_CLASSES) + 6)
    counts = sum(np.bincount(np.frombuffer(data[k : k + PART], np.uint8), minlength=256) for k in range(0, len(data), PART))
    shares = [counts[np.frombuffer(kind, np.uint8)].sum() / len(data) for kind in _CLASSES]
    lines = [line for line in data.splitlines() if line.strip()]
    triples = max(1, len(words) - 2)
    return np.sqrt([
        *shares,
        sum(map(len, words)) / len(words) / 10,
        len(set(words)) / len(words),
        1 - len(set(zip(words, words[1:], words[2:]))) / triples if len(words) > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        len(_MIXED.findall(data)) / len(words),
        1 / len(words),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Scores by a weighted sum of features. `threshold` is the sum at the
    chosen quantile of the labelled documents; its score is THRESHOLD_SCORE."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def strength(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        at_threshold = np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold + at_threshold, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          rejected: float | None = None) -> QualityModel:
    """Fit on all documents that `labels` marks 1 (good) or 0 (bad).

    Their features are written once, in an order given by a hash of `key`. Each
    document is compared with at least PAIRS of the other label, and every step
    of the fit adds up the comparisons where the features lie. `rejected` is
    the share of labelled texts with words to score below the threshold, by
    default the share labelled 0. With only one label, or none, every text with words
    is accepted."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("good"))
    counts = {r.good: r["count"] for r in marked.groupBy("good").count().collect()}
    width = len(quality_features(None))
    undecided = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -10.0)
    if len(counts) < 2:
        return undecided
    parts = -(-sum(counts.values()) // PART_ROWS)
    with temporary_tables(docs.sparkSession):
        described = docs.select(F.col(key).alias("key"), _features(text).alias("features")).join(marked, "key")
        mixed = described.withColumn("draw", F.xxhash64("key", F.lit("quality"))).repartition(parts, "draw").sortWithinPartitions("draw", "features")
        points = materialize(mixed.select("good", "features")).where(F.exists("features", lambda x: x != 0))
        each = [F.get("features", F.lit(k)) for k in range(width)]
        found = points.agg(F.count("*"), F.count_if(F.col("good") == 0), *map(F.avg, each), *map(F.stddev_pop, each)).first()
        if found[1] in (0, found[0]):
            return undecided
        mean, scale = np.array(found[2 : 2 + width]), np.array(found[2 + width :])
        model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(width))
        model = replace(model, weights=_most_likely(lambda weights: _compared(points, model, weights), width))
        cut = (found[1] if rejected is None else math.ceil(found[0] * rejected - 1e-6)) - 1
        ranks = np.clip([cut, cut + 1], 0, found[0] - 1).tolist()
        edge = number_rows(_strengths(points, model), "strength", name="rank").where(F.col("rank").isin(ranks)).agg(F.avg("strength")).first()[0]
    return replace(model, threshold=edge)


def prefer(differences: np.ndarray, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Bradley-Terry weights: the chance that the first of a pair is preferred
    is the logistic function of its score minus the other's. `differences`
    holds preferred minus other features."""
    return _most_likely(lambda weights: _comparison_sums(differences, weights), differences.shape[1], penalty, steps)


def _most_likely(sums: Callable[[np.ndarray], np.ndarray], width: int, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Newton's method on the `_comparison_sums` of all pairs at given weights."""
    weights = np.zeros(width)
    for _ in range(steps):
        total = sums(weights)
        gradient, curvature = total[1 : 1 + width] / total[0], total[1 + width :].reshape(width, width) / total[0]
        step = np.linalg.solve(curvature + penalty * np.eye(width), gradient - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _comparison_sums(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The number of pairs, then the gradient and the curvature of their log-likelihood."""
    missed = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
    curvature = (differences * (missed * (1 - missed))[:, None]).T @ differences
    return np.concatenate([[len(differences)], differences.T @ missed, curvature.ravel()])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _compared(points: DataFrame, model: QualityModel, weights: np.ndarray) -> np.ndarray:
    """`_comparison_sums` over all documents; one row of sums comes from each task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(weights) + len(weights) ** 2)
        good = bad = np.zeros((0, len(weights)))
        for batch in batches:
            rows, is_good = (_rows(batch) - model.mean) / model.scale, batch.column("good").to_numpy() == 1
            # Where a label is missing, the documents before stand in.
            good, bad = rows[is_good] if is_good.any() else good, rows[~is_good] if not is_good.all() else bad
            if len(good) and len(bad):
                place = np.arange(max(len(good), len(bad)))
                for k in range(PAIRS):
                    total += _comparison_sums(good[place % len(good)] - bad[(place + k) % len(bad)], weights)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r.sums for r in points.select("good", "features").mapInArrow(add, "sums array<double>").collect()], axis=0)


def _strengths(points: DataFrame, model: QualityModel) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.strength(_rows(batch)))], ["strength"])

    return points.select("features").mapInArrow(of, "strength double")


def _features(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([quality_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of(text)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The whole text's quality from 0 to 1; 0 for null and texts without words."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        rows = [quality_features(t.as_py()) for t in texts]
        return pa.array([float(model.score(row)) if row.any() else 0.0 for row in rows], pa.float64())

    return of(text)
