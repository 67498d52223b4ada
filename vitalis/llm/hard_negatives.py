"""Hard negatives for contrastive training: rows of another label that score
nearly as high beside an anchor as its own label's best."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.workspace import materialize

#: Components are compared as whole numbers of this fraction.
SCALE = 256
#: Reference directions, picked far apart among this many rows at most.
REFERENCES, SAMPLE_ROWS = 16, 2048
#: Rows and anchors that a task compares at once at most, and how many tiles
#: a table is cut into before its tiles reach that size.
TILE_ROWS, TILE_ANCHORS, TILES = 1 << 16, 1 << 13, 64
BLOCK_ROWS = 256
#: Angles are exact to this, in radians, as are cosines and scores in proportion.
ROUNDING = 1e-6
#: Sums of whole numbers up to here are exact in double precision.
EXACT = 2.0**52
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Points(NamedTuple):
    """Rows of a table, in arrays."""

    ids: np.ndarray
    labels: np.ndarray
    units: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def at(self, places) -> Points:
        return Points(*(column[places] for column in self))


def _points(rows: pa.Table) -> Points:
    matrix = lambda name: rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return Points(*(rows[name].to_numpy() for name in ("vec_id", "label")), matrix("units"), rows["norm"].to_numpy(), matrix("angles"))


def score_bounds(anchors: Points, block: Points) -> tuple[np.ndarray, np.ndarray]:
    """The least and highest score that each anchor can have with any row of
    the block, from their stored angles to the reference directions.

    By the triangle inequality the angle between two vectors is no less than the
    difference of their angles to a direction, and no more than the sum."""
    nearest, farthest = np.zeros(len(anchors.ids)), np.full(len(anchors.ids), np.pi)
    for own, least, most in zip(anchors.angles.T, block.angles.min(axis=0), block.angles.max(axis=0)):
        np.maximum(nearest, np.maximum(least - own, own - most), out=nearest)
        np.minimum(farthest, np.minimum(own + most, 2 * np.pi - own - least), out=farthest)
    low, high = np.cos(np.minimum(farthest + ROUNDING, np.pi)), np.cos(np.maximum(nearest - ROUNDING, 0))
    shortest, longest = block.norms.min(), block.norms.max()
    slack = ROUNDING * anchors.norms * longest
    return (
        anchors.norms * np.where(low < 0, low * longest, low * shortest) - slack,
        anchors.norms * np.where(high > 0, high * longest, high * shortest) + slack,
    )


def scores(anchors: Points, block: Points) -> np.ndarray:
    """Exact whole inner products."""
    if anchors.norms.max() * block.norms.max() < EXACT:
        return np.rint(anchors.units @ block.units.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(anchors.units) @ whole(block.units).T).astype(np.int64)


def best_in_windows(anchors: Points, rows: Points, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
    """For each anchor and each of its windows of scores, the `count` highest
    rows in it, smaller ids first among equals.

    `low` and `high` have a line for each anchor and a column for each window.
    Only rows of the anchor's label count, or only others; never the anchor
    itself. Returns arrays: anchor, window, row (as positions), and score."""
    low, windows = low.copy(), low.shape[1]
    # Blocks of one label and of near angles have narrow bounds.
    order = np.lexsort((rows.angles.min(axis=1), rows.angles.argmin(axis=1), rows.labels))
    best = [np.zeros(0, np.int64)] * 4
    for start in range(0, len(order), BLOCK_ROWS):
        places = order[start : start + BLOCK_ROWS]
        block = rows.at(places)
        first, last = block.labels[0], block.labels[-1]
        if same_label:
            wanted = (anchors.labels >= first) & (anchors.labels <= last)
        else:
            wanted = (anchors.labels != first) | (anchors.labels != last)
        least, most = score_bounds(anchors, block)
        wanted &= ((most[:, None] >= low) & (least[:, None] <= high)).any(axis=1)
        wanted = np.flatnonzero(wanted)
        if not len(wanted):
            continue
        some = anchors.at(wanted)
        score = scores(some, block)
        fits = ((some.labels[:, None] == block.labels) == same_label) & (some.ids[:, None] != block.ids)
        found = [best]
        for window in range(windows):
            a, r = np.nonzero(fits & (score >= low[wanted, window, None]) & (score <= high[wanted, window, None]))
            found.append([wanted[a], np.full(len(a), window), places[r], score[a, r]])
        if not any(len(f[0]) for f in found[1:]):
            continue
        anchor, window, row, score = (np.concatenate(column) for column in zip(*found))
        by = np.lexsort((rows.ids[row], -score, window, anchor))
        group = (anchor * windows + window)[by]
        begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(by)) - np.repeat(begins, np.diff(np.r_[begins, len(by)]))
        kept = by[place < count]
        best = [anchor[kept], window[kept], row[kept], score[kept]]
        # A full window has no use for scores below its last.
        full = by[place == count - 1]
        low[anchor[full], window[full]] = score[full]
    return best


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and units (whole numbers as doubles) of the rows that take
    part. Of rows with one vec_id, the least by label and vector counts."""
    point = F.col("embedding").cast("array<double>")
    finite = F.forall(point, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(point) > 0) & finite)
    units = F.transform(point, lambda x: F.floor(x * scale).cast("double")).alias("units")
    once = rows.select("vec_id", F.struct("label", units).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return once.select("vec_id", "row.label", "row.units")


def reference_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Directions far apart for each length of vectors, from a sample of
    `SAMPLE_ROWS` rows at most: those that hash lowest. They decide how much is
    skipped, never a result."""
    sample: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("units").collect():
        if any(row.units):
            sample.setdefault(len(row.units), []).append(row.units)
    directions = {}
    for length, found in sample.items():
        points = np.array(found) / np.linalg.norm(found, axis=1, keepdims=True)
        chosen, cosine = [points[0]], points @ points[0]
        while len(chosen) < min(REFERENCES, len(points)):
            chosen.append(points[cosine.argmin()])
            cosine = np.maximum(cosine, points @ chosen[-1])
        directions[length] = np.array(chosen)
    return directions


def with_angles(vectors: DataFrame) -> DataFrame:
    """The vectors with their norm and their angles to the reference directions."""
    directions = reference_directions(vectors)

    @F.arrow_udf("struct<norm: double, angles: array<double>>")
    def measured(units: pa.Array) -> pa.Array:
        norms, angles = np.zeros(len(units)), [None] * len(units)
        lengths = units.value_lengths().to_numpy()
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            points = units.take(pa.array(places)).flatten().to_numpy().reshape(len(places), length)
            norms[places] = np.linalg.norm(points, axis=1)
            unit = points / np.maximum(norms[places, None], 1)
            for place, own in zip(places, np.arccos(np.clip(unit @ directions.get(length, np.eye(1, length)).T, -1, 1))):
                angles[place] = own
        return pa.StructArray.from_arrays([pa.array(norms), pa.array(angles, pa.list_(pa.float64()))], ["norm", "angles"])

    found = vectors.withColumn("measured", measured("units"))
    return found.select("vec_id", "label", "units", "measured.norm", "measured.angles", F.size("units").alias("length"))


def _best(points: DataFrame, anchors: DataFrame, count: int, percent: tuple[int, int] | None) -> DataFrame:
    """(anchor_id, window, row_id, score, rank): the highest rows in each window
    of every anchor. Without `percent` the rows of the anchor's label, in one
    window; else those of other labels, in a window for each of its `limits`.

    Rows and anchors are cut into tiles, and every two tiles meet in one task."""
    tiles = points.groupBy("length").agg(F.count("*").alias("rows")).join(
        anchors.groupBy("length").agg(F.count("*").alias("anchors")), "length"
    ).select(
        "length", F.ceil(F.col("anchors") / TILE_ANCHORS).alias("anchor_tiles"),
        F.ceil(F.col("rows") / F.least(F.lit(TILE_ROWS), F.greatest(F.lit(4 * BLOCK_ROWS), F.ceil(F.col("rows") / TILES)))).alias("row_tiles"),
    )

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_tiles") - 1)).alias(other)
        mine = F.pmod(F.xxhash64("vec_id", F.lit("tile")), F.col(f"{own}_tiles")).alias(own)
        found = table.join(tiles, "length").select(*table.columns, mine, every)
        return found.toDF(*found.columns).groupBy("length", "row", "anchor")

    schema = "anchor_id long, window int, row_id long, score long"

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return pa.table({"anchor_id": [], "window": [], "row_id": [], "score": []}, pa.schema(
                [("anchor_id", pa.int64()), ("window", pa.int32()), ("row_id", pa.int64()), ("score", pa.int64())]))
        if percent is None:
            low, high = np.full((len(anchors), 1), LEAST), np.full((len(anchors), 1), MOST)
        else:
            limits = anchors["limits"].to_pylist()
            # Windows that an anchor lacks hold nothing.
            low = np.full((len(anchors), max(map(len, limits))), MOST)
            high = np.full(low.shape, LEAST)
            for place, own in enumerate(limits):
                low[place, : len(own)] = [-(-percent[0] * score // 100) for score in own]
                high[place, : len(own)] = [percent[1] * score // 100 for score in own]
        queries, points = _points(anchors), _points(rows)
        anchor, window, row, score = best_in_windows(queries, points, low, high, count, percent is None)
        return pa.table({"anchor_id": queries.ids[anchor], "window": window.astype(np.int32), "row_id": points.ids[row], "score": score})

    found = dealt(anchors, "anchor", "row").cogroup(dealt(points, "row", "anchor")).applyInArrow(compare, schema)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the anchors among `vectors` (vec_id long, label long,
    embedding), which `is_anchor` tells from vec_id and label.

    Scores are inner products of the components rounded down to whole fractions
    1 / `scale`. An anchor's positives are the `positives` other rows of its
    label that score highest beside it. The negatives of each are the
    `negatives` highest rows of other labels whose score is within `percent` of
    the positive's. Smaller ids come first among equal scores.

    Rows with a null vec_id or label take no part, nor do those whose vector is
    null, empty, or holds a null or a value that isn't finite. Vectors of
    different lengths have no score. Repeated rows count once. Scores must fit
    a long. Anchors without positives, and positives without negatives, have no
    rows. Every anchor is compared with all rows, in tiles of bounded size, so
    that a common label or vector fills no task."""
    points = materialize(with_angles(materialize(usable_vectors(vectors, scale))))
    anchors = points.where(is_anchor)
    best = materialize(_best(points, anchors, positives, None)).select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    reached = F.sort_array(F.collect_list(F.struct("window", "positive_score")))["positive_score"]
    limited = anchors.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(reached.alias("limits")), "vec_id")
    found = _best(points, limited, negatives, percent).withColumnsRenamed({"row_id": "negative_id", "score": "negative_score"})
    return found.join(best, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
