import math
import random

import numpy as np
from pyspark.sql import functions as F

from vitalis.llm import hard_negatives as module
from vitalis.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>"


def by_trying(rows, is_anchor, positives=5, negatives=10):
    units = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = []
    for a, (label, own) in units.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in units.items() if i != a and len(v) == len(own))
        for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, s) for s, n, other in scored if other != label and 30 * -ps <= 100 * -s <= 90 * -ps][:negatives]
            out += [(a, p, k + 1, n, -ps, -s) for k, (n, s) in enumerate(fits)]
    return sorted(out)


def made_up(seed, count, labels=4, size=6):
    """Clustered vectors of different norms, with ties and copies."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, size))
    points = centres[draw.integers(8, size=count)] + draw.normal(size=(count, size)) * 0.2
    points[::9] = points[0]
    return [(i, int(draw.integers(labels)), (v * draw.choice([0.1, 1, 3])).tolist()) for i, v in enumerate(points)]


def test_equals_trying_every_pair(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_ANCHORS", 20)
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    rows = made_up(1, 700)
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    want = by_trying(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 500


def test_no_score_leaves_its_bounds():
    draw = np.random.default_rng(2)
    for _ in range(200):
        directions = draw.normal(size=(4, 5))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)

        def points(n):
            units = np.floor(draw.normal(size=(n, 5)) * 256 * draw.choice([0.001, 0.01, 1], size=(n, 1)))
            norms = np.linalg.norm(units, axis=1)
            angles = np.arccos(np.clip(units / np.maximum(norms, 1)[:, None] @ directions.T, -1, 1))
            return module.Points(np.arange(n), np.zeros(n), units, norms, angles)

        anchors, block = points(20), points(3)
        low, high = module.score_bounds(anchors, block)
        scores = module.scores(anchors, block)
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()


def test_near_blocks_are_skipped(monkeypatch):
    """Rows that point away from an anchor are never scored."""
    monkeypatch.setattr(module, "BLOCK_ROWS", 10)
    units = np.array([[100.0, k % 10] for k in range(50)] + [[-100.0, k % 10] for k in range(50)])
    norms = np.linalg.norm(units, axis=1)
    angles = np.arccos(units[:, :1] / norms[:, None])
    rows = module.Points(np.arange(100), np.zeros(100, int), units, norms, angles)
    scored = []
    monkeypatch.setattr(module, "scores", lambda a, b: scored.append(len(b.ids)) or np.rint(a.units @ b.units.T).astype(np.int64))
    module.best_in_windows(rows.at([0]), rows, np.array([[1]]), np.array([[10**9]]), 5, True)
    assert sum(scored) <= 50


def test_large_values_are_exact(spark):
    rows = [(0, 0, [1e6, 1e6, 1.0]), (1, 0, [1e6, 1e6, 1.0]), (2, 1, [5e5, 5e5, 2.0]), (3, 1, [5e5, 5e5, 1.0]), (4, 1, [5e5, 5e5, 3.0])]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == by_trying(rows, lambda i: i == 0)


def test_odd_vectors(spark):
    good = made_up(3, 60)
    odd = [
        (1000, None, [1.0] * 6), (1010, 1, None), (1020, 1, []), (1030, 1, [1.0, None] * 3), (1040, 1, [float("nan")] * 6),
        (1050, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), good[3], good[3],
    ]
    usable = [(1060, 1, [0.0] * 6), (1070, 1, [1.0, 2.0]), (1080, 1, [2.0, 1.0]), (1081, 2, [1.0, 1.0]), (1090, 3, [1.0])]
    rows = odd + good + usable
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, VECTORS)
    for name in ("units", "norm", "angles", "row", "anchor", "rank", "length", "score"):
        frame = frame.withColumn(name, F.lit("kept"))
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_trying(good + usable, lambda i: i % 10 == 0)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
