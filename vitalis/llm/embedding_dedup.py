"""Near-duplicate embeddings: every pair with a high cosine, within each label."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.components import connected_components
from vitalis.llm.cover_tree import Links
from vitalis.llm.tiles import deal_pairs_of_tiles
from vitalis.workspace import materialize

#: Vectors in one tile; a task holds two tiles.
TILE_ROWS = 4096


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, vec_id: str = "vec_id",
                    embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links long, component_id, kept boolean), a row per vector.

    Two vectors are linked when their labels are equal and their cosine, in
    double precision, is at least `min_cosine`. `n_links` counts the vectors
    linked directly, `component_id` is the smallest vec_id that links reach,
    and `kept` marks the vector of that id.

    A row links with nothing when its label or vec_id is null, or its vector
    is null, empty, zero, or holds a null or a value that isn't finite.
    Vectors of different lengths don't link. Equal vectors are compared once,
    so a large group of copies costs one row; a row repeated with the same
    vec_id is one vector."""
    point = F.col(embedding).cast("array<double>")
    usable = (
        F.col(vec_id).isNotNull() & F.col(label).isNotNull() & point.isNotNull()
        & F.forall(point, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(point, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), point.alias("point"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64(point).alias("hash_a"), F.xxhash64(F.lit(1), point).alias("hash_b"),
    )
    copies = ["label", "hash_a", "hash_b"]
    once = rows.where("usable").groupBy("vec_id", *copies).agg(F.first("point").alias("point"))
    distinct = materialize(
        once.groupBy(*copies).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("point").alias("point"))
        .withColumn("length", F.size("point"))
    )
    found = materialize(_links(distinct, min_cosine))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    results = materialize(
        distinct.select("node", "copies", *copies).join(counts, "node", "left").join(labels, "node", "left")
        .select(*copies, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("usable").select("vec_id", *copies).join(results, copies).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """(node, links, root): what one comparison of two tiles adds to a node's
    links, and another node of the class that it found the node in."""
    dealt = deal_pairs_of_tiles(
        distinct.select("node", "copies", "point", "label", "length"), ["label", "length"], "node", TILE_ROWS
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        points = rows["point"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        points = points / np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        tile, low, high = rows["tile"].to_numpy(), key[2].as_py(), key[3].as_py()
        links = Links(points, rows["copies"].to_numpy(), min_cosine)
        if low == high:
            links.add_within(links.tree(np.arange(len(points))))
        elif low in tile and high in tile:
            links.add_between(links.tree(np.flatnonzero(tile == low)), links.tree(np.flatnonzero(tile == high)))
        nodes, found = rows["node"].to_numpy(), links.counts > 0
        return pa.table({"node": nodes[found], "links": links.counts[found], "root": nodes[links.labels[found]]})

    return dealt.groupBy("label", "length", "low", "high").applyInArrow(compare, "node long, links long, root long")
