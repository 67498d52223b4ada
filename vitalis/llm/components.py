"""Connected components: within one task on arrays, and across the cluster on tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.workspace import materialize


def join_classes(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join, in place, the classes of the positions `left[k]` and `right[k]`.

    `labels` maps each position to the smallest position of its class."""
    a, b = labels[left], labels[right]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = further
        a, b = labels[a], labels[b]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (src long, dst long), where
    the component is the smallest node reachable.

    Each round hooks every node to its smallest neighbour, follows those
    pointers to their ends by doubling, and replaces the nodes by the ends.
    That at least halves the nodes, so the rounds grow with the logarithm of
    the largest component. Links to or from null are ignored."""
    links = materialize(_undirected(links))
    labels = None
    while not links.isEmpty():
        ends = _pointer_ends(links)
        if labels is None:
            labels = ends
        else:
            step = ends.select(F.col("node").alias("component"), F.col("end").alias("next"))
            labels = materialize(
                labels.withColumnRenamed("end", "component")
                .join(step, "component", "left")
                .select("node", F.coalesce("next", "component").alias("end"))
            )
        src = ends.select(F.col("node").alias("src"), F.col("end").alias("a"))
        dst = ends.select(F.col("node").alias("dst"), F.col("end").alias("b"))
        links = materialize(
            _undirected(links.join(src, "src").join(dst, "dst").select(F.col("a").alias("src"), F.col("b").alias("dst")))
        )
    if labels is None:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return labels.withColumnRenamed("end", "component")


def _undirected(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once, smaller node first."""
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _pointer_ends(links: DataFrame) -> DataFrame:
    """(node, end): where each node arrives by going to its smallest
    neighbour while that is smaller than itself."""
    pointers = materialize(
        links.select(F.explode(F.array(F.struct(F.col("dst").alias("node"), F.col("src").alias("end")),
                                       F.struct(F.col("src").alias("node"), F.col("src").alias("end")))).alias("p"))
        .groupBy("p.node")
        .agg(F.min("p.end").alias("end"))
    )
    while True:
        onward = pointers.select(F.col("node").alias("end"), F.col("end").alias("further"))
        doubled = materialize(
            pointers.join(onward, "end").select("node", F.col("further").alias("end"), (F.col("further") != F.col("end")).alias("moved"))
        )
        pointers = doubled.drop("moved")
        if doubled.where("moved").isEmpty():
            return pointers
