"""Small tables with odd rows, made up for the tests, and plain references."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words; no real text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "re", "on", "li", "es", "mu", "ka"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def odd_documents(spark, extra: bool = True):
    """Nulls in every column, empty and very long texts, ties and repeated rows."""
    long_text = prose(1, 60_000)
    texts = [None, "", " \n\t", "one", "One\ttwo", "ONE two", "é漢😀 ▁ x  y", "a" * 70_000, long_text, long_text + " more", "12 !! 34"]
    rows = [(k, t, ["en", "fr", None][k % 3], ["a", "b", None, "a"][k % 4], len(t or "")) for k, t in enumerate(texts)]
    rows += [(20 + k, prose(k, 80), "en" if k % 2 else "fr", "a", 0) for k in range(8)]
    rows += [(30, prose(3, 80), "en", "b", 0), (30, prose(3, 80), "en", "b", 0), (None, "one", None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    if extra:
        from pyspark.sql import functions as F

        # Names that the operators use themselves.
        for name in ("size", "score", "copies", "range", "tile", "label", "component", "fingerprint", "rate", "target", "source_size", "shard", "slot"):
            docs = docs.withColumn(name, F.lit("kept"))
    return docs


def components(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}
