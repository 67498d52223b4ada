"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.components import connected_components, join_classes
from vitalis.llm.tiles import deal_pairs_of_tiles
from vitalis.workspace import materialize

HASH_SEED = 42
#: Fingerprints in one bucket, and at most about as many in one tile.
BUCKET_ROWS = 4096
#: Rows and columns of one exclusive-or in memory.
BLOCK = 1024


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit majority fingerprint of a text's word shingles.

    A-Z count as a-z; words are what ASCII white space separates. A text with
    fewer words than a shingle is one shingle; one without words, or null, has
    the fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    first = min(shingle_words, len(words)) - 1
    shingles = (joined[a : b - 1] for a, b in zip([0, *ends], ends[first:]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - first)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column with the text's SimHash as a long (its 64 bits, signed)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of(text)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint long, component_id): documents whose fingerprints
    differ in at most `max_distance` bits are linked, and a component is named
    by its smallest doc_id.

    Only fingerprints are compared and only their first distinct copy, so a
    group of equal texts costs one row. Null and empty texts have the
    fingerprint 0 and link like any other. A row without a doc_id takes part
    and gets its component's id. An empty table gives an empty result."""
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    classes = materialize(
        distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(classes.join(names, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within
    `max_distance` bits of each other: for each comparison, a star per group
    of close fingerprints rather than every pair.

    The 64 bits are cut into `max_distance` + 1 bands. Two fingerprints within
    the distance agree on a whole band, so comparing those that share a
    bucket of some band finds every pair."""
    count = prints.count()
    buckets = max(1, -(-count // BUCKET_ROWS))
    edges = np.linspace(0, 64, max_distance + 2).astype(int)
    bands = F.array(*[
        F.struct(
            F.lit(k).alias("band"),
            F.pmod(F.xxhash64(F.lit(k), F.shiftrightunsigned("fingerprint", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1 if b - a < 64 else -1))), F.lit(buckets)).alias("bucket"),
        )
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ])
    dealt = deal_pairs_of_tiles(
        prints.select("fingerprint", F.explode(bands).alias("b")).select("fingerprint", "b.band", "b.bucket"),
        ["band", "bucket"], "fingerprint", BUCKET_ROWS * 2,
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        tile = rows["tile"].to_numpy()
        low, high = key[2].as_py(), key[3].as_py()
        values, labels = close_classes(values, tile == low, tile == high, max_distance)
        moved = labels != np.arange(len(labels))
        return pa.table({"src": values[moved].view(np.int64), "dst": values[labels[moved]].view(np.int64)})

    return dealt.groupBy("band", "bucket", "low", "high").applyInArrow(compare, "src long, dst long")


def close_classes(values: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints ordered by their number of ones, and for each the
    position of its class's first member, where members are connected by pairs
    (one from `left`, one from `right`) within `max_distance` bits.

    Blocks are compared by exclusive-or and bit count. Two fingerprints
    differ in at least as many bits as their numbers of ones do, so blocks
    further apart than the distance in that number are skipped."""
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    values, ones, left, right = values[order], ones[order].astype(np.int64), np.flatnonzero(left[order]), np.flatnonzero(right[order])
    labels = np.arange(len(values))
    for i in range(0, len(left), BLOCK):
        a = left[i : i + BLOCK]
        near = right[np.searchsorted(ones[right], ones[a[0]] - max_distance) : np.searchsorted(ones[right], ones[a[-1]] + max_distance, "right")]
        for j in range(0, len(near), BLOCK):
            b = near[j : j + BLOCK]
            x, y = np.nonzero(np.bitwise_count(values[a][:, None] ^ values[b][None, :]) <= max_distance)
            join_classes(labels, a[x], b[y])
    return values, labels
