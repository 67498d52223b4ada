import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.helpers import components, odd_documents, prose
from vitalis.llm import embedding_dedup, queries, simhash
from vitalis.llm.components import connected_components


def plain_simhash(text, size=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "A b", "a  b\tc\x0bd", "É b c d e", "x\x1fy z\u00a0w q r"])
def test_simhash_follows_its_definition(text):
    assert simhash.simhash(text, 3) == plain_simhash(text)


def test_components_of_paths_cycles_and_hubs(spark):
    draw = random.Random(5)
    path = list(range(100, 160))
    draw.shuffle(path)
    links = [*zip(path, path[1:]), (1, 2), (2, 3), (3, 1), *((500, 501 + k) for k in range(50)), (7, 7), (-5, 9)]
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    links = [pair for pair in links if pair != (7, 7)]
    nodes = {n for pair in links for n in pair}
    assert {r.node: r.component for r in found} == components(nodes, links)
    assert len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def check_documents(rows):
    prints = {r.doc_id: plain_simhash(r.text) for r in rows}
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    return prints, components(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)))])


def test_similar_documents_match_comparison_of_all_pairs(spark, sf001):
    found = queries.similar_documents(spark, sf001).collect()
    prints, expected = check_documents(spark.read.parquet(f"{sf001}/documents.parquet").collect())
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected


def test_large_groups_are_split_into_tiles(spark, monkeypatch):
    """Fingerprints that all share two bands, in far more rows than a tile."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    monkeypatch.setattr(simhash, "BLOCK", 4)
    draw = random.Random(2)
    values = sorted({draw.getrandbits(11) | draw.choice([0, 1 << 40]) for _ in range(200)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 1)
    near = [(a, b) for a, b in itertools.combinations(values, 2) if (a ^ b).bit_count() <= 1]
    found = [(r.src, r.dst) for r in links.collect()]
    assert components(values, found) == components(values, near)


def test_odd_documents_get_a_component(spark):
    docs = odd_documents(spark)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[0].fingerprint == by_id[1].fingerprint == by_id[2].fingerprint == 0
    assert by_id[2].component_id == 0 and by_id[5].component_id == 4 and by_id[None].component_id == 3
    assert by_id[9].component_id == 8
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def clustered_vectors(seed=1):
    """Loose noise, a tight group larger than a tile, a chain, copies and odd rows."""
    draw = np.random.default_rng(seed)
    rows = [draw.normal(size=8) for _ in range(150)]
    centre = draw.normal(size=8)
    rows += [centre + draw.normal(size=8) * s for s in (0.05, 0.2, 0.4) for _ in range(40)]
    angle = [np.array([np.cos(a), np.sin(a), *[0.0] * 6]) for a in np.arange(0, 2.5, 0.3)]
    rows += angle + [angle[0] * 3, angle[0]]
    table = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(rows)]
    n = len(table)
    table += [(n, None, 1), (n + 1, [0.0] * 8, 1), (n + 2, [1.0, None] + [0.0] * 6, 1), (n + 3, [float("nan")] * 8, 1),
              (n + 4, table[0][1], None), (n + 5, [], 0), (n + 6, [1.0, 0.0], 0), (n + 7, [float("inf")] * 8, 0)]
    return table


@pytest.mark.parametrize("tile_rows", [16, 4096])
def test_similar_embeddings_match_comparison_of_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    table = clustered_vectors()
    valid = [r for r in table if r[1] and len(r[1]) == 8 and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    points = np.array([r[1] for r in valid])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in valid])
    near = np.triu((points @ points.T >= 0.93) & (labels[:, None] == labels[None, :]), 1)
    links = [(valid[a][0], valid[b][0]) for a, b in zip(*np.nonzero(near))]
    expected = components([r[0] for r in table], links)
    found = embedding_dedup.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    counts = {r[0]: 0 for r in table}
    for pair in links:
        for k in pair:
            counts[k] += 1
    assert {r.vec_id: r.n_links for r in found} == counts
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(table)


def test_embeddings_without_rows_or_ids(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    found = embedding_dedup.near_duplicates(spark.createDataFrame([(None, [1.0], 1), (2, [1.0], 1), (2, [1.0], 1)], schema))
    assert sorted((r.vec_id or 0, r.n_links, r.kept) for r in found.collect()) == [(0, 0, False), (2, 0, True), (2, 0, True)]


def test_stage_of_equal_texts_stays_linear(spark):
    """Copies cost one fingerprint each and no links among themselves."""
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(prose(1, 20)).alias("text"))
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} == {0}
