"""Reproducible shuffle of a corpus into shards, with computable places."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.numbering import number_rows

ROUNDS = 4


def permuted(number: Column, left_size: int, right_size: int, seed: int) -> Column:
    """Feistel permutation of the numbers below left_size * right_size.

    Each round adds a keyed hash of one half to the other, modulo that half's
    size, which can be undone and therefore maps no two numbers to one."""
    left, right = F.floor(number / right_size).cast("long"), F.pmod(number, F.lit(right_size))
    for k in range(0, ROUNDS, 2):
        left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), F.lit(left_size)), F.lit(left_size))
        right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(k + 1), left), F.lit(right_size)), F.lit(right_size))
    return left * right_size + right


def _walks(docs: DataFrame, rows: int, left_size: int, right_size: int, seed: int) -> int:
    """How often the permutation must be applied until every number below
    `rows` has come back below `rows`. The few numbers beyond are walked on."""
    walking = docs.sparkSession.range(rows).select(permuted(F.col("id"), left_size, right_size, seed).alias("id"))
    walks = 1
    while not (walking := walking.where(F.col("id") >= rows)).isEmpty():
        walking = walking.select(permuted(F.col("id"), left_size, right_size, seed).alias("id"))
        walks += 1
    return walks


def shard_rows(docs: DataFrame, shards: int = 16, seed: int = 0, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`docs` shuffled: with `shard` (from 0) and `slot`, the place in the shard.

    Rows are numbered in the given order and a keyed permutation of the
    numbers below the row count gives each its new place; dealing the places
    out in turn makes the shards' sizes differ by one row at most and the
    slots gapless. The same rows, seed and count give the same places. All
    columns pass through the sort, so leave out those that aren't needed."""
    numbered = number_rows(docs, *order, name="_place")
    rows = numbered.count()
    left_size = max(1, math.isqrt(rows))
    right_size = max(1, -(-rows // left_size))
    place = F.col("_place")
    moved = permuted(place, left_size, right_size, seed)
    numbered = numbered.withColumn("_place", moved)
    for _ in range(_walks(docs, rows, left_size, right_size, seed) - 1):
        numbered = numbered.withColumn("_place", F.when(place < rows, place).otherwise(moved))
    return (
        numbered.withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write each shard as a folder `shard=N` of Parquet files that hold its
    rows in slot order, `rows_per_file` at a time."""
    part = F.floor(F.col("slot") / rows_per_file)
    (
        sharded.withColumn("part", part).repartition("shard", "part").sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part").parquet(path)
    )
