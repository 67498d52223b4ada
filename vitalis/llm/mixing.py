"""Mixing of sources to target weights by repeating or dropping documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.llm.numbering import number_rows
from vitalis.workspace import materialize


def count_words(text: Column) -> Column:
    """Number of words, where ASCII white space separates them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def mixing_rates(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
                 most: float = 2.0, source: str = "source", size: str = "size") -> DataFrame:
    """(source, source_size, target double, rate double) for each source.

    The sources, in code-point order with null last, take the `weights` in
    turn and share `total` times the size of all documents by them. No target
    exceeds `most` times its source's size; what that cuts off is shared among
    the others by weight, until none is above. Sources of size 0 have rate 0."""
    totals = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    ordered = number_rows(totals.withColumn("_unnamed", F.col("source").isNull()), "_unnamed", "source", name="_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("_rank", F.lit(len(weights))) + 1).cast("int"))
    sources = materialize(ordered.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("limit")))
    budget = total * (sources.agg(F.sum("source_size")).first()[0] or 0)
    share, capped = 0.0, -1
    while True:
        # Sources whose limit the share by weight would exceed stay at the limit.
        above = F.col("limit") <= share * F.col("weight")
        found = sources.agg(
            F.count_if(above).alias("capped"), F.sum(F.when(above, F.col("limit"))).alias("fixed"),
            F.sum(F.when(~above, F.col("weight"))).alias("free"),
        ).first()
        if found.capped == capped or not found.free:
            break
        capped, share = found.capped, (budget - (found.fixed or 0)) / found.free
    target = F.least("limit", share * F.col("weight"))
    return sources.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source",
                keys: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """`docs` with `source_size`, `target` and `copies`: the whole part of the
    source's rate, plus one with the probability of the rest, drawn from a hash
    of the `keys`, so that reruns agree. Rows with equal keys share one draw.
    Columns of these three names are replaced."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
    own = rates.select(F.struct("source", "source_size", "target", "rate").alias("_own"))
    rate = F.col("_own.rate")
    return (
        docs.withColumn("_draw", draw).join(own, F.col(source).eqNullSafe(F.col("_own.source")))
        .withColumn("source_size", F.col("_own.source_size")).withColumn("target", F.col("_own.target"))
        .withColumn("copies", (F.floor(rate) + (F.col("_draw") < rate - F.floor(rate)).cast("int")).cast("int"))
        .drop("_own", "_draw")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """The mixture itself: each row of `docs` (doc_id, text, source and any
    other columns) as often as its source's rate says, which may be never.

    Sizes are numbers of words. Null is a source like any other."""
    rates = mixing_rates(docs.select("source", count_words(F.col("text")).alias("size")), weights, total, most)
    row = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = with_copies(row, rates, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
