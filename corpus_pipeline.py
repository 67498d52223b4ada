"""A corpus from raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all that its predecessor
kept, and returns documents; the last returns their tokens. `run` writes each
stage's result to shared storage and reads it again for the next, so a lost
executor costs a read and not the stages before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm import language_id, mixing, quality_ranking, simhash
from vitalis.llm.pieces import with_pieces
from vitalis.workspace import materialize, remove_scratch, temporary_tables

#: A document needs its language recognised at least this surely.
LEAST_LANGUAGE_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality, as the labelled ones show it, and texts without words."""
    model = quality_ranking.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_ranking.quality_score("text", model) >= quality_ranking.THRESHOLD_SCORE)


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those in no language that the corpus labels.

    Without any labelled document no language can be told from another, so
    every text with letters stays."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letters("text"))
    found = language_id.language("text", model)
    return docs.withColumn("_found", found).where(
        (F.col("_found.lang") != language_id.UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    ).drop("_found")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows without an id come last, and rows with the same id are told apart by
    a row number, which is written down first so that it can't change."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    numbered = materialize(docs.withColumn("_key", key))
    groups = simhash.near_duplicates(numbered, "_key", shingle_words=3, max_distance=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id.row").alias("_row"))
    return numbered.withColumn("_row", F.col("_key.row")).join(kept, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their target weights."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), total=1.5, most=2.0)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document, for training."""
    return with_pieces(docs).select("doc_id", "source", "lang", F.size("piece_ids").alias("n_tokens"), "piece_ids")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_language),
    ("near-duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents of `tables_dir`; returns the tokens.

    What a stage wrote on its way, and its input, go once its result is written."""
    docs, written = spark.read.parquet(f"{tables_dir}/documents.parquet"), []
    for _, stage in STAGES:
        source, written = written, []
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, tables_dir), written)
        remove_scratch(spark, source)
    return docs
