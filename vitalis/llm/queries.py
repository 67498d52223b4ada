"""The corpus operators applied to whole tables of a folder, with the
parameters of production runs. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm import embedding_dedup, fingerprints, language_id, license_rules, mixing, quality_ranking, sharding, simhash
from vitalis.llm.byte_pairs import with_tokens
from vitalis.llm.neighbours import with_next
from vitalis.llm.pieces import with_pieces
from vitalis.llm.url_rules import judge_urls

SHARDS = 16

#: (host, path, verdict)
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the checksum of its key as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states, and the sentences that state them."""
    return license_rules.find_licenses(_table(spark, tables_dir, "documents")).select("doc_id", "licenses", "license_sentences")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = quality_ranking.train(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_ranking.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.THRESHOLD_SCORE).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of one label, and the one to keep of each group."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"), min_cosine=0.93)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.shard_rows(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far fingerprints tell a half-changed text from an unrelated one:
    each document beside itself with its second half taken from the next
    document, and beside that document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    frequency = fingerprints.entropy_frequency(docs)
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    texts = with_next(docs, "text", "doc_id", "next_text").withColumn("edited", edited)
    prints = texts.select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.fingerprint("text", frequency).alias("fingerprint"),
        fingerprints.fingerprint("edited", frequency).alias("edited_fingerprint"),
        fingerprints.fingerprint("next_text", frequency).alias("next_fingerprint"),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    rates = mixing.mixing_rates(sized, weights=(5, 2, 1), total=1.5, most=2.0)
    mixed = mixing.with_copies(sized, rates)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    pieces = with_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return pieces.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def byte_pair_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    encoded = with_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )
