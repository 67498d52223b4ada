from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import odd_documents
from vitalis.workspace import ensure_checkpoint_dir


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        kept[name] = docs.count()
    good = labels.where("quality = 1").count()
    assert 1000 > kept["quality"] > kept["near-duplicates"] > 500 and kept["language"] > 0.99 * kept["quality"]
    assert docs.join(labels.where("quality = 0"), "doc_id").count() < 0.05 * good
    assert docs.groupBy("doc_id").count().where("count > 1").count() > 0
    tokens = corpus_pipeline.tokenize(spark, docs, sf001)
    assert tokens.count() == kept["mixing"] and tokens.where(F.size("piece_ids") != F.col("n_tokens")).isEmpty()


def test_stages_take_odd_and_empty_tables(spark, sf001):
    docs = odd_documents(spark, extra=False)
    for name, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, docs.limit(0), sf001)
        assert nothing.isEmpty() and (name == "tokens" or nothing.columns == docs.columns)
    rows = docs.distinct().count()
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.mix):
        # Rows come out as they went in.
        assert stage(spark, docs, sf001).unionByName(docs).distinct().count() == rows
    without_words = docs.where("text is null or trim(both ' \n\t' from text) = ''")
    assert without_words.count() == 3 and corpus_pipeline.keep_good(spark, docs, sf001).join(without_words, "doc_id").isEmpty()
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.tokenize(spark, docs.where("doc_id < 30"), sf001).collect()}
    assert len(tokens) == 19 and tokens[0] == tokens[1] == 0 and tokens[8] > 60_000


def test_unlabelled_documents_with_letters_stay(spark, sf001):
    docs = odd_documents(spark, extra=False).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_language(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, *range(3, 10), *range(20, 28), 30, 30]


def test_one_row_of_each_group_stays(spark, sf001):
    docs = odd_documents(spark, extra=False)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 6, 7, 8, 10, *range(20, 28)]
    # Without their named copies, the row without an id and one of the two with id 30 stay.
    rest = docs.where("doc_id is null or doc_id not in (3, 23)")
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, rest, sf001).collect()]
    assert kept.count(None) == 1 and kept.count(30) == 1 and len(kept) == 15


def test_run_returns_tokens_and_leaves_no_other_table(spark, sf0001):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:")) / "materialized"
    tables = lambda: set(folder.glob("*"))
    before = tables()
    tokens = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "piece_ids", "n_tokens"} <= set(tokens.columns)
    assert len(tables() - before) == 1 and tokens.count() > 0
