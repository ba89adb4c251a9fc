"""The corpus pipeline from documents to tokens."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "?!", "en", "src0", 2)], docs.schema)
    kept = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, sf001)
        assert kept.schema.names == docs.schema.names
        assert 0.8 * before.count() <= kept.count() <= before.count(), name
    assert kept.where("doc_id < 0").count() == 0


def test_texts_in_no_language_go_and_clean_ones_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(F.col("text").rlike(r"\p{L}"))
    # Made-up strings of random letters, a few of them labelled.
    rng = random.Random(4)
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(200)) for _ in range(40)]
    rows = [(-1 - i, x, "en" if i < 4 else None, "src0", len(x)) for i, x in enumerate(noise)]
    rows += [(-100, "Короткий текст на редком языке. " * 9, "ru", "src0", 288), (-101, "the house", None, "src0", 9)]
    kept = corpus_pipeline.keep_languages(spark, docs.union(spark.createDataFrame(rows, docs.schema)), sf001)
    found = {r.doc_id: r.lang for r in kept.where("doc_id < 0").collect()}
    assert found.pop(-100) == "ru" and found.pop(-101) and not found
    assert kept.where("doc_id >= 0").count() >= 0.995 * docs.count()


def test_unlabelled_texts_with_letters_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(50).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, docs, sf001)
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0
    assert kept.where("lang is not null").count() == 0


def test_tokens_decode_to_the_mixed_texts(spark, sf001):
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.where("not intact or n_tokens = 0").count() == 0
    assert tokens.groupBy("doc_id").count().select(F.max("count")).first()[0] == 2
