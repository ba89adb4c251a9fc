"""From raw documents to a tokenized training mix.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept and returns those that it keeps, with the columns of ``documents``;
the last returns tokens.  ``run`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.llm.language_id import UNDETERMINED, fit, has_letter, identify
from aquasentry.llm.repeated_passages import remove_repeats
from aquasentry.llm.sentencepiece_bpe import decode, encode
from aquasentry.llm.shingle_join import link_documents
from aquasentry.llm.source_mix import mix
from aquasentry.llm.storage import broadcast_if_few, written
from aquasentry.sources.tables import read_table

#: Random letters score less, and nearly all held-out texts more, also those in two languages; fewer letters are too few to tell.
LEAST_SCORE, LEAST_LETTERS = 0.45, 100
#: Strong enough that a few labelled texts of noise do not make noise a language.
RIDGE = 0.1


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts that are in no language; give those without a label the predicted one.

    Each half of the texts is judged by what the labels of the other half
    teach, so no text vouches for itself; noise that is often labelled as a
    language counts as one.  A label that only one half has is believed.
    Without any labels, all texts with letters stay.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    halves = [docs.where(half == i) for i in (0, 1)]
    models = [fit(x, ridge=RIDGE) for x in halves]
    kept = []
    for part, own, other in zip(halves, models, reversed(models)):
        model = other if other.languages else own
        stays = has_letter(F.col("text"))
        if model.languages:
            unlearned = F.coalesce(~F.col("lang").isin(model.languages), F.lit(False))
            stays &= (F.col("score") >= LEAST_SCORE) | unlearned | (F.regexp_count("text", F.lit(r"\p{L}")) < LEAST_LETTERS)
        kept.append(identify(part, model).where(stays))
    predicted = F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    return kept[0].union(kept[1]).withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose five-word shingles agree by 80 % or more."""
    copies = written(link_documents(docs).where("component_id <> doc_id").select("doc_id"), "corpus_pipeline")
    return docs.join(broadcast_if_few(copies), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of 50 words or more that an earlier document has; documents with nothing else go."""
    cut = remove_repeats(docs).where("n_removed < n_words or n_removed = 0")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources' words stand in their target proportions."""
    return mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Written in between, so that an executor holds the Python workers of one step at a time.
    encoded = written(encode(docs.select("doc_id", "lang", "source", "text"), model), "corpus_pipeline_encoded")
    coded = decode(encoded, model)
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.col("text")).alias("intact"))


STAGES = [
    ("language", keep_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"corpus_pipeline_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
