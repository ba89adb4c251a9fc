"""Language identification with string kernels.

Two texts are alike by the share of byte n-grams (one to three bytes) that
both hold, counted by presence: the blended-spectrum kernel.  One ridge
regression per language is fitted in the space spanned by landmark texts
(Nyström).  The kernel is an inner product of n-gram indicators, so landmarks
and regression weights multiply out to one weight matrix, and a batch of
documents is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquasentry.llm.batches import slices, text_bytes
from aquasentry.sources.tables import read_table

#: n-grams are told apart by a hash of this many bits.
GRAM_BITS = 16
#: Labelled texts per language that the model is fitted on, and how many of them serve as landmarks.
SAMPLE_PER_LANGUAGE = 256
LANDMARKS_PER_LANGUAGE = 48
RIDGE = 1e-3
#: The answer for texts without a letter.
UNDETERMINED = "und"

_LETTER_CODES = np.arange(256, dtype=np.uint32)
_LETTER_CODES[:65] = 32
_LETTER_CODES[65:91] += 32
_LETTER_CODES[91:97] = 32
_LETTER_CODES[123:128] = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def gram_presence(texts: pa.Array) -> np.ndarray:
    """One row per text with 1 for each n-gram hash that the text holds; letters A-Z count as a-z, other ASCII as spaces."""
    data, offsets = text_bytes(texts)
    found = np.zeros((len(texts), 1 << GRAM_BITS), dtype=np.uint8)
    letters = _LETTER_CODES[data]
    text_of = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))
    gram = np.zeros(len(data), dtype=np.uint32)
    for n in (1, 2, 3):
        if len(data) < n:
            break
        gram = gram[: len(data) - n + 1] * np.uint32(257) + letters[n - 1 :]
        slot = (gram + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
        whole = text_of[: len(slot)] == text_of[n - 1 :]
        found.reshape(-1)[((text_of[: len(slot)] << GRAM_BITS) + slot)[whole]] = 1
    return found


def _unit_rows(found: np.ndarray) -> np.ndarray:
    rows = found.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def fit_weights(packed: np.ndarray, languages: list[str], ridge: float = RIDGE) -> LanguageModel:
    """Ridge regression of each language against the rest over the kernel with the landmark texts.

    ``packed`` has a row of n-gram indicators, as bits, for each text.  They
    are unpacked a few rows at a time; only the landmarks stay unpacked.
    """
    names = sorted(set(languages))
    labels = np.array(languages)

    def rows(at: np.ndarray | slice) -> np.ndarray:
        return _unit_rows(np.unpackbits(packed[at], axis=1))

    landmarks = rows(np.concatenate([np.flatnonzero(labels == x)[:LANDMARKS_PER_LANGUAGE] for x in names]))
    inner = (landmarks @ landmarks.T).astype(np.float64)
    kernel = np.concatenate([rows(slice(i, i + 64)) @ landmarks.T for i in range(0, len(packed), 64)]).astype(np.float64)
    signs = np.where(labels[:, None] == np.array(names), 1.0, -1.0)
    balance = 1 / np.array([(labels == x).sum() for x in labels])[:, None]
    normal = kernel.T @ (kernel * balance) + ridge * inner + 1e-6 * np.eye(len(inner))
    return LanguageModel(names, landmarks.T @ np.linalg.solve(normal, kernel.T @ (signs * balance)).astype(np.float32))


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, ridge: float = RIDGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` rows per language, chosen by a hash of ``doc_id``.

    Rows without text or label teach nothing.  With a larger ``ridge``, a few
    texts unlike the others of their label teach less.  Only the n-gram indicators of
    the chosen rows (8 KB each) come to the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    chosen = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    texts = usable.select("doc_id", "lang", "text").join(chosen.select("doc_id", "lang").distinct(), ["doc_id", "lang"], "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            packed = np.packbits(gram_presence(batch.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([x.tobytes() for x in packed], pa.binary())], ["lang", "grams"])

    rows = texts.mapInArrow(run, "lang string, grams binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.grams)))
    if not rows:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    return fit_weights(np.frombuffer(b"".join(r.grams for r in rows), np.uint8).reshape(len(rows), -1), [r.lang for r in rows], ridge)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A null text or one without a letter is ``und`` with score 0, as is every
    text under a model that learned no language.  Equal texts get equal
    answers.  The added columns replace others of their names.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score"]
    kept = [c for c in df.columns if c not in added]
    columns = [F.col(f"`{c}`") for c in kept]
    schema = T.StructType([*df.select(*columns).schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = shared.value
        for batch in slices(batches, text):
            for at in range(0, len(batch), 256):  # short texts: bound the indicator matrix too
                part = batch.slice(at, 256)
                if names:
                    values = _unit_rows(gram_presence(part.column(text))) @ weights
                    best = values.argmax(axis=1)
                    langs, scores = [names[i] for i in best], np.clip((values.max(axis=1).astype(np.float64) + 1) / 2, 0, 1)
                else:
                    langs, scores = [UNDETERMINED] * len(part), np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(langs, pa.string()), pa.array(scores)], [*kept, *added])

    known = has_letter(F.col(f"`{text}`"))
    return df.select(*columns).mapInArrow(run, schema).withColumns(
        {"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED), "score": F.when(known, F.col("score")).otherwise(0.0)}
    )


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(fold(F.col("doc_id")) != 1))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "lang_pred", "score")
