"""Removing passages that repeat an earlier document, found by recompression.

Words are named by hash, and rounds of recompression join neighbours into
longer symbols: first runs of one word twice, then pairs, chosen by the symbols
alone.  So equal passages get equal symbols wherever they stand, except for a
few words at their ends.  Each window of words is filed under its least whole
symbol with the words around it; only where two documents share such a symbol
are the windows themselves compared, each by a hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquasentry.llm.batches import Words, mix, slices, span_codes, window_starts, words
from aquasentry.llm.storage import broadcast_if_few, written
from aquasentry.sources.tables import read_table

#: Rounds that join pairs; a symbol has up to 2 ** (1 + PAIR_ROUNDS) words.
PAIR_ROUNDS = 2
#: Words at either end of a window within which symbols may depend on what lies outside it.
MARGIN = 9


class Windows(NamedTuple):
    """Per window: index of its first word, and the name it is filed under."""

    start: np.ndarray
    key: np.ndarray


def recompress(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts: their codes and the indexes of their first words, with the number of words last."""
    codes, start, text_of = w.code, np.arange(len(w.code)), w.text_of
    for turn in range(1 + PAIR_ROUNDS):
        same_text = text_of[1:] == text_of[:-1]
        if turn == 0:
            equal = np.zeros(len(codes) + 1, dtype=bool)
            equal[1:-1] = (codes[1:] == codes[:-1]) & same_text
            joined = equal[1:-1] & ~equal[:-2] & ~equal[2:]  # longer runs look alike at every place and stay as they are
        else:
            side = (mix(codes + np.uint64(turn)) & np.uint64(1)).astype(bool)
            joined = ~side[:-1] & side[1:] & same_text
        left = np.flatnonzero(joined)
        codes = codes.copy()
        codes[left] = mix(codes[left] * np.uint64(3) + mix(codes[left + 1]) + np.uint64(turn))
        kept = np.ones(len(codes), dtype=bool)
        kept[left + 1] = False
        codes, start, text_of = codes[kept], start[kept], text_of[kept]
    return codes, np.append(start, len(w.code))


def file_windows(w: Words, width: int) -> Windows:
    """Name each window of ``width`` words by its least inner symbol and the words around that; equal windows have equal names."""
    start = window_starts(w.first, width)
    if not len(start):
        return Windows(start, np.zeros(0, np.uint64))
    codes, bounds = recompress(w)
    order = np.unique(codes, return_inverse=True)[1].astype(np.int64) * len(codes) + np.arange(len(codes))
    low = np.searchsorted(bounds[:-1], start + MARGIN)
    high = np.searchsorted(bounds[1:], start + width - MARGIN, side="right")
    level = np.log2(high - low).astype(np.int64)
    least, best = order, np.empty(len(start), dtype=np.int64)
    for k in range(level.max() + 1):
        if k:
            half = 1 << (k - 1)
            least = np.minimum(least[:-half], least[half:])
        own = level == k
        best[own] = np.minimum(least[low[own]], least[high[own] - (1 << k)])
    chosen = best % len(codes)
    return Windows(start, span_codes(w.code, bounds[chosen] - MARGIN, bounds[chosen + 1] + MARGIN))


def _filed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, number of words, a hash of all of them, and the names of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            windows = file_windows(w, width)
            text_of = np.searchsorted(w.first, windows.start, side="right") - 1
            order = np.lexsort((windows.key, text_of))
            key, text_of = windows.key[order], text_of[order]
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (text_of[1:] != text_of[:-1])
            ends = np.searchsorted(text_of[new], np.arange(len(batch) + 1)).astype(np.int32)
            names = pa.ListArray.from_arrays(pa.array(ends), pa.array(key[new].view(np.int64)))
            whole = span_codes(w.code, w.first[:-1], w.first[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(w.counts.astype(np.int64)), pa.array(whole), names], ["doc_id", "words", "whole", "names"])

    return docs.mapInArrow(run, "doc_id long, words long, whole long, names array<long>")


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``starts``, the first words of its windows that also begin in a document with a smaller id.

    A copy of a whole earlier document has null ``starts``: all its windows repeat.
    """
    docs = docs.select("doc_id", "text")
    filed = written(_filed(docs, width), "repeated_passages").where(F.size("names") > 0)
    first = filed.groupBy("whole", "words").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = filed.select("doc_id", "whole", "words").join(first.where("copies > 1"), ["whole", "words"]).where("doc_id > first").select("doc_id")
    copies = written(copies, "repeated_passages")
    names = filed.join(broadcast_if_few(copies), "doc_id", "left_anti").select("doc_id", F.explode("names").alias("name"))
    shared = names.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("name")
    suspects = written(names.join(shared, "name").groupBy("doc_id").agg(F.collect_list("name").alias("names")), "repeated_passages")
    texts = docs.join(broadcast_if_few(suspects.select("doc_id")), "doc_id", "left_semi").join(suspects, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            windows = file_windows(w, width)
            asked = np.unique(batch.column("names").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            start = windows.start[np.isin(windows.key, asked)]
            text_of = np.searchsorted(w.first, start, side="right") - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            columns = [ids[text_of], (start - w.first[text_of]).astype(np.int64), span_codes(w.code, start, start + width).view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "start", "window"])

    windows = written(texts.mapInArrow(run, "doc_id long, start long, window long"), "repeated_passages")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    again = windows.join(earliest, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return again.union(copies.select("doc_id", F.lit(None).cast("array<long>")))


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` with the words taken out of ``text`` that lie in a repeated window, and ``n_words`` and ``n_removed``.

    A window is ``width`` (at least 27) consecutive words of one document; it
    repeats if its words also stand in a row in a document with a smaller
    ``doc_id``, as those were before anything was taken out.  ``doc_id`` is
    unique.  Words are runs of bytes other than ASCII white space and keep
    their case; what is kept keeps its spacing.  A null text stays null and has
    no words.  The added columns replace others of their names.
    """
    if width < 2 * MARGIN + 2 ** (1 + PAIR_ROUNDS) + 1:
        raise ValueError("width is too small for a whole symbol within each window")
    added = ["n_words", "n_removed"]
    kept = [c for c in docs.columns if c not in added]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    repeats = written(repeated_windows(docs, width), "repeated_passages")
    ids = broadcast_if_few(repeats.select("doc_id"))
    none = F.expr("cast(array() as array<long>)")
    touched = docs.join(ids, "doc_id", "left_semi").join(repeats.withColumnRenamed("starts", "_starts"), "doc_id").select(*docs.columns, "_starts")
    rows = touched.union(docs.join(ids, "doc_id", "left_anti").select(*docs.columns, none))
    schema = T.StructType([*docs.schema, *(T.StructField(c, T.LongType()) for c in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            starts = batch.column("_starts")
            listed = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            at = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(w.first[:-1], listed)
            cover = np.zeros(len(w.code) + 1, dtype=np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + width, -1)
            whole = np.flatnonzero(starts.is_null().to_numpy(zero_copy_only=False))
            np.add.at(cover, w.first[whole], 1)
            np.add.at(cover, w.first[whole + 1], -1)
            gone = np.cumsum(cover)[:-1] > 0
            removed = np.bincount(w.text_of[gone], minlength=len(batch)).astype(np.int64)
            texts = batch.column("text")
            if gone.any():
                texts = pa.array([_without(t, w, i, gone) if removed[i] else t for i, t in enumerate(texts.to_pylist())], texts.type)
            columns = [texts if c == "text" else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(w.counts.astype(np.int64)), pa.array(removed)], [*kept, *added])

    return rows.mapInArrow(run, schema)


def _without(text: str, w: Words, i: int, gone: np.ndarray) -> str:
    """Text ``i`` without the words marked as gone and the white space before them."""
    own = slice(w.first[i], w.first[i + 1])
    data, end = text.encode(), w.end[own]
    begin = w.start[own][0] - (len(data) - len(data.lstrip(b" \t\n\v\f\r")))
    before = np.append(begin, end[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[own], [True]]).astype(np.int8)))
    pieces = [data[before[a] - begin : end[b - 1] - begin] for a, b in zip(edges[::2], edges[1::2])]
    tail = b"" if gone[own][-1] else data[end[-1] - begin :]
    return b"".join([*pieces, tail]).decode()


def run_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in 50-word passages of earlier documents, and a digest of the words kept."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(kept, "UTF-8"), 256).alias("kept_sha256"))
