"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is that of its class in its context, times that of its
cell within the class in that context, times its own share of the cell.  The
most frequent words have a cell each; all others share cells by their endings.
Classes hold cells that follow the same frequent ones.  Both choices are
softmaxes over hashed features of the context: the cells or classes of the
token before, of the two before, and of the second and third before alone
(skips).  Classes, cells and features grow with the training tokens.

Training goes in steps over all training documents.  Every task sums, for its
documents, how often each choice was made and how often the model expected it;
Spark adds up the sums, and each weight moves by its part of the gradient,
which does not depend on the number of tasks.

A word never seen in training has the same small probability in the model as
under plain smoothed word frequencies, the base that the model is held against.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.llm.batches import Words, mix, slices, words
from aquasentry.llm.storage import written
from aquasentry.sources.tables import read_table

SMOOTHING = 0.1
#: Cells for words without one of their own, by their last two bytes; cell 0 is the end of a text.
GROUPS = 20
#: Steps after the first, the share of the way that a weight moves, and the choices that each feature is taken to have seen before.
STEPS, RATE, PRIOR = 1, 0.5, 5.0
#: Choices whose odds are handled at once, and that are summed at once; frequent cells whose neighbourhood tells which class a cell belongs to.
BLOCK, SUMMED, LANDMARKS = 4096, 32768, 64
#: The largest logarithm of a weight; four of them with a frequency stay within single precision.
LARGEST = 20.0
#: Tasks per core that sum over documents.  Each sends sums of the same size, so their number must not follow the input.
TASKS = 2
#: A word is listed if it makes up this part of all tokens, so no more than its inverse are; listed counts go out with the tasks, others are joined.
LISTED = 2.0**-20
#: The code that stands for the end of a text.
END = 0x5EED0FE2D


class Corpus(NamedTuple):
    """What the counts of all training tokens tell: totals, the listed words by code, words with own cells, and each cell's smoothed count."""

    tokens: int
    distinct: int
    codes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    mass: np.ndarray

    @property
    def classes(self) -> int:
        """Classes, and at most as many cells in each."""
        return _classes(self.tokens)


class Model(NamedTuple):
    """``place`` has each cell's class and its number there; ``share`` the frequencies of classes, then of each class's cells.  ``weights`` multiply them."""

    own: np.ndarray
    place: np.ndarray
    share: np.ndarray
    rows: int
    weights: np.ndarray


def _classes(tokens: int) -> int:
    return max(8, int(tokens**0.2))


def _with_ends(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token codes with an end after each text, the group of each token by its ending, and the bounds of the texts."""
    texts = np.arange(len(w.first) - 1)
    first = w.first + np.arange(len(w.first))
    codes = np.full(first[-1], END, dtype=np.uint64)
    groups = np.zeros(first[-1], dtype=np.int64)
    at = np.arange(len(w.code)) + np.repeat(texts, w.counts)
    codes[at] = w.code
    last = w.data[w.end - 1].astype(np.uint32) | 32
    before = w.data[np.maximum(w.end - 2, w.start)].astype(np.uint32) | 32
    groups[at] = 1 + (last * 31 + before * 7) % GROUPS
    return codes, groups, first


def _cells(codes: np.ndarray, groups: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The cell of each token; ``own`` holds the sorted codes of words with a cell of their own."""
    if len(own):
        at = np.minimum(np.searchsorted(own, codes), len(own) - 1)
        groups = np.where(own[at] == codes, 1 + GROUPS + at, groups)
    return groups


def _before(cells: np.ndarray, first: np.ndarray, none: int) -> list[np.ndarray]:
    """The cells one, two and three tokens before each token in its text, or ``none``."""
    place = np.arange(len(cells)) - np.repeat(first[:-1], np.diff(first))
    back = []
    for n in (1, 2, 3):
        earlier = np.full_like(cells, none)
        earlier[n:] = cells[:-n]
        back.append(np.where(place >= n, earlier, none))
    return back


def _contexts(model: Model, cells: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each token's two choices depend on, as numbers: for its class, the cells before it; for its cell, its class and the cell and classes before it.

    In sorted order, contexts with the same first or last feature are neighbours.
    """
    classes, inside = model.place
    bits = len(model.share).bit_length()
    b1, b2, b3 = ((classes << bits | inside)[x] for x in _before(cells, first, len(classes) - 1))
    return (b1 << 2 * bits | b2) << 2 * bits | b3, ((classes[cells] << 2 * bits | b1) << bits | b2 >> bits) << bits | b3 >> bits


def _features(model: Model, for_class: np.ndarray, for_cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For contexts of the first, then of the second choice: the row of ``share`` that each is made from, and four rows of weights.

    No two rows of ``share`` have a row of weights in common.
    """
    classes, inside = model.place
    many, bits = len(classes), len(model.share).bit_length()
    each = model.rows // (len(model.share) - 1)
    cell = np.zeros(1 << 2 * bits, dtype=np.int64)
    cell[classes << bits | inside] = np.arange(many)
    every = np.arange(1 << bits)

    def hashed(n: int, context: np.ndarray, rows: int) -> np.ndarray:
        return (mix((context * 8 + n).astype(np.uint64)) % np.uint64(rows)).astype(np.int64)

    def field(context: np.ndarray, place: int, width: int) -> np.ndarray:
        return context >> place * bits & (1 << width * bits) - 1

    b1, b2, b3 = (field(for_class, place, 2) for place in (4, 2, 0))
    by_class = [*(hashed(n, cell, model.rows)[x] for n, x in enumerate((b1, b2, b3))), hashed(3, cell[b1] + many * (1 + (b2 >> bits)), model.rows)]
    own, b1, c1, c2, c3 = (field(for_cell, *x) for x in ((4, 2), (2, 2), (3, 1), (1, 1), (0, 1)))
    start = model.rows + own * each
    by_cell = [*(start + hashed(n, every, each)[x] for n, x in enumerate((c1, c2, c3))), start + hashed(3, cell + many, each)[b1]]
    return np.concatenate([np.zeros_like(for_class), 1 + own]), np.concatenate([by_class, by_cell], axis=1)


def _choices(model: Model, cells: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two choices for each token, first all of a class, then all of a cell within it: their row of ``share``, what was chosen, and rows of weights."""
    start, features = _features(model, *_contexts(model, cells, first))
    return start, model.place[:, cells].ravel(), features


def _odds(model: Model, start: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of all choices, and their sums."""
    odds = model.share.take(start, axis=0)
    for f in features:
        odds *= model.weights.take(f, axis=0)
    return odds, odds @ np.ones(odds.shape[1], odds.dtype)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a 64-bit hash), ``ending`` (its group) and ``n`` over all documents, ends of texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def total() -> tuple[np.ndarray, ...]:
            codes, groups, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(codes)
            found, start = np.unique(codes[order], return_index=True)
            return found, groups[order][start], np.add.reduceat(counts[order], start)

        for batch in slices(batches, text):
            codes, groups, _ = _with_ends(words(batch.column(text), fold_case=True))
            found, at, counts = np.unique(codes, return_index=True, return_counts=True)
            held.append((found, groups[at], counts))
            if sum(len(x[0]) for x in held) > 1 << 20:
                held = [total()]
                if len(held[0][0]) > 1 << 19:
                    yield _word_rows(*held.pop())
        if held:
            yield _word_rows(*total())

    return docs.select(text).mapInArrow(run, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _word_rows(codes: np.ndarray, groups: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(groups.astype(np.int32)), pa.array(counts.astype(np.int64))], ["word", "ending", "n"])


def describe(vocabulary: DataFrame) -> Corpus:
    """Totals and the listed words, which is all that comes to the driver."""
    groups = {r.ending: (r.n, r.distinct) for r in vocabulary.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    tokens, distinct = (sum(x[i] for x in groups.values()) for i in (0, 1))
    listed = vocabulary.where(F.col("n") >= tokens * LISTED).toPandas().sort_values(["n", "word"], ascending=[False, True])
    codes, counts, endings = listed.word.to_numpy(np.int64).view(np.uint64), listed.n.to_numpy(np.int64), listed.ending.to_numpy(np.int64)
    frequent = np.flatnonzero(codes != END)[: _classes(tokens) ** 2 - GROUPS - 1]
    frequent = frequent[np.argsort(codes[frequent])]
    mass = np.full(1 + GROUPS, SMOOTHING)
    for ending, (n, different) in groups.items():
        mass[ending] += n + SMOOTHING * different
    np.subtract.at(mass, endings[frequent], counts[frequent] + SMOOTHING)
    order = np.argsort(codes)
    return Corpus(tokens, distinct, codes[order], counts[order], codes[frequent], np.concatenate([np.maximum(mass, SMOOTHING), counts[frequent] + SMOOTHING]))


def _summed(docs: DataFrame, text: str, own: np.ndarray, shape: tuple[int, int], shared: object, add: Callable) -> np.ndarray:
    """The sum over all documents of what ``add(sums, shared, cells, first)`` adds to an array of ``shape``."""
    sent = docs.sparkSession.sparkContext.broadcast((own, shared))
    columns = [f"c{i}" for i in range(shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, given = sent.value
        sums = np.zeros(shape)
        for batch in slices(batches, text):
            codes, groups, first = _with_ends(words(batch.column(text), fold_case=True))
            add(sums, given, _cells(codes, groups, known), first)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(x) for x in sums[used].T.astype(np.float32))], ["row", *columns])

    schema = "row int, " + ", ".join(f"{c} float" for c in columns)
    docs = docs.select(text).coalesce(TASKS * docs.sparkSession.sparkContext.defaultParallelism)
    rows = docs.mapInArrow(run, schema).groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    sums = np.zeros(shape)
    sums[rows.row.to_numpy(np.int64)] = rows[columns].to_numpy(np.float64)
    return sums


def _add_neighbours(sums: np.ndarray, landmark: np.ndarray, cells: np.ndarray, first: np.ndarray) -> None:
    """How often each cell comes up to three tokens after each landmark."""
    for earlier in _before(cells, first, len(landmark) - 1):
        near = landmark[earlier]
        seen = near >= 0
        sums += np.bincount(cells[seen] * LANDMARKS + near[seen], minlength=sums.size).reshape(sums.shape)


def _add_observed(sums: np.ndarray, model: Model, cells: np.ndarray, first: np.ndarray) -> None:
    """How often each choice was made under each feature."""
    _, chosen, features = _choices(model, cells, first)
    for f in features:
        np.add.at(sums.reshape(-1), f * sums.shape[1] + chosen, 1.0)


def _add_expected(sums: np.ndarray, model: Model, cells: np.ndarray, first: np.ndarray) -> None:
    """How often the model expects each choice under each feature.  It expects the same wherever a context comes up."""
    contexts, times = zip(*(np.unique(x, return_counts=True) for x in _contexts(model, cells, first)))
    start, features = _features(model, *contexts)
    times = np.concatenate(times)
    by_choice, room = np.zeros(sums.shape[::-1]), np.empty((sums.shape[1], SUMMED))
    for i in range(0, len(start), SUMMED):
        part = features[:, i : i + SUMMED]
        expected = room[:, : part.shape[1]]
        for j in range(0, part.shape[1], BLOCK):
            here = slice(i + j, i + min(j + BLOCK, part.shape[1]))
            odds, total = _odds(model, start[here], features[:, here])
            odds *= (times[here] / total).astype(np.float32)[:, None]
            expected[:, j : j + BLOCK] = odds.T
        for f in part:
            runs, weights = np.flatnonzero(np.diff(f, prepend=-1)), expected
            if 16 * len(runs) < len(f):
                f, weights = f[runs], np.add.reduceat(expected, runs, axis=1)
            low, high = f.min(), f.max() + 1
            f = f - low
            for of_choice, x in zip(by_choice, weights):
                of_choice[low:high] += np.bincount(f, x)
    sums += by_choice.T


def _divide(cells: np.ndarray, near: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cells in ``parts`` of even size, cut again and again across the direction in which their neighbourhoods differ most."""
    if parts == 1:
        return [cells]
    if len(cells) > 1:
        around = near[cells] - near[cells].mean(axis=0)
        cells = cells[np.argsort(around @ np.linalg.svd(around, full_matrices=False)[2][0], kind="stable")]
    left = parts // 2
    cut = len(cells) * left // parts
    return _divide(cells[:cut], near, left) + _divide(cells[cut:], near, parts - left)


def train(docs: DataFrame, corpus: Corpus, text: str = "text") -> Model:
    """Sort cells into classes, then fit the weights of both choices to all documents."""
    many, classes = len(corpus.mass), corpus.classes
    landmark = np.full(many + 1, -1)
    landmark[np.argsort(-corpus.mass, kind="stable")[:LANDMARKS]] = np.arange(min(LANDMARKS, many))
    near = _summed(docs, text, corpus.own, (many, LANDMARKS), landmark, _add_neighbours)
    near = np.sqrt(near / np.maximum(near.sum(axis=1, keepdims=True), 1))
    # One more cell and class stand for what comes before a text.
    place, share = np.full((2, many + 1), classes), np.full((1 + classes, classes), 1e-9)
    for i, cells in enumerate(_divide(np.arange(many), near, classes)):
        place[:, cells] = np.full(len(cells), i), np.arange(len(cells))
        share[0, i] += corpus.mass[cells].sum()
        share[1 + i, : len(cells)] += corpus.mass[cells]
    share /= share.sum(axis=1, keepdims=True)
    each = 1 + int(256 * max(corpus.tokens, 1) ** 0.25) // classes
    rows = each * classes
    model = Model(corpus.own, place, share.astype(np.float32), rows, np.ones((2 * rows, classes), np.float32))
    observed = _summed(docs, text, corpus.own, model.weights.shape, model._replace(weights=None), _add_observed)
    usual = share[np.concatenate([np.zeros(rows, np.int64), 1 + np.repeat(np.arange(classes), each)])]
    # Without weights the model expects the usual shares, so the first step needs no pass of its own.
    expected = observed.sum(axis=1, keepdims=True) * usual
    for step in range(1 + STEPS):
        if step:
            expected = _summed(docs, text, corpus.own, model.weights.shape, model, _add_expected)
        # The gradient is observed less expected; the difference of logarithms is it in proportion to what was expected.
        gained = np.log(observed + PRIOR * usual) - np.log(expected + PRIOR * usual)
        weights = np.log(model.weights) + RATE * gained
        model = model._replace(weights=np.exp(np.clip(weights, -LARGEST, LARGEST)).astype(np.float32))
    return model


def score(docs: DataFrame, vocabulary: DataFrame, corpus: Corpus, model: Model) -> DataFrame:
    """Score each whole ``text`` of ``docs``; a null text is an empty one, which has one token, its end.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` and ``score``, the log10 probabilities of the text under
    smoothed word frequencies and under the model.
    """
    shared = docs.sparkSession.sparkContext.broadcast((corpus, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, learned = shared.value
        for batch in slices(batches, "text"):
            codes, groups, first = _with_ends(words(batch.column("text"), fold_case=True))
            start, chosen, features = _choices(learned, _cells(codes, groups, known.own), first)
            gain = np.log(learned.weights[features, chosen]).sum(axis=0, dtype=np.float64)
            for i in range(0, len(start), BLOCK):
                gain[i : i + BLOCK] -= np.log(_odds(learned, start[i : i + BLOCK], features[:, i : i + BLOCK])[1])
            gain = (gain[: len(codes)] + gain[len(codes) :]) / np.log(10)
            text_of = np.repeat(np.arange(len(batch)), np.diff(first))
            listed = np.zeros(len(codes), dtype=bool)
            counts = np.zeros(len(codes), dtype=np.int64)
            if len(known.codes):
                at = np.minimum(np.searchsorted(known.codes, codes), len(known.codes) - 1)
                listed = known.codes[at] == codes
                counts = known.counts[at]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            base = np.where(listed, np.log10(counts + SMOOTHING), 0)
            sums = [np.bincount(text_of, x, minlength=len(batch)) for x in (listed, base, np.where(listed, gain, 0))]
            # Other words: one row per text and word, to be joined with the word's count.
            rest = np.flatnonzero(~listed)
            rest = rest[np.lexsort((codes[rest], text_of[rest]))]
            new = np.ones(len(rest), dtype=bool)
            new[1:] = (codes[rest][1:] != codes[rest][:-1]) | (text_of[rest][1:] != text_of[rest][:-1])
            start = np.flatnonzero(new)
            n = np.diff(np.append(start, len(rest)))
            other = np.add.reduceat(gain[rest], start) if len(start) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([ids, ids[text_of[rest[start]]]])),
                    pa.array(np.concatenate([mix(ids.astype(np.int64).view(np.uint64)), codes[rest[start]]]).view(np.int64)),
                    pa.array(np.repeat([True, False], [len(ids), len(start)])),
                    pa.array(np.concatenate([np.diff(first) - np.bincount(text_of[rest], minlength=len(ids)), n]).astype(np.int64)),
                    pa.array(np.concatenate([sums[1], np.zeros(len(start))])),
                    pa.array(np.concatenate([sums[2], other])),
                ],
                ["doc_id", "word", "counted", "tokens", "base", "gain"],
            )

    parts = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, word long, counted boolean, tokens long, base double, gain double")
    parts = parts.join(vocabulary.select("word", "n"), "word", "left")
    counted = F.col("counted")
    seen = counted | F.col("n").isNotNull()
    base = F.when(counted, F.col("base")).otherwise(F.col("tokens") * F.log10(F.coalesce(F.col("n"), F.lit(0)) + SMOOTHING))
    sums = parts.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.when(seen, F.col("tokens")).otherwise(0)).alias("n_known"),
        F.sum(base).alias("base_score"),
        F.sum(F.when(seen, F.col("gain")).otherwise(0.0)).alias("gain"),
    )
    everything = float(np.log10(corpus.tokens + SMOOTHING * (corpus.distinct + 1)))
    base_score = F.col("base_score") - F.col("n_tokens") * everything
    return sums.select("doc_id", "n_tokens", "n_known", base_score.alias("base_score"), (base_score + F.col("gain")).alias("score"))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 10 == 0


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model trained on nine tenths of them, beside that of plain word frequencies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training = docs.where(~held_out(F.col("doc_id")))
    vocabulary = written(count_words(training), "language_model")
    corpus = describe(vocabulary)
    scored = score(docs, vocabulary, corpus, train(training, corpus))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")
